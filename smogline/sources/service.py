"""Clients for the air-quality service: live HTTP requests or replay of recorded responses."""

import http.client
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from typing import Protocol
from urllib.parse import quote_plus, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from smogline.algorithms.keys import first_per_key
from smogline.functions.expressions import sql_list

# The API path for current air pollution, and the query parameter for the API key.
RESOURCE = "/data/2.5/air_pollution"
KEY_PARAMETER = "appid"

ServiceResponse = tuple[int | None, str | None, str | None]
_RESPONSE_FIELDS = [
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
]


class Service(Protocol):
    def answer(self, requests: DataFrame, cycle_ids: Sequence[int]) -> DataFrame:
        """Add `status`, `body` and `error` to each request in the given cycles. Failed requests also produce a row."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the first recorded response for each request's cycle and location."""

    responses: DataFrame

    def answer(self, requests: DataFrame, cycle_ids: Sequence[int]) -> DataFrame:
        join_keys = ["cycle_id", "location_id"]
        responses = first_per_key(
            self.responses.where(f"cycle_id IN ({sql_list(cycle_ids)})"),
            join_keys,
            "response_id",
        )
        error = "if(response_id IS NULL, 'no recorded answer', error) AS error"
        # Use a sort-merge join: a few cycles may be small enough to broadcast, but the broadcasts add up to the whole archive.
        return requests.join(responses.hint("merge"), join_keys, "left").selectExpr(
            *requests.columns, "status", "body", error
        )


def open_connection(
    endpoint: str, timeout_seconds: float
) -> http.client.HTTPConnection:
    """Create a keep-alive connection that connects lazily and reconnects if used after being closed."""
    url = urlsplit(endpoint)
    connection_class = (
        http.client.HTTPSConnection
        if url.scheme == "https"
        else http.client.HTTPConnection
    )
    return connection_class(url.netloc, timeout=timeout_seconds)


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header, given as either seconds or an HTTP date, into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return int(retry_after)
    return (
        mktime_tz(retry_at) - time.time()
        if (retry_at := parsedate_tz(retry_after))
        else 0
    )


@dataclass(frozen=True)
class HttpService:
    """Calls the service from the executors over `connections` concurrent connections.

    Each connection is rate limited to its share of `calls_per_second`, including retries. Requests that hit transport
    errors, throttling or server errors are tried up to `attempts` times, respecting Retry-After. If Retry-After exceeds
    `longest_wait_seconds`, the request fails instead. The API key is redacted from all bodies and error messages.
    """

    endpoint: str
    key: str = field(repr=False)
    calls_per_second: float = 1.0
    connections: int = 8
    timeout_seconds: float = 10.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    longest_wait_seconds: float = 120.0
    connect: Callable[[str, float], http.client.HTTPConnection] = open_connection

    def __post_init__(self) -> None:
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError("the endpoint must start with http:// or https://")
        if not self.key:
            raise ValueError("the service needs a key")
        if min(self.calls_per_second, self.connections, self.attempts) <= 0:
            raise ValueError(
                "calls_per_second, connections and attempts must be positive"
            )

    def answer(self, requests: DataFrame, cycle_ids: Sequence[int] = ()) -> DataFrame:
        schema = StructType([*requests.schema, *_RESPONSE_FIELDS])
        return requests.repartition(self.connections, "message_id").mapInArrow(
            self._answer_partition, schema
        )

    def _answer_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rate_limiter = self._turns()
        with closing(self.connect(self.endpoint, self.timeout_seconds)) as connection:
            for batch in batches:
                locations = zip(
                    *(batch.column(name).to_pylist() for name in ("lat", "lon", "city"))
                )
                responses = [
                    self._call(connection, self._target(*location), rate_limiter)
                    for location in locations
                ]
                for index, arrow_type in enumerate(
                    (pa.int32(), pa.string(), pa.string())
                ):
                    values = pa.array(
                        [response[index] for response in responses], arrow_type
                    )
                    batch = batch.append_column(_RESPONSE_FIELDS[index].name, values)
                yield batch

    def _turns(self) -> Iterator[None]:
        """Yield each time the rate limit allows this connection to send another request."""
        next_request_at = -math.inf
        while True:
            if (delay := next_request_at - time.monotonic()) > 0:
                time.sleep(delay)
            next_request_at = (
                time.monotonic() + self.connections / self.calls_per_second
            )
            yield

    def _target(self, lat: float | None, lon: float | None, city: str | None) -> str:
        parameters = {"lat": lat, "lon": lon, "name": city, KEY_PARAMETER: self.key}
        query = urlencode(
            {key: value for key, value in parameters.items() if value is not None}
        )
        return f"{urlsplit(self.endpoint).path.rstrip('/')}{RESOURCE}?{query}"

    def _call(
        self,
        connection: http.client.HTTPConnection,
        url: str,
        rate_limiter: Iterator[None],
    ) -> ServiceResponse:
        for attempt in range(1, self.attempts + 1):
            next(rate_limiter)
            (status, body, error), retry_after = self._request(connection, url)
            is_final = (
                error is None
                and status != http.client.TOO_MANY_REQUESTS
                and status < 500
            )
            if (
                is_final
                or attempt == self.attempts
                or retry_after > self.longest_wait_seconds
            ):
                break
            time.sleep(max(retry_after, self.backoff_seconds * 2 ** (attempt - 1)))
        return status, body, error

    def _request(
        self, connection: http.client.HTTPConnection, url: str
    ) -> tuple[ServiceResponse, float]:
        try:
            connection.request("GET", url)
            response = connection.getresponse()
            body = self._without_key(response.read().decode(errors="replace"))
            return (response.status, body, None), _parse_retry_after(
                response.getheader("Retry-After", "")
            )
        except (OSError, http.client.HTTPException) as exc:
            connection.close()
            return (None, None, self._without_key(f"{type(exc).__name__}: {exc}")), 0

    def _without_key(self, message: str) -> str:
        return message.replace(quote_plus(self.key), "***").replace(self.key, "***")
