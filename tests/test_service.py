"""The HTTP client, over connections whose socket is a script. The key and all answers are made up for the tests."""

import http.client
import io
import json
import time
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit

import pytest

from smogline.sources.service import HttpService, open_connection
from smogline.streaming.ingest import poll_once
from tests.support.compare import collect_rows
from tests.support.records import body_text, make_dataframe

API_KEY = "made up/key"


def scripted_service(respond, **overrides):
    """Build an HttpService that exchanges real HTTP over fake sockets backed by `respond(target, request_count)`."""

    class FakeSocket:
        def __init__(self):
            self.targets = []

        def sendall(self, request):
            self.targets.append(request.decode().split()[1])

        def makefile(self, mode):
            status, body, *headers = respond(self.targets[-1], len(self.targets))
            lines = [
                f"HTTP/1.1 {status} X",
                *headers,
                f"Content-Length: {len(body.encode())}",
                "",
                body,
            ]
            return io.BytesIO("\r\n".join(lines).encode())

        def close(self):
            pass

    def connect(endpoint, timeout_seconds):
        connection = open_connection(endpoint, timeout_seconds)
        socket = FakeSocket()
        connection.connect = lambda: setattr(connection, "sock", socket)
        return connection

    defaults = {
        "calls_per_second": 1e6,
        "connections": 1,
        "backoff_seconds": 0,
        "connect": connect,
    }
    return HttpService("http://air.invalid/base/", API_KEY, **defaults | overrides)


def fetch_responses(spark, service, locations=((1.5, -2.0, "A & B"),)):
    requests = [(str(index), *location) for index, location in enumerate(locations)]
    return collect_rows(
        service.answer(
            make_dataframe(
                spark,
                requests,
                "message_id STRING, lat DOUBLE, lon DOUBLE, city STRING",
            )
        )
    )


def test_request_includes_location_and_api_key(spark):
    def respond(target, request_count):
        query = parse_qs(urlsplit(target).query)
        return (200 if query.pop("appid") == [API_KEY] else 401), json.dumps(
            [urlsplit(target).path, query]
        )

    rows = fetch_responses(
        spark, scripted_service(respond), [(1.5, -2.0, "A & Ü"), (None, 3.0, None)]
    )
    assert {
        row["message_id"]: (row["status"], *json.loads(row["body"])) for row in rows
    } == {
        "0": (
            200,
            "/base/data/2.5/air_pollution",
            {"lat": ["1.5"], "lon": ["-2.0"], "name": ["A & Ü"]},
        ),
        "1": (200, "/base/data/2.5/air_pollution", {"lon": ["3.0"]}),
    }


@pytest.mark.parametrize(
    ("statuses", "final"),
    [
        ([429, 503, 200], (200, "3")),
        ([None, 200], (200, "2")),
        ([500] * 9, (500, "3")),
        ([404, 200], (404, "1")),
    ],
)
def test_only_transient_errors_are_retried(spark, statuses, final):
    def respond(target, request_count):
        if statuses[request_count - 1] is None:
            raise TimeoutError("timed out")
        return statuses[request_count - 1], str(request_count)

    (row,) = fetch_responses(spark, scripted_service(respond))
    assert (row["status"], row["body"], row["error"]) == (*final, None)


@pytest.mark.parametrize(
    ("wait", "status"), [("1", 200), ("Fri, 01 Jan 2100 00:00:00 GMT", 429)]
)
def test_retry_respects_retry_after_header(spark, wait, status):
    request_times = []

    def respond(target, request_count):
        request_times.append(time.monotonic())
        return (
            (429, "", f"Retry-After: {wait}")
            if request_times[-1] - request_times[0] < 1
            else (200, "")
        )

    assert [
        row["status"] for row in fetch_responses(spark, scripted_service(respond))
    ] == [status]


def test_poll_once_requests_each_location_once(spark):
    service = scripted_service(
        lambda target, request_count: (
            (404, "") if "Lost" in target else (200, body_text(aqi=request_count))
        )
    )
    locations_df = make_dataframe(
        spark,
        [(1.0, 2.0, name) for name in ("A", "B", "Lost")],
        "lat DOUBLE, lon DOUBLE, name STRING",
    )
    result_df = poll_once(locations_df, service)
    assert dict(result_df.select("city", "reason").collect()) == {
        "A": None,
        "B": None,
        "Lost": "fetch_failed",
    }
    assert result_df.selectExpr("max(aqi)").first()[0] <= 3


def test_api_key_is_redacted(spark):
    def raise_connection_error(target, request_count):
        raise ConnectionError(f"{target} with {API_KEY}")

    for service in (
        scripted_service(raise_connection_error),
        scripted_service(lambda target, request_count: (401, f"{target} {API_KEY}")),
    ):
        output = repr([service, fetch_responses(spark, service)])
        assert "***" in output
        assert "made" not in output


def test_rate_limit_is_split_across_connections(spark):
    service = scripted_service(
        lambda target, request_count: (200, repr(time.time())),
        calls_per_second=40,
        connections=2,
    )
    request_times = sorted(
        float(row["body"])
        for row in fetch_responses(spark, service, [(0.0, 0.0, "A")] * 24)
    )
    assert len(request_times) == 24
    assert all(later - earlier > 0.1 for earlier, later in pairwise(request_times[::8]))


def test_url_scheme_determines_connection_type():
    assert isinstance(
        open_connection("https://air.invalid", 1), http.client.HTTPSConnection
    )
    assert open_connection("http://air.invalid:81", 7).timeout == 7
    with pytest.raises(ValueError, match="endpoint"):
        HttpService("air.invalid", API_KEY)
