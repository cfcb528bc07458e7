"""The ingest job: poll the service for every location on every cycle, and publish the readings."""

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from smogline.functions import clock
from smogline.functions.expressions import aliased_columns
from smogline.operators.calls import PollCycle, plan_calls
from smogline.operators.locations import select_poll_locations
from smogline.operators.readings import encode_readings
from smogline.operators.responses import flatten_responses
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.console import Console
from smogline.sources.service import Service
from smogline.sources.topics import Start, Topic
from smogline.storage import materialize, materialized
from smogline.streaming.job import StreamJob, job_id

POLL_PAUSE_SECONDS = 10.0
FAILED_CALL_SCHEMA = """cycle_id BIGINT, location_id BIGINT, message_id STRING, reason STRING,
    status INT, error STRING, body STRING"""
CALL_SCHEMA = "cycle_id BIGINT, location_id BIGINT, lat DOUBLE, lon DOUBLE, city STRING, message_id STRING"
_MAX_CYCLES_PER_BATCH = 32


def to_schedule_records(cycles: DataFrame) -> DataFrame:
    """Convert (`cycle_id`, `started_at`) rows to schedule topic records, with offsets ordered by start time, then ID."""
    epoch_second = clock.elapsed(clock.EPOCH, "started_at", 1_000_000)
    offset = f"shiftleft({epoch_second}, 24) + row_number() OVER (PARTITION BY {epoch_second} ORDER BY started_at, cycle_id)"
    return cycles.select(
        *aliased_columns(offset=offset, sent_at="started_at", value="string(cycle_id)")
    )


def poll_once(locations: DataFrame, service: Service) -> DataFrame:
    """Immediately call the service once per location. Each returned row holds a reading or a failure `reason`.

    For the real service, pass `HttpService(endpoint, key, calls_per_second)`. The responses are materialized, so
    reading the result again makes no further calls.
    """
    now = "localtimestamp()"
    cycle = PollCycle(
        0,
        *locations.sparkSession.range(1)
        .selectExpr(clock.format_date(now), clock.format_time(now))
        .first(),
    )
    calls = plan_calls([cycle], lambda: locations, uuid.uuid4().hex)
    return materialize(flatten_responses(service.answer(calls, [cycle.cycle_id])))


@dataclass(kw_only=True)
class IngestJob(StreamJob):
    """Publishes one reading per valid response. Failed calls are quarantined and do not stop the job.

    The job sleeps for `pause_seconds` after each cycle, regardless of its duration, and timestamps the next in the
    session time zone. With a `schedule`, each record on that topic triggers a cycle instead, timestamped with its
    send time. Either way the timestamp is part of the checkpointed input, so a cycle replayed after a crash keeps
    its timestamp and message IDs. The optional `journal` logs every call with its original request parameters.
    """

    locations: Callable[[], DataFrame]
    service: Service
    readings: Topic
    quarantine: BatchLog
    location_limit: int | None = None
    schedule: Topic | None = None
    console: Console = Console()
    journal: BatchLog | None = None
    pause_seconds: float = POLL_PAUSE_SECONDS
    interval_seconds: float = 0.1

    @property
    def poller_id(self) -> str:
        return job_id(self.readings.spark, self.checkpoint)

    def stream(self) -> DataFrame:
        if self.schedule:
            ticks = self.schedule.stream(Start.EARLIEST, self.checkpoint)
        else:
            rate_stream = self.readings.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            ticks = rate_stream.select(
                "value", *aliased_columns(offset="value", sent_at="localtimestamp()")
            )
        cycle_columns = aliased_columns(
            cycle_id="bigint(value)",
            date=clock.format_date("sent_at"),
            time=clock.format_time("sent_at"),
        )
        return ticks.select("offset", *cycle_columns)

    def rest(self) -> None:
        time.sleep(self.pause_seconds)

    def handle(self, batch: DataFrame, label: str) -> None:
        pending_cycles = (
            PollCycle(*row[1:])
            for row in batch.coalesce(1)
            .sortWithinPartitions("offset")
            .toLocalIterator()
        )
        # With no pause configured, batch the cycles so that they share Spark jobs.
        for chunk_index, cycles in enumerate(
            batched(pending_cycles, 1 if self.pause_seconds else _MAX_CYCLES_PER_BATCH)
        ):
            if chunk_index:
                self.rest()
            self._poll(cycles, f"{label}-{cycles[0].cycle_id}")

    def _poll(self, cycles: tuple[PollCycle, ...], label: str) -> None:
        calls = plan_calls(
            cycles,
            lambda: select_poll_locations(self.locations(), self.location_limit),
            self.poller_id,
        )
        calls = calls.select("*", *aliased_columns(requested="struct(lat, lon)"))
        responses = flatten_responses(
            self.service.answer(calls, [cycle.cycle_id for cycle in cycles])
        )
        # Materialize rather than cache: recomputing a lost cache would call the service again, and responses may differ.
        with materialized(
            responses.selectExpr(
                "* EXCEPT (body)", "if(reason IS NULL, NULL, body) AS body"
            )
        ) as results:
            messages = encode_readings(results.where("reason IS NULL"))
            self.readings.publish(messages)
            self.quarantine.append(results.where("reason IS NOT NULL"), label)
            if self.journal:
                self.journal.append(
                    results.drop("lat", "lon").select("*", "requested.*"), label
                )
            self.console.show(messages)
