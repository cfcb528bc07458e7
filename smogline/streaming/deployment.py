"""Wiring for the ingest, process and monitor jobs, with a standard layout for checkpoints and side outputs."""

from collections.abc import Callable, Mapping
from functools import cached_property, reduce
from typing import Any, Literal
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from smogline.functions import clock
from smogline.functions.expressions import aliased_columns, text
from smogline.functions.strict_json import parse
from smogline.operators.readings import REJECT_SCHEMA, parse_unvalidated_readings
from smogline.schema import ALERT_SCHEMA, AQI_THRESHOLD
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.console import Console
from smogline.sinks.readings_table import ParquetReadings, ReadingsTable
from smogline.sources.service import Service
from smogline.sources.topics import GROUP_ID, FolderTopic, Start, Topic
from smogline.streaming.ingest import FAILED_CALL_SCHEMA, IngestJob
from smogline.streaming.monitor import SHOWN_SCHEMA, MonitorJob
from smogline.streaming.process import ProcessJob


class Deployment:
    """Builds the jobs, storing checkpoints, quarantines and any default topics or table under the shared `folder`.

    The jobs communicate only through JSON messages on the two topics, and each can be restarted independently. A
    consumer whose `client` properties set a consumer group uses a separate checkpoint for that group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        readings: Topic | None = None,
        alerts: Topic | None = None,
        table: ReadingsTable | None = None,
        console: Console = Console(),
    ):
        self.spark = spark
        self.folder = folder
        self.readings = readings or FolderTopic(spark, f"{folder}/topics/readings")
        self.alerts = alerts or FolderTopic(spark, f"{folder}/topics/alerts")
        self.table = table or ParquetReadings(spark, f"{folder}/table")
        self.console = console

    @cached_property
    def failed_calls(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/quarantine/calls", FAILED_CALL_SCHEMA
        )

    @cached_property
    def rejects(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/quarantine/readings", REJECT_SCHEMA)

    @cached_property
    def shown(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/shown", SHOWN_SCHEMA)

    def _checkpoint(self, job_name: str, group_id: str | None) -> str:
        return f"{self.folder}/checkpoints/{job_name}" + (
            f"-{quote(group_id, safe='')}" if group_id else ""
        )

    def _basics(
        self, job_name: str, client: Mapping[str, str] | None = None
    ) -> dict[str, Any]:
        return {
            "checkpoint": self._checkpoint(job_name, (client or {}).get(GROUP_ID)),
            "console": self.console,
        }

    def ingest(
        self, locations: Callable[[], DataFrame], service: Service, **settings: Any
    ) -> IngestJob:
        sinks = {"readings": self.readings, "quarantine": self.failed_calls}
        return IngestJob(
            locations=locations,
            service=service,
            **sinks,
            **self._basics("ingest"),
            **settings,
        )

    def process(self, **settings: Any) -> ProcessJob:
        sinks = {"table": self.table, "alerts": self.alerts, "quarantine": self.rejects}
        common_settings = self._basics("process", settings.get("client"))
        return ProcessJob(
            readings=self.readings, **sinks, **common_settings, **settings
        )

    def monitor(self, **settings: Any) -> MonitorJob:
        common_settings = self._basics("monitor", settings.get("client"))
        return MonitorJob(
            alerts=self.alerts, shown=self.shown, **common_settings, **settings
        )

    def lag(
        self, job_name: Literal["process", "monitor"], group_id: str | None = None
    ) -> DataFrame:
        """Return one row of consumer lag metrics from a group's checkpoint, without advancing its offsets.

        `lag_seconds` is the topic's latest send time minus the earliest send time of any unconsumed record.
        """
        topic = {"process": self.readings, "monitor": self.alerts}[job_name]
        earliest_unconsumed_at = "min(if(passed, NULL, sent_at))"
        metrics = aliased_columns(
            group_id=text(group_id or job_name),
            consumed="count_if(passed)",
            waiting="count_if(NOT passed)",
            last_offset="max(if(passed, offset, NULL))",
            end_offset="max(offset)",
            lag_seconds=f"coalesce({clock.elapsed(earliest_unconsumed_at, 'max(sent_at)', 1_000_000)}, 0)",
        )
        return (
            topic.read()
            .select(
                "*",
                *aliased_columns(
                    passed=topic.passed(self._checkpoint(job_name, group_id))
                ),
            )
            .agg(*metrics)
        )

    def chain(
        self,
        locations: Callable[[], DataFrame],
        service: Service,
        threshold: int = AQI_THRESHOLD,
        **ingest_settings: Any,
    ) -> tuple[IngestJob, ProcessJob, MonitorJob]:
        """Build all three jobs, upstream first. Consumers read from the earliest offset, so any start order works."""
        return (
            self.ingest(locations, service, **ingest_settings),
            self.process(threshold=threshold, start_at=Start.EARLIEST),
            self.monitor(start_at=Start.EARLIEST),
        )

    def accounts(self) -> DataFrame:
        """Return reconciliation counts of published, stored, rejected and alerted readings by date, time and city."""
        outputs = {
            "published": parse_unvalidated_readings(self.readings.read()),
            "stored": self.table.read(),
            "rejected": parse_unvalidated_readings(self.rejects.read()),
            "shown": parse(self.shown.read(), "value", ALERT_SCHEMA).select("record.*"),
        }
        group_keys = ["date", "time", "city"]
        tagged = (
            df.selectExpr(*group_keys, f"'{output}' AS output")
            for output, df in outputs.items()
        )
        counts = aliased_columns(
            **{output: f"count_if(output = '{output}')" for output in outputs}
        )
        return reduce(DataFrame.union, tagged).groupBy(*group_keys).agg(*counts)
