"""The process job: store deduplicated readings, alert on high AQI and quarantine invalid records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from smogline.functions.expressions import aliased_columns
from smogline.operators.alerts import encode_alerts, build_alerts
from smogline.operators.readings import (
    DECODABLE,
    decode_readings,
    deduplicate_storable,
    rejects,
    to_storage_rows,
)
from smogline.schema import AQI_THRESHOLD
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.console import Console
from smogline.sinks.readings_table import ReadingsTable
from smogline.sources.topics import Start, Topic
from smogline.storage import cached
from smogline.streaming.job import StreamJob

JOURNAL_SCHEMA = (
    "message_offset BIGINT, message_id STRING, outcome STRING, alerted BOOLEAN"
)


@dataclass(kw_only=True)
class ProcessJob(StreamJob):
    """Decodes each record once and fans it out to three sinks. There is no watermark, so late data is never dropped.

    The sinks do not share a transaction. Table and quarantine writes are exactly-once, while an alert may be
    republished with the same id after a crash. The optional `journal` logs the outcome of every record. With
    `strict`, an invalid record fails the job before any of its batch is written. Alerts are published first, so
    the table write never delays them. `client` holds the broker client properties.
    """

    readings: Topic
    table: ReadingsTable
    alerts: Topic
    quarantine: BatchLog
    threshold: int = AQI_THRESHOLD
    start_at: Start = Start.LATEST
    strict: bool = False
    journal: BatchLog | None = None
    console: Console = Console()
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    # Without a grace period, readings that just triggered alerts would not be stored until the job restarts.
    stop_grace_seconds: ClassVar[float] = 60.0

    def stream(self) -> DataFrame:
        self.table.create()
        records = self.readings.stream(self.start_at, self.checkpoint, self.client)
        return decode_readings(records, self.strict, self.table.holds_nul)

    def handle(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as decoded:
            alert_messages = encode_alerts(
                build_alerts(decoded.where(DECODABLE), self.threshold)
            )
            self.alerts.publish(alert_messages)
            self.console.show(alert_messages)
            deduplicated = deduplicate_storable(decoded)
            if self.journal:
                # Write the journal before the insert; afterwards every id would look like a duplicate.
                with self.table.unseen(deduplicated) as new_readings:
                    self.journal.append(self._outcomes(decoded, new_readings), label)
            with self.table.batch(label):
                self.table.insert(to_storage_rows(deduplicated))
            self.quarantine.append(rejects(decoded), label)

    def _outcomes(self, decoded: DataFrame, new_readings: DataFrame) -> DataFrame:
        return decoded.join(
            new_readings.selectExpr("message_offset", "'stored' AS fate"),
            "message_offset",
            "left",
        ).select(
            "message_offset",
            *aliased_columns(
                message_id=f"if({DECODABLE}, message_id, NULL)",
                outcome="coalesce(reason, fate, 'duplicate')",
                alerted=f"{DECODABLE} AND aqi > {self.threshold:d}",
            ),
        )
