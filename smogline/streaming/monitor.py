"""The monitor job: consume the alerts topic and display its messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from smogline.sinks.batch_log import BatchLog
from smogline.sinks.console import Console
from smogline.sources.topics import Start, Topic
from smogline.streaming.job import StreamJob

SHOWN_SCHEMA = "alert_offset BIGINT, value STRING"


@dataclass(kw_only=True)
class MonitorJob(StreamJob):
    """Writes every non-null message value, unparsed, to the console and the `shown` log.

    `client` holds the broker client properties.
    """

    alerts: Topic
    shown: BatchLog
    start_at: Start = Start.LATEST
    console: Console = Console()
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        records = self.alerts.stream(self.start_at, self.checkpoint, self.client)
        return records.where("value IS NOT NULL").selectExpr(
            "offset AS alert_offset", "value"
        )

    def handle(self, batch: DataFrame, label: str) -> None:
        self.shown.append(batch, label)
        self.console.show(batch)
