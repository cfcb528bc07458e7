"""A per-city daily summary, updated incrementally with new and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession

from smogline.algorithms.keys import find_existing_keys
from smogline.functions import clock
from smogline.functions.expressions import aliased_columns
from smogline.operators.readings import decode_readings, deduplicate_storable
from smogline.schema import IS_HIGH
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.storage import materialized

_SUMMARY_SCHEMA = "date STRING, city STRING, readings BIGINT, high_readings BIGINT, max_aqi INT, added BIGINT"


def _summarise(readings: DataFrame, added: str) -> DataFrame:
    metrics = aliased_columns(
        readings="count(*)",
        high_readings=f"count_if({IS_HIGH})",
        max_aqi="max(aqi)",
        added=added,
    )
    return readings.groupBy("date", "city").agg(*metrics)


class DailySummary:
    """Aggregates `history`, a fixed snapshot of the readings table, together with all messages merged since.

    Each merge first appends its new readings to a ledger. The summary's metadata records how many ledger entries
    have been applied, so the next merge recovers from a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        self._history = history
        self._ledger = BatchLog(
            spark,
            f"{path}/ledger",
            "message_id STRING, date STRING, city STRING, aqi INT",
        )
        self.table = VersionedTable(
            spark,
            f"{path}/table",
            _SUMMARY_SCHEMA,
            partition_by=clock.date_partition_value("date"),
        )

    def create(self) -> None:
        """Build the summary table from the history snapshot if it does not exist."""
        if not self.table.exists():
            self.table.replace(_summarise(self._history, added="0L"), ledger_entries=0)

    def merge(self, records: DataFrame) -> None:
        """Merge readings with new ids from the topic `records`, rewriting only the affected day partitions."""
        self.create()
        known_ids = self._history.select("message_id").union(
            self._ledger.read().select("message_id")
        )
        with materialized(
            deduplicate_storable(decode_readings(records)).to(self._ledger.schema)
        ) as batch_df:
            new_df = batch_df.join(
                find_existing_keys(batch_df, known_ids, "message_id"),
                "message_id",
                "anti",
            )
            self._ledger.append(new_df, f"{len(self._ledger.labels()):012d}")

        entries = self._ledger.labels()
        pending_df = self._ledger.read(entries[self.table.notes()["ledger_entries"] :])
        partitions = self.table.partitions_of(pending_df)
        totals = aliased_columns(
            readings="sum(readings)",
            high_readings="sum(high_readings)",
            max_aqi="max(max_aqi)",
            added="sum(added)",
        )
        merged_df = self.table.read(partitions).unionByName(
            _summarise(pending_df, added="count(*)")
        )
        self.table.replace(
            merged_df.groupBy("date", "city").agg(*totals),
            partitions,
            ledger_entries=len(entries),
        )
