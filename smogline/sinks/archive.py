"""Roll up old readings into an hourly archive per site to bound the size of the readings table."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smogline.functions import clock
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.operators.soundness import NUMBERS_VALID, sound_readings
from smogline.schema import IS_HIGH, POLLUTANTS, SITE_COLUMNS
from smogline.sinks.readings_table import ParquetReadings
from smogline.sinks.versioned import PartitionSegment, VersionedTable

_KEY_COLUMNS = [*SITE_COLUMNS, "hour_start"]
_SUM_COLUMNS = [f"sum_{name}" for name in POLLUTANTS]
_SCHEMA = f"""city STRING, lat DOUBLE, lon DOUBLE, hour_start TIMESTAMP_NTZ, readings BIGINT, high_readings BIGINT,
    max_aqi INT, {sql_list(f"{name} DOUBLE" for name in _SUM_COLUMNS)}"""


class HourlyArchive:
    """Hourly aggregates of readings that have expired from the readings table.

    No transaction spans the table and the archive, so a move takes two idempotent steps. The commit that removes
    readings from the table also records their old segments under a new move ID (the `ticket` metadata key). The archive
    then aggregates those segments and records the same ID. Each run first finishes any move not recorded in the archive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.hours = VersionedTable(spark, path, _SCHEMA, "date(hour_start)")

    def read(self) -> DataFrame:
        """Return one row per site and clock hour, with reading counts and the mean of each pollutant."""
        means = aliased_columns(
            **{f"mean_{name}": f"sum_{name} / readings" for name in POLLUTANTS}
        )
        return self.hours.read().select(
            *_KEY_COLUMNS, "readings", "high_readings", "max_aqi", *means
        )

    def expire(self, table: ParquetReadings, cut_off: date) -> None:
        """Archive valid readings dated before `cut_off`. Their IDs are retained so that a replay cannot reinsert them."""
        self._finish_move(table)
        if expired_segments := [
            segment
            for segment in table.pieces()
            if segment.partition < cut_off.isoformat()
        ]:
            expired_df = table.files.read_pieces(expired_segments)
            is_valid = f"{NUMBERS_VALID} AND {clock.epoch_minute()} IS NOT NULL"
            partitions = set(
                table.files.partitions_of(table.by_day(expired_df.where(is_valid)))
            )
            if segments_to_archive := [
                segment
                for segment in expired_segments
                if segment.partition in partitions
            ]:
                retained_df = table.files.read_pieces(segments_to_archive).where(
                    f"({is_valid}) IS NOT TRUE"
                )
                table.files.swap(
                    segments_to_archive,
                    table.by_day(retained_df),
                    ticket=uuid.uuid4().hex,
                    leaving=segments_to_archive,
                )
                self._finish_move(table)

    def _finish_move(self, table: ParquetReadings) -> None:
        metadata = table.files.notes()
        if pending_segments := list(
            map(PartitionSegment._make, metadata.get("leaving", ()))
        ):
            if self.hours.notes().get("ticket") != metadata["ticket"]:
                self._add(
                    table.files.read_pieces(pending_segments),
                    {segment.partition for segment in pending_segments},
                    metadata["ticket"],
                )
            table.files.note(leaving=[])

    def _add(self, readings: DataFrame, partitions: set[str], move_id: str) -> None:
        per_reading_columns = aliased_columns(
            hour_start=clock.hour_start("hour"),
            readings="1L",
            high_readings=f"bigint({IS_HIGH})",
            max_aqi="aqi",
            **dict(zip(_SUM_COLUMNS, POLLUTANTS)),
        )
        new_df = sound_readings(readings).select(*SITE_COLUMNS, *per_reading_columns)
        sums = {
            name: f"sum({name})"
            for name in ("readings", "high_readings", *_SUM_COLUMNS)
        }
        merged_df = (
            self.hours.read(partitions)
            .union(new_df)
            .groupBy(*_KEY_COLUMNS)
            .agg(*aliased_columns(max_aqi="max(max_aqi)", **sums))
        )
        self.hours.replace(merged_df, partitions, ticket=move_id)
