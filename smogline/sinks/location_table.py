"""The locations table read by the poller, updated by merging uploaded changes."""

from pyspark.sql import DataFrame, SparkSession

from smogline.algorithms.keys import first_per_key
from smogline.operators.locations import apply_uploads
from smogline.operators.uploads import decode_uploads
from smogline.schema import LOCATION_SCHEMA
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.sources.warehouse import extract
from smogline.storage import cached


def decode_location_uploads(uploads: DataFrame) -> DataFrame:
    return decode_uploads(uploads, LOCATION_SCHEMA, id_column="location_id")


class LocationTable:
    """Stores one current row per location. Pass `read` to the ingest job so that it sees each update atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, f"{path}/table", LOCATION_SCHEMA.toNullable().toDDL()
        )
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", "upload_id BIGINT, error STRING, value STRING"
        )

    def create(self, locations: DataFrame) -> None:
        """Create the table from the deduplicated `locations` if it does not exist."""
        if not self._table.exists():
            self._table.replace(locations.distinct())

    def read(self) -> DataFrame:
        return self._table.read()

    def select(self, statement: str) -> DataFrame:
        """Run a SQL statement with `locations` bound to the current snapshot of this table."""
        return extract(self._table.spark, statement, {"locations": self.read()})

    def merge(self, uploads: DataFrame) -> None:
        """Apply the valid uploads and quarantine the rest.

        Batches must arrive in `upload_id` order. The table stores the last processed id as a high-water mark, so
        redelivered uploads are not applied twice and cannot overwrite later ones.
        """
        high_water_mark = self._table.notes().get("last_upload_id")
        pending_df = (
            uploads
            if high_water_mark is None
            else uploads.where(f"upload_id > {high_water_mark:d}")
        )
        max_upload_id = pending_df.selectExpr("max(upload_id)").first()[0]
        if max_upload_id is None:
            return
        with cached(decode_location_uploads(pending_df)) as decoded_df:
            invalid_df = first_per_key(
                decoded_df.where("error IS NOT NULL"), ["upload_id"], "upload_id"
            )
            self.quarantine.append_missing(invalid_df, "upload_id")
            self._table.replace(
                apply_uploads(self.read(), decoded_df.where("error IS NULL")),
                last_upload_id=max_upload_id,
            )
