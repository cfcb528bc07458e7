"""A dataset directory with one Parquet table per record type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogline.operators.soundness import sound_readings
from smogline.schema import LOCATION_SCHEMA, READING
from smogline.session import prepare


@dataclass(frozen=True)
class Dataset:
    """Reads the tables under `folder`, each a file or directory named `<table>.parquet`.

    Query plans start here on a caller-supplied session, so opening a dataset configures that session for its messages.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _topic(self, table: str, offset_col: str) -> DataFrame:
        records = self._read(
            table, f"{offset_col} BIGINT, sent_at TIMESTAMP_NTZ, value STRING"
        )
        return records.withColumnRenamed(offset_col, "offset")

    def locations(self) -> DataFrame:
        """Read the locations to poll. May contain duplicate rows."""
        return self._read("locations", LOCATION_SCHEMA)

    def location_uploads(self) -> DataFrame:
        """Read the JSON uploads to the locations table, sequenced by `upload_id`. May contain duplicate rows."""
        return self._read(
            "location_uploads",
            "upload_id BIGINT, uploaded_at TIMESTAMP_NTZ, value STRING",
        )

    def poll_cycles(self) -> DataFrame:
        """Read the poll cycles, each of which is one pass over the locations."""
        return self._read("poll_cycles", "cycle_id BIGINT, started_at TIMESTAMP_NTZ")

    def api_responses(self) -> DataFrame:
        """Read the recorded API responses. May contain duplicate rows."""
        schema = """response_id BIGINT, cycle_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ,
            status INT, body STRING, error STRING"""
        return self._read("api_responses", schema)

    def reading_messages(self) -> DataFrame:
        """Read the archived readings topic as topic records."""
        return self._topic("reading_messages", "message_offset")

    def alert_messages(self) -> DataFrame:
        """Read the archived alerts topic as topic records."""
        return self._topic("alert_messages", "alert_offset")

    def stored_readings(self) -> DataFrame:
        """Read the readings table."""
        return self._read("stored_readings", READING)

    def sound_readings(self) -> DataFrame:
        """Return the stored readings that pass the data quality checks for analysis."""
        return sound_readings(self.stored_readings())
