"""CSV export of the readings table for external consumers, partitioned by day, with a manifest for reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from smogline.functions import clock
from smogline.functions.expressions import aliased_columns
from smogline.schema import IS_HIGH, READING, READING_COLUMNS
from smogline.storage import SharedPath

MANIFEST_SCHEMA = """folder STRING, readings BIGINT, cities BIGINT, high_readings BIGINT, city_characters BIGINT,
    min_id STRING, max_id STRING"""

# Standard CSV that preserves text exactly. Spark's defaults trim whitespace and escape quotes with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport:
    """Writes each day's rows to `readings/folder=<day>` and its statistics to `manifest/folder=<day>` under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._readings = SharedPath(spark, f"{path}/readings")
        self._manifest = SharedPath(spark, f"{path}/manifest")

    def export(self, readings: DataFrame) -> None:
        """Export `readings`, overwriting only the day partitions present in the input."""
        export_df = readings.select(
            *READING_COLUMNS,
            *aliased_columns(folder=clock.date_partition_value("date")),
        )
        self._replace_days(export_df, self._readings)
        days = [row.folder for row in export_df.select("folder").distinct().collect()]
        aggregations = aliased_columns(
            readings="count(*)",
            cities="count(DISTINCT city)",
            high_readings=f"count_if({IS_HIGH})",
            city_characters="sum(length(city))",
            min_id="min(message_id)",
            max_id="max(message_id)",
        )
        csv_df = self.read()
        self._replace_days(
            csv_df.where(csv_df.folder.isin(days)).groupBy("folder").agg(*aggregations),
            self._manifest,
        )

    def read(self) -> DataFrame:
        """Read the exported readings with the table's schema plus the `folder` partition column."""
        return self._read(self._readings, f"{READING.toDDL()}, folder STRING")

    def manifest(self) -> DataFrame:
        """Return one row of statistics per partition, computed by reading back the exported files."""
        return self._read(self._manifest, MANIFEST_SCHEMA).selectExpr(
            "folder", "* EXCEPT (folder)"
        )

    @staticmethod
    def _replace_days(df: DataFrame, path: SharedPath) -> None:
        writer = df.hint("rebalance", "folder").write.partitionBy("folder")
        writer.options(
            partitionOverwriteMode="dynamic", quoteAll=True, **_CSV_OPTIONS
        ).csv(str(path), mode="overwrite")

    def _read(self, path: SharedPath, schema: str) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
            .csv(str(path))
        )
        # The CSV reader parses empty fields as null, but the table contains no nulls.
        return df.fillna("")
