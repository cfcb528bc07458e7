"""An append-only Parquet table with idempotent batch writes, used for quarantines and event outputs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogline.storage import SharedPath, read_parquet


class BatchLog:
    """Stores each batch in a folder named after its label, committed with a single rename."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.folder.make_folder()

    def labels(self) -> list[str]:
        return self.folder.names()

    def read(self, labels: list[str] | None = None) -> DataFrame:
        """Read the batches with the given labels, or all batches by default."""
        paths = (
            [self.folder]
            if labels is None
            else [f"{self.folder}/{label}" for label in labels]
        )
        return read_parquet(self.spark, self.schema, paths)

    def stream(self) -> DataFrame:
        """Read all batches as a streaming DataFrame. Each reader tracks its own progress."""
        return self.spark.readStream.schema(self.schema).parquet(
            str(self.folder), recursiveFileLookup=True
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows, unless a batch with this label already exists."""
        target_path = self.folder / label
        if not target_path.exists():
            staging_path = self.folder.draft()
            df.to(self.schema).write.parquet(str(staging_path))
            staging_path.move_to(target_path)

    def append_missing(self, df: DataFrame, key_column: str) -> None:
        """Append the rows whose key is not yet in the log. Intended for batch jobs, whose reruns may overlap arbitrarily."""
        self.append(
            df.join(self.read().select(key_column), key_column, "anti"),
            uuid.uuid4().hex,
        )
