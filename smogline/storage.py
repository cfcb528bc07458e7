"""Paths on the cluster's shared file system, and scratch storage for truncating DataFrame lineage."""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogline.session import configured

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

# Spark sorts a task's rows by partition unless the writer limit exceeds the partition count (here true, false and null).
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in Spark's JVM, for file system and JDBC calls that PySpark does not wrap."""
    return getattr(spark._jvm, name)


class SharedPath:
    """A file or directory on any Hadoop file system. Intended for small metadata files; Spark reads and writes the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = java_class(spark, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding hidden ones that Spark's readers ignore."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would take far longer than the listing itself.
        paths = java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            java_class(self.spark, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbered(self, index: int) -> SharedPath:
        """Return the path of entry `index` in a directory whose entries are numbered consecutively from 0."""
        return self / f"{index:012d}"

    def count_numbered(self, lower_bound: int = 0) -> int:
        """Count the numbered entries by exponential search, using O(log n) lookups for n entries beyond `lower_bound`."""
        step = 1
        while self.numbered(lower_bound + step - 1).exists():
            lower_bound, step = lower_bound + step, 2 * step
        search_range = range(lower_bound, lower_bound + step - 1)
        return lower_bound + bisect_left(
            search_range, True, key=lambda index: not self.numbered(index).exists()
        )

    def local_path(self) -> str | None:
        """Return the local file system path, or None if this path is not on a mounted disk."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def draft(self) -> SharedPath:
        """Return a unique staging path in this directory for in-progress output. Readers ignore it."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, failing if it already exists."""
        if target.exists():
            raise FileExistsError(
                f"{target} exists already; is a second writer running?"
            )
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory."""
        staging_path = self.draft()
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self / name)

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read the file `name` in this directory, first creating it from `default_factory` if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            self.add_text(name, default_factory())
        return file_path.read_text()


class OwnedFolder(SharedPath):
    """A randomly named directory created by this process. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def _scratch_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smogline-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    scratch_dir = OwnedFolder(_scratch_root(spark), purpose)
    scratch_dir.remove_on_exit()
    return str(scratch_dir)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under `spark.checkpoint.dir` that is removed after the block."""
    temp_dir = OwnedFolder(_scratch_root(spark), purpose)
    try:
        yield str(temp_dir)
    finally:
        temp_dir.remove()


def read_parquet(
    spark: SparkSession, schema: StructType | str, directories: Iterable[object]
) -> DataFrame:
    """Recursively read all Parquet files under `directories`, returning an empty DataFrame if there are none."""
    paths = list(map(str, directories))
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _write_and_read(
    frame: DataFrame, path: str, reader: SparkSession, split_by: str | None = None
) -> DataFrame:
    if split_by:
        with configured(frame.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            frame.write.parquet(f"{path}/rows", partitionBy=split_by)
        return reader.read.schema(frame.schema).parquet(f"{path}/rows")
    frame.write.parquet(f"{path}/rows")
    return read_parquet(reader, frame.schema, [path])


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once into a scratch table, which survives executor loss and gives the planner size statistics."""
    return _write_and_read(
        frame, scratch_folder(frame.sparkSession, "stage"), frame.sparkSession
    )


@contextmanager
def materialized(
    frame: DataFrame, reader: SparkSession | None = None, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but the table is deleted when the context exits and can be read from another session.

    With `split_by`, the table is partitioned by that boolean column so that filters on it use partition pruning.
    """
    with temporary_folder(frame.sparkSession, "stage") as temp_dir:
        yield _write_and_read(frame, temp_dir, reader or frame.sparkSession, split_by)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` until the context exits. Lost partitions are recomputed, so it must be deterministic."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
