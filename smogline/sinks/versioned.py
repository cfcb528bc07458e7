"""A versioned Parquet table with atomic commits."""

import json
from collections import deque
from collections.abc import Iterable
from contextlib import suppress
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogline.functions.expressions import aliased_columns
from smogline.storage import OwnedFolder, SharedPath, read_parquet

# Tiered compaction: this many appends to a partition are merged into one segment, this many of those into one, and so on.
MERGE_FACTOR = 16


class ConflictError(RuntimeError):
    """A concurrent writer already replaced the same rows. The commit was not applied."""


class PartitionSegment(NamedTuple):
    """A directory of rows from one partition and the number of appends it contains (0 for a rewritten partition)."""

    partition: str
    folder: str
    appends: int


class VersionedTable:
    """A manifest-based Parquet table. Updating plain Parquet in place can lose or duplicate rows on a crash.

    Each change writes its rows to a new directory and commits by atomically renaming a small manifest that lists
    the current segments. Orphan files from a failed writer are not in any manifest and are never read.

    `partition_by` is a SQL expression whose value is safe in a directory name, such as a day. Without it, the table has
    a single partition. Appends may run concurrently with one other writer. A writer deletes its own directories once
    they have been unreferenced for `grace` further commits. It never deletes another writer's; see `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        grace: int = 20,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._part = f"string({partition_by})" if partition_by else "'all'"
        self._data = SharedPath(spark, f"{path}/data")
        self._manifests = SharedPath(spark, f"{path}/manifests")
        self._versions = 0
        self._pieces: list[PartitionSegment] = []
        self._notes: dict = {}
        self._written: dict[str, OwnedFolder] = {}
        self._recently_used: deque[set[str]] = deque(maxlen=grace + 1)

    def _refresh(self) -> None:
        num_versions = self._manifests.count_numbered(self._versions)
        if num_versions > self._versions:
            manifest = json.loads(
                self._manifests.numbered(num_versions - 1).read_text()
            )
            self._pieces, self._notes = [
                PartitionSegment(*segment) for segment in manifest["pieces"]
            ], manifest["notes"]
            self._versions = num_versions

    def exists(self) -> bool:
        """Return whether the table has any commits, even if it has no rows."""
        self._refresh()
        return self._versions > 0

    def notes(self) -> dict:
        """Return the metadata recorded by commits, such as how much input has been processed."""
        self._refresh()
        return self._notes

    def pieces(self, partitions: Iterable[str] | None = None) -> list[PartitionSegment]:
        """Return the current segments of the given partitions (all by default), oldest first."""
        self._refresh()
        selected = None if partitions is None else set(partitions)
        return [
            segment
            for segment in self._pieces
            if selected is None or segment.partition in selected
        ]

    def partitions(self) -> list[str]:
        return sorted({segment.partition for segment in self.pieces()})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            row.part
            for row in rows.select(*aliased_columns(part=self._part))
            .distinct()
            .collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (all by default)."""
        return self.read_pieces(self.pieces(partitions))

    def read_pieces(self, pieces: Iterable[PartitionSegment]) -> DataFrame:
        paths = (
            f"{self._data}/{segment.folder}/part={segment.partition}"
            for segment in pieces
        )
        return read_parquet(self.spark, self.schema, paths)

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories. They are safe to delete while no job is using the table."""
        referenced = {
            (folder, f"part={partition}") for partition, folder, _ in self._in_use()
        }
        on_disk = (
            (folder, part)
            for folder in self._data.names()
            for part in (self._data / folder).names() or [""]
        )
        return [
            f"{self._data}/{folder}/{part}"
            for folder, part in on_disk
            if (folder, part) not in referenced
        ]

    def _in_use(self) -> list[PartitionSegment]:
        return [
            *self.pieces(),
            *map(PartitionSegment._make, self._notes.get("leaving", ())),
        ]

    def note(self, **notes: object) -> None:
        """Commit a metadata-only update."""
        self._commit([], [], notes)

    def replace(
        self, rows: DataFrame, partitions: Iterable[str] | None = None, **notes: object
    ) -> None:
        """Overwrite the given partitions (all by default) with `rows`."""
        removed = self.pieces(partitions)
        added = self._write(rows, appends=0)
        retained_partitions = {
            segment.partition for segment in set(self.pieces()).difference(removed)
        }
        if overlap := retained_partitions.intersection(
            segment.partition for segment in added
        ):
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {sorted(overlap)}"
            )
        self._commit(removed, added, notes)

    def swap(
        self,
        pieces: list[PartitionSegment],
        rows: DataFrame,
        file_by: str | None = None,
        **notes: object,
    ) -> None:
        """Replace exactly the given segments with `rows`, preserving concurrent appends.

        With `file_by`, write one file per value of that integer column. Segments listed under the `leaving`
        metadata key are retained on disk.
        """
        self._commit(pieces, self._write(rows, 0, file_by), notes)

    def append(
        self,
        rows: DataFrame,
        to_remove: Iterable[PartitionSegment] = (),
        in_place: bool = False,
        **notes: object,
    ) -> None:
        """Append `rows` and drop the segments in `to_remove` in a single commit. Only the new rows are written.

        Small appends are compacted periodically, so a partition's segment count is logarithmic in its appends.
        With `in_place`, each task writes its own rows without a shuffle.
        """
        self._commit(
            list(to_remove), self._write(rows, appends=1, in_place=in_place), notes
        )
        appends = 1
        while to_compact := self._crowded(appends):
            appends *= MERGE_FACTOR
            with suppress(ConflictError):
                self._commit(
                    to_compact, self._write(self.read_pieces(to_compact), appends), {}
                )

    def _crowded(self, appends: int) -> list[PartitionSegment]:
        tier_segments = sorted(
            segment for segment in self.pieces() if segment.appends == appends
        )
        by_partition = (
            list(segments)
            for _, segments in groupby(tier_segments, lambda segment: segment.partition)
        )
        return [
            segment
            for segments in by_partition
            if len(segments) >= MERGE_FACTOR
            for segment in segments
        ]

    def _write(
        self,
        rows: DataFrame,
        appends: int,
        file_by: str | None = None,
        in_place: bool = False,
    ) -> list[PartitionSegment]:
        output_dir = OwnedFolder(self._data, f"{self._versions:012d}")
        self._written[output_dir.name] = output_dir
        partition_cols = {"part": "string"} | ({file_by: "long"} if file_by else {})
        output_schema = reduce(
            lambda schema, field: schema.add(*field),
            partition_cols.items(),
            StructType(list(self.schema)),
        )
        output_df = rows.select("*", *aliased_columns(part=self._part)).to(
            output_schema
        )
        if not in_place:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            output_df = (
                output_df.repartition(*partition_cols)
                if file_by
                else output_df.hint("rebalance", "part")
            )
        output_df.write.parquet(
            str(output_dir), mode="append", partitionBy=list(partition_cols)
        )
        return [
            PartitionSegment(name.removeprefix("part="), output_dir.name, appends)
            for name in output_dir.names()
        ]

    def _commit(
        self,
        removed: list[PartitionSegment],
        added: list[PartitionSegment],
        notes: dict,
    ) -> None:
        removed_set = set(removed)
        while True:
            current_segments = self.pieces()
            if not removed_set.issubset(current_segments):
                raise ConflictError(str(self._data))
            segments = [
                segment for segment in current_segments if segment not in removed_set
            ] + added
            with suppress(FileExistsError):
                manifest = json.dumps(
                    {"pieces": segments, "notes": self._notes | notes}
                )
                self._manifests.add_text(
                    self._manifests.numbered(self._versions).name, manifest
                )
                break
        self._recently_used.append({segment.folder for segment in self._in_use()})
        for name in self._written.keys() - set().union(*self._recently_used):
            self._written.pop(name).remove()
