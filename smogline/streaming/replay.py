"""Replay an archived topic as a live stream, for backfills and recovery testing."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame

from smogline.functions.expressions import aliased_columns, text
from smogline.sources.topics import FolderTopic
from smogline.streaming.job import StreamJob

RECORDS_PER_CORE = 2_000_000
MIN_CHUNKS = 2
_SMALLEST_FILE_RECORDS = 10_000


def compute_chunk_end_offsets(
    records: DataFrame, min_chunks: int = MIN_CHUNKS
) -> list[int]:
    """Return the end offsets of `min_chunks` equal-width chunks, or more if needed to fit cluster capacity."""
    record_count, min_offset, max_offset = records.selectExpr(
        "count(*)", "min(offset)", "max(offset)"
    ).first()
    if not record_count:
        return []
    capacity = RECORDS_PER_CORE * records.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(min_chunks, math.ceil(record_count / capacity))
    return sorted(
        {
            min_offset + (max_offset - min_offset) * chunk // num_chunks
            for chunk in range(1, num_chunks + 1)
        }
    )


def last_offset_before(records: DataFrame, cutoff: str) -> int | None:
    """Return the highest offset sent before `cutoff` (yyyy-MM-dd HH:mm), or None if there is none."""
    return (
        records.where(f"sent_at < TIMESTAMP_NTZ{text(cutoff)}")
        .selectExpr("max(offset)")
        .first()[0]
    )


def split_at_send_time(records: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Return the records before the first offset sent at or after `cutoff` (yyyy-MM-dd HH:mm), and the rest."""
    split_offset = (
        records.where(f"sent_at >= TIMESTAMP_NTZ{text(cutoff)}")
        .selectExpr("min(offset)")
        .first()[0]
    )
    before_split = "true" if split_offset is None else f"offset < {split_offset}"
    return records.where(before_split), records.where(f"NOT {before_split}")


class Replay:
    """Publishes `records` to the folder topic at `path` in offset order, one chunk at a time.

    Offsets and send times are preserved. `ends` lists the inclusive end offset of each chunk. These must be
    ascending and greater than any offset already in the topic.
    """

    def __init__(
        self, records: DataFrame, path: str, ends: Sequence[int] | None = None
    ):
        ends = compute_chunk_end_offsets(records) if ends is None else ends
        self.topic = FolderTopic(records.sparkSession, path)
        self._staged = self.topic.folder.draft()
        self._waiting = deque(enumerate(ends))
        if ends:
            when_clauses = " ".join(
                f"WHEN offset <= {end_offset} THEN {chunk}"
                for chunk, end_offset in enumerate(ends)
            )
            range_error = "raise_error('a record lies beyond the last chunk')"
            chunked = records.select(
                "offset",
                "sent_at",
                "value",
                *aliased_columns(chunk=f"CASE {when_clauses} ELSE {range_error} END"),
            )
            # Archives are usually sorted by offset, so without a limit each chunk would end up in a few large files.
            num_files = (
                2 * len(ends) * records.sparkSession.sparkContext.defaultParallelism
            )
            writer = chunked.write.option(
                "maxRecordsPerFile",
                max(records.count() // num_files, _SMALLEST_FILE_RECORDS),
            )
            writer.parquet(str(self._staged), partitionBy="chunk")

    def release(self) -> bool:
        """Publish the next chunk to the topic. Return False if there was none left to publish."""
        if not self._waiting:
            return False
        chunk, end_offset = self._waiting.popleft()
        segment = self._staged / f"chunk={chunk}"
        segment.make_folder()
        self.topic.attach(segment, end_offset)
        return True

    def release_all(self) -> FolderTopic:
        while self.release():
            pass
        return self.topic

    def feed(self, *jobs: StreamJob) -> None:
        """Publish the remaining chunks. After each chunk, the jobs restart from their checkpoints and catch up."""
        for _ in range(max(1, len(self._waiting))):
            self.release()
            for job in jobs:
                job.catch_up()
