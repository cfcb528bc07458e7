"""Topics: ordered logs of unkeyed text messages, backed by Kafka or a shared directory."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession

from smogline.functions.expressions import sql_list, aliased_columns
from smogline.schema import TOPIC_RECORD_SCHEMA
from smogline.storage import OwnedFolder, SharedPath, read_parquet

# Offsets are interleaved across this many parallel writers or partitions to keep them unique within a topic.
_LANES = 1 << 20

# The client property that identifies a consumer group.
GROUP_ID = "group.id"


class Start(StrEnum):
    """The starting offset for a consumer's first run. Later runs resume from its checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """Reads return `offset`, `sent_at` and `value` columns. Writes require a `value` column."""

    spark: SparkSession

    def stream(
        self,
        start: Start,
        checkpoint: str,
        client_config: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Stream the topic for the consumer with the given `checkpoint` location and `client_config` properties."""

    def passed(self, checkpoint: str) -> str:
        """Return a SQL predicate matching the records the consumer has committed, according to its checkpoint."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Append the messages with at-least-once delivery."""


def _committed_position(checkpoint: SharedPath) -> dict | None:
    """Return the checkpointed offsets of a single-source streaming query's last committed batch, if any."""
    batch_ids = [int(name) for name in (checkpoint / "commits").names()]
    return (
        json.loads(
            (checkpoint / f"offsets/{max(batch_ids)}").read_text().splitlines()[-1]
        )
        if batch_ids
        else None
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed."""

    spark: SparkSession
    servers: str
    name: str
    max_records_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, **settings: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **settings, **self.options}

    def _read_options(self, **settings: object) -> dict[str, object]:
        parallelism = self.spark.sparkContext.defaultParallelism
        return self._options(subscribe=self.name, minPartitions=parallelism, **settings)

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            *aliased_columns(
                offset=f"offset * {_LANES} + partition",
                sent_at="CAST(timestamp AS TIMESTAMP_NTZ)",
                value="make_valid_utf8(CAST(value AS STRING))",
            )
        )

    def stream(
        self,
        start: Start,
        checkpoint: str,
        client_config: Mapping[str, str] | None = None,
    ) -> DataFrame:
        properties = {
            f"kafka.{name}": value for name, value in (client_config or {}).items()
        }
        options = self._read_options(
            startingOffsets=Start(start).value,
            maxOffsetsPerTrigger=self.max_records_per_batch,
        )
        return self._as_records(
            self.spark.readStream.load(format="kafka", **options | properties)
        )

    def passed(self, checkpoint: str) -> str:
        if not (position := _committed_position(SharedPath(self.spark, checkpoint))):
            return "false"
        next_offsets = sql_list(
            f"{int(partition)}L, {offset:d}L"
            for partition, offset in position[self.name].items()
        )
        return f"(offset div {_LANES} < try_element_at(map({next_offsets}), offset % {_LANES})) IS TRUE"

    def read(self) -> DataFrame:
        return self._as_records(
            self.spark.read.load(format="kafka", **self._read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        payload = messages.selectExpr("CAST(value AS BINARY) AS value")
        payload.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )


class FolderTopic:
    """A file-based topic that needs no broker and supports one publisher at a time.

    Each publish adds a segment: a numbered directory of Parquet files, committed by an atomic rename, with a metadata
    file holding an upper bound on its offsets. The segment count is cached, so publishing never lists the topic directory.
    """

    _END = "_end-offset"

    def __init__(
        self, spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.max_bytes_per_batch = max_bytes_per_batch
        self.folder.make_folder()
        self._segments = 0

    def _end_of(self, segment_index: int) -> int:
        return int((self.folder.numbered(segment_index) / self._END).read_text())

    def end_offset(self) -> int | None:
        """Return an upper bound on existing offsets that all future offsets will exceed, or None if there are no segments."""
        self._segments = self.folder.count_numbered(self._segments)
        return self._end_of(self._segments - 1) if self._segments else None

    def attach(self, segment: SharedPath, end_offset: int) -> None:
        """Commit a fully written directory as the topic's next segment. Its offsets must not exceed `end_offset`."""
        segment.add_text(self._END, str(end_offset))
        self._segments = self.folder.count_numbered(self._segments)
        segment.move_to(self.folder.numbered(self._segments))
        self._segments += 1

    def passed(self, checkpoint: str) -> str:
        """Return a predicate matching whole consumed segments, even if `max_bytes_per_batch` deferred some of their files."""
        checkpoint_dir = SharedPath(self.spark, checkpoint)
        if not (position := _committed_position(checkpoint_dir)):
            return "false"
        log_path = checkpoint_dir / f"sources/0/{position['logOffset']:d}"
        _, *entries = (
            (
                log_path
                if log_path.exists()
                else SharedPath(self.spark, f"{log_path}.compact")
            )
            .read_text()
            .splitlines()
        )
        last_segment = max(
            int(json.loads(entry)["path"].split("/")[-2]) for entry in entries
        )
        return f"offset <= {self._end_of(last_segment)}"

    def stream(
        self,
        start: Start,
        checkpoint: str,
        client_config: Mapping[str, str] | None = None,
    ) -> DataFrame:
        def resolve_last_skipped_offset() -> str:
            end_offset = self.end_offset() if Start(start) is Start.LATEST else None
            return "" if end_offset is None else str(end_offset)

        last_skipped_offset = SharedPath(self.spark, checkpoint).remember(
            "skipped-through", resolve_last_skipped_offset
        )
        reader = self.spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        records = reader.parquet(str(self.folder), recursiveFileLookup=True)
        return (
            records.where(f"offset > {int(last_skipped_offset)}")
            if last_skipped_offset
            else records
        )

    def read(self) -> DataFrame:
        return read_parquet(self.spark, TOPIC_RECORD_SCHEMA, [self.folder])

    def publish(self, messages: DataFrame) -> None:
        base_offset = (self.end_offset() or 0) + 1
        row_index_expr = f"(monotonically_increasing_id() & {(1 << 33) - 1})"
        offset_expr = (
            f"{base_offset}L + {row_index_expr} * {_LANES} + spark_partition_id()"
        )
        segment = OwnedFolder(self.folder, "_draft")
        records = messages.coalesce(_LANES).select(
            *aliased_columns(offset=offset_expr, sent_at="localtimestamp()"), "value"
        )
        observation = Observation()
        records.observe(
            observation, *aliased_columns(last="max(offset)")
        ).write.parquet(str(segment), mode="append")
        if (max_offset := observation.get["last"]) is None:
            segment.remove()
        else:
            self.attach(segment, max_offset)
