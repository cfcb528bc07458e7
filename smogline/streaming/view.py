"""Base classes and helpers for live views: message deduplication and result storage under a single folder.

Topics deliver at least once, so duplicate ids are first detected in Spark's state store, where the cost of a batch
does not depend on the size of the history. The state is one offset per id, and views can share it. Each view then
aggregates the batch and merges the result into the affected partitions of its tables. Running this second step on
DataFrames allows partial aggregation of skewed keys, such as a city that sends a third of all readings.
"""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, Observation, SparkSession

from smogline.algorithms.keys import first_per_key
from smogline.functions import clock
from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
)
from smogline.functions.strict_json import encode
from smogline.operators.readings import STORABLE, decode_readings
from smogline.operators.soundness import NUMBERS_VALID
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.sources.topics import Start, Topic
from smogline.storage import SharedPath, cached, materialized
from smogline.streaming.job import StreamJob

# Duplicates can arrive at any time, so ids never expire and the state must be stored on disk instead of the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Batches up to this size need only one task and one file per log.
_SMALL_BATCH_ROWS = 10_000


@dataclass(kw_only=True)
class TopicJob(StreamJob):
    """A job that consumes the `source` topic and stores its checkpoint under `folder`.

    Spark fixes the number of `state_partitions` on the first run. It defaults to the session's shuffle partitions.
    """

    source: Topic
    folder: str
    start_at: Start = Start.EARLIEST
    state_partitions: int | None = None
    checkpoint: str = field(init=False)

    output_mode: ClassVar[str] = "update"

    def __post_init__(self) -> None:
        self.checkpoint = f"{self.folder}/checkpoint"

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def records(self) -> DataFrame:
        return self.source.stream(self.start_at, self.checkpoint)

    def query_settings(self) -> dict[str, str]:
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def handle(self, batch: DataFrame, label: str) -> None:
        # Materializing the batch commits the state exactly once, even if a replay has nothing left to write. It is
        # read back in the caller's session, because a stateful query's session has adaptive execution disabled.
        observation = Observation()
        with materialized(
            batch.observe(observation, *aliased_columns(count="count(*)")), self.spark
        ) as materialized_batch:
            if row_count := observation.get["count"]:
                with self.resolved(materialized_batch, row_count) as prepared_batch:
                    self.update(prepared_batch, label)

    @contextmanager
    def resolved(self, batch: DataFrame, row_count: int) -> Iterator[DataFrame]:
        """Yield the DataFrame to pass to `update` for a materialized micro-batch of `row_count` rows."""
        yield batch

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the results. An earlier attempt may have partially applied it."""


@dataclass(kw_only=True)
class DeduplicatingJob(TopicJob):
    """A job that sets `is_first` on the lowest-offset record for each `message_id`, across all batches."""

    # Message columns that `update` needs besides the offset. Must include `message_id`.
    COLUMNS: ClassVar[str] = "* EXCEPT (offset)"

    @abstractmethod
    def messages(self, records: DataFrame) -> DataFrame:
        """Convert records to messages with `offset` and `message_id`. A null id is never flagged `is_first`."""

    def prepare(self) -> None:
        """Run any setup required before the first batch."""

    def stream(self) -> DataFrame:
        # `dropDuplicates` is unsuitable because it keeps an arbitrary duplicate within a batch. Message payloads
        # bypass the aggregation in a separate branch, which keeps them out of the state store.
        self.prepare()
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        shuffled = self.messages(self.records()).repartition(num_partitions, "offset")
        # Both branches reuse this shuffle, and therefore the decoding, only if neither is pruned independently.
        messages = select_with_pushdown_barrier(
            shuffled, ["offset"], message=f"struct({self.COLUMNS})"
        )
        ids = messages.select("offset", "message.message_id").where(
            "message_id IS NOT NULL"
        )
        first_offsets = (
            ids.groupBy("message_id")
            .agg(*aliased_columns(offset="min(offset)"))
            .select("offset")
        )
        return messages.unionByName(
            first_offsets.repartition(num_partitions, "offset"),
            allowMissingColumns=True,
        )

    def handle(self, batch: DataFrame, label: str) -> None:
        # A null message marks an id's first offset. Both branches are partitioned by offset, so no shuffle is needed.
        flagged = batch.select(
            "*",
            *aliased_columns(
                is_first="bool_or(message IS NULL) OVER (PARTITION BY offset)"
            ),
        )
        super().handle(
            flagged.where("message IS NOT NULL").select(
                "offset", "message.*", "is_first"
            ),
            label,
        )

    @contextmanager
    def resolved(self, batch: DataFrame, row_count: int) -> Iterator[DataFrame]:
        with ExitStack() as stack:
            if row_count <= _SMALL_BATCH_ROWS:
                # Restore offset order after the shuffle, so that values are also summed in topic order.
                batch = stack.enter_context(
                    materialized(batch.coalesce(1).sortWithinPartitions("offset"))
                )
            yield stack.enter_context(cached(batch))


@dataclass(kw_only=True)
class LiveView(TopicJob):
    """A job that stores its results under `folder`. The number of `buckets` per table is fixed on the first run."""

    buckets: int = 8

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current result."""

    def open_table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def open_buckets(
        self, name: str, schema: str, keys: Sequence[str]
    ) -> VersionedTable:
        """Open a table hash-partitioned by `keys`, so that a batch rewrites only the affected buckets."""
        num_buckets = SharedPath(self.spark, f"{self.folder}/{name}").remember(
            "buckets", lambda: str(self.buckets)
        )
        return self.open_table(
            name, schema, f"pmod(hash({sql_list(keys)}), {int(num_buckets)})"
        )

    def open_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)


@dataclass(kw_only=True)
class ReadingView(LiveView, DeduplicatingJob):
    """A view of the readings topic. The `COUNTS` predicate selects each id's first storable message, if valid."""

    COUNTS: ClassVar[str] = "is_first AND sound"

    def messages(self, records: DataFrame) -> DataFrame:
        decoded = decode_readings(records).select(
            "*", *aliased_columns(offset="message_offset", minute=clock.epoch_minute())
        )
        return decoded.selectExpr(
            "* EXCEPT (message_id, date, time, reason, value)",
            f"if({STORABLE}, message_id, NULL) AS message_id",
            f"minute IS NOT NULL AND {NUMBERS_VALID} AS sound",
        )


@dataclass(kw_only=True)
class ViewGroup(DeduplicatingJob):
    """Updates several `views` of one topic from a single query, sharing the decoding and deduplication.

    The group's checkpoint replaces the per-view checkpoints, so each view must belong to the group from its first run.
    """

    views: Sequence[DeduplicatingJob]

    def __post_init__(self) -> None:
        super().__post_init__()
        message_methods = {getattr(type(view), "messages", None) for view in self.views}
        if len(message_methods) != 1 or None in message_methods:
            raise ValueError(
                "a group needs views that all deduplicate the same kind of message"
            )

    def messages(self, records: DataFrame) -> DataFrame:
        return self.views[0].messages(records)

    def prepare(self) -> None:
        for view in self.views:
            view.prepare()

    def update(self, batch: DataFrame, label: str) -> None:
        for view in self.views:
            view.update(batch, label)


def is_batch_applied(table: VersionedTable, label: str) -> bool:
    """Return whether the table's latest version was written by this batch."""
    last_label = table.notes().get("batch")
    if last_label and last_label.partition("-")[2] != label.partition("-")[2]:
        raise RuntimeError(
            "this view was built under another checkpoint, and would count its messages again"
        )
    return last_label == label


def merge_into(
    table: VersionedTable,
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    partitions: list[str] | None = None,
    **aggregations: str,
) -> list[str]:
    """Merge `rows` into the table by aggregating on `keys`, once per batch. Return the affected partitions.

    If `partitions` is omitted, `rows` is evaluated an extra time to determine them.
    """
    partitions = table.partitions_of(rows) if partitions is None else partitions
    if not is_batch_applied(table, label):
        merged = (
            table.read(partitions)
            .unionByName(rows)
            .groupBy(*keys)
            .agg(*aliased_columns(**aggregations))
        )
        table.replace(merged, partitions, batch=label)
    return partitions


def upsert_first_by_key(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    **metadata: object,
) -> None:
    """Idempotently upsert `rows`, keeping whichever existing or new row sorts first by `order_by` for each key."""
    partitions = table.partitions_of(rows)
    table.replace(
        first_per_key(
            table.read(partitions).union(rows.to(table.schema)), keys, order_by
        ),
        partitions,
        **metadata,
    )


def publish_events(
    events: DataFrame, log: BatchLog, label: str, topic: Topic | None
) -> None:
    """Append a batch's events to `log` exactly once, and publish them to the optional `topic` at least once."""
    log.append(events, label)
    if topic:
        topic.publish(encode(log.read([label]), log.schema))
