"""Deduplication by message ID within a time horizon, using bounded state."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from smogline.algorithms.keys import first_per_key
from smogline.algorithms.running import INTEGER_BLOCKS, with_preceding_aggregate
from smogline.algorithms.skew import SORT_LIMIT, split_by_group_size
from smogline.functions import clock
from smogline.functions.expressions import floor_div, aliased_columns
from smogline.operators.readings import STORABLE, decode_readings
from smogline.schema import READING
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.storage import materialized
from smogline.streaming.view import LiveView, is_batch_applied


@dataclass(kw_only=True)
class RecentDedup(LiveView):
    """Emits each storable reading to the `passed` log, unless its ID was emitted at most `horizon_minutes` earlier.

    The horizon is measured in stream time: the maximum send time seen so far. A watermark would advance only between
    batches, making the result depend on batch boundaries. Any number of jobs can consume `passed.stream()`.
    """

    horizon_minutes: int = 60
    sort_limit: int = SORT_LIMIT

    output_mode = "append"

    @property
    def _horizon(self) -> int:
        return self.horizon_minutes * clock.MICROS_PER_MINUTE

    @cached_property
    def passed(self) -> BatchLog:
        return self.open_log(
            "passed",
            f"message_offset BIGINT, topic_time TIMESTAMP_NTZ, {READING.toDDL()}",
        )

    @cached_property
    def recent(self) -> VersionedTable:
        """Emit times of recent IDs, partitioned by hour so that expired state is evicted without rewriting files."""
        hour = floor_div("at", 60 * clock.MICROS_PER_MINUTE)
        return self.open_table("recent", "message_id STRING, at BIGINT", hour)

    def stream(self) -> DataFrame:
        return decode_readings(self.records()).drop("value")

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.recent, label):
            return
        sent_micros = clock.epoch_micros("sent_at")
        previous_stream_time = self.recent.notes().get("now", "NULL")
        (stream_time,) = batch.selectExpr(
            f"greatest(max({sent_micros}), {previous_stream_time})"
        ).first()
        records = batch.select(
            "message_offset", "message_id", "reason", *aliased_columns(sent=sent_micros)
        )
        with_running_max = with_preceding_aggregate(
            records, "max", "sent", [], "message_offset", INTEGER_BLOCKS
        ).where(STORABLE)
        with ExitStack() as stack:
            candidates = with_running_max.select(
                "message_id",
                "message_offset",
                *aliased_columns(
                    at=f"greatest(sent, preceding, {previous_stream_time})"
                ),
            )
            candidates = stack.enter_context(materialized(candidates))
            emitted = (
                self.recent.read()
                .join(candidates, "message_id", "semi")
                .withColumnRenamed("at", "passed_at")
            )
            deduplicated = stack.enter_context(
                materialized(self._choose(self._beyond(candidates, emitted), stack))
            )
            topic_time = aliased_columns(
                topic_time=f"{clock.EPOCH} + at * INTERVAL '0.000001' SECOND"
            )
            self.passed.append(
                batch.join(
                    deduplicated.select("message_offset", *topic_time), "message_offset"
                ),
                label,
            )
            cutoff_hour = (stream_time - self._horizon) // (
                60 * clock.MICROS_PER_MINUTE
            )
            expired = [
                segment
                for segment in self.recent.pieces()
                if int(segment.partition) < cutoff_hour
            ]
            self.recent.append(
                deduplicated.where(f"at >= {stream_time - self._horizon}"),
                expired,
                batch=label,
                now=stream_time,
            )

    def _beyond(self, candidates: DataFrame, emitted: DataFrame) -> DataFrame:
        """Drop candidates that fall within the horizon of an already emitted record with the same ID."""
        emitted = emitted.selectExpr(
            "message_id AS passed_id", f"passed_at + {self._horizon} AS until"
        )
        return candidates.join(
            emitted,
            (candidates.message_id == emitted.passed_id)
            & (candidates.at <= emitted.until),
            "anti",
        )

    def _choose(self, candidates: DataFrame, stack: ExitStack) -> DataFrame:
        """Deduplicate candidates within the batch.

        Each ID's records are folded as a single array. Skewed IDs are processed iteratively, one horizon at a time.
        """
        small_groups, large_groups = split_by_group_size(
            candidates, ["message_id"], self.sort_limit
        )
        fold_expr = f"""aggregate(copies, slice(copies, 1, 1), (passed, copy) ->
            if(copy.at - element_at(passed, -1).at > {self._horizon}, array_append(passed, copy), passed))"""
        records_by_id = small_groups.groupBy("message_id").agg(
            *aliased_columns(
                copies="sort_array(collect_list(struct(message_offset, at)))"
            )
        )
        results = [records_by_id.selectExpr("message_id", f"inline({fold_expr})")]
        while large_groups is not None and not large_groups.isEmpty():
            results.append(
                stack.enter_context(
                    materialized(
                        first_per_key(large_groups, ["message_id"], "message_offset")
                    )
                )
            )
            remaining = self._beyond(
                large_groups, results[-1].withColumnRenamed("at", "passed_at")
            )
            large_groups = stack.enter_context(materialized(remaining))
        return reduce(DataFrame.unionByName, results)

    def read(self) -> DataFrame:
        return self.passed.read()
