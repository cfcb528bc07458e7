"""Per-city notification rate limiting, bypassed when the AQI rises."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from smogline.algorithms.skew import SORT_LIMIT, split_by_group_size
from smogline.functions import clock
from smogline.functions.expressions import aliased_columns
from smogline.schema import IS_HIGH
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.sources.topics import Topic
from smogline.storage import materialized
from smogline.streaming.view import ReadingView, publish_events, is_batch_applied

# Each fold step represents `readings` readings. A step with a null offset holds a city's cooldown state: the time
# and AQI of its last notification, and the number of readings suppressed since.
_STEP_SCHEMA = (
    "city STRING, message_offset BIGINT, sent BIGINT, aqi INT, readings BIGINT"
)


def _cooldown_fold_expr(cooldown_micros: int) -> str:
    """Build SQL that folds a city's `steps` into notifications (with suppressed counts) and its new cooldown state."""

    def build_step(offset: str, sent: str, aqi: str, readings: str) -> str:
        return f"struct(bigint({offset}) AS message_offset, {sent} AS sent, {aqi} AS aqi, {readings} AS readings)"

    # A block that notifies will be expanded. Estimating its notification time lets the same pass find later ones.
    notified_at = f"if(next.readings > 1, least(next.sent, city.wait.sent + {cooldown_micros}), next.sent)"
    notification = build_step(
        "next.message_offset", "next.sent", "next.aqi", "city.wait.readings"
    )
    suppressed_state = build_step(
        "NULL", "city.wait.sent", "city.wait.aqi", "city.wait.readings + next.readings"
    )
    return f"""aggregate(
        steps,
        struct(slice(steps, 1, 0) AS notified, {build_step("NULL", "bigint(NULL)", "int(NULL)", "0L")} AS wait),
        (city, next) -> CASE
            WHEN next.message_offset IS NULL THEN struct(city.notified AS notified, next AS wait)
            WHEN next.sent - city.wait.sent < {cooldown_micros} AND next.aqi <= city.wait.aqi
                THEN struct(city.notified AS notified, {suppressed_state} AS wait)
            ELSE struct(
                array_append(city.notified, {notification}) AS notified,
                {build_step("NULL", notified_at, "next.aqi", "0L")} AS wait) END,
        city -> array_append(city.notified, city.wait))"""


@dataclass(kw_only=True)
class AlertCooldown(ReadingView):
    """Notifies a city at most once per `wait_minutes`, unless its AQI exceeds that of the last notification.

    Each decision depends on the previous one, so a city's high readings are folded in offset order. To handle skew,
    a city with more than `sort_limit` of them in a batch is folded in blocks of `block_size` instead. A block whose
    maximum send time and AQI would not notify is suppressed entirely, and only the few others are expanded.
    """

    wait_minutes: int = 180
    notify: Topic | None = None
    sort_limit: int = SORT_LIMIT
    block_size: int = 2048

    @cached_property
    def waits(self) -> VersionedTable:
        return self.open_buckets("waits", _STEP_SCHEMA, ["city"])

    @cached_property
    def notifications(self) -> BatchLog:
        schema = """message_offset BIGINT, message_id STRING, city STRING, sent_at TIMESTAMP_NTZ, aqi INT,
            suppressed_before BIGINT"""
        return self.open_log("notifications", schema)

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.waits, label):
            return
        high_readings = batch.where(f"{self.COUNTS} AND {IS_HIGH}")
        steps = high_readings.select(
            "*", *aliased_columns(sent=clock.epoch_micros("sent_at"), readings="1L")
        ).to(self.waits.schema)
        small_groups, large_groups = split_by_group_size(
            steps, ["city"], self.sort_limit
        )
        buckets = self.waits.partitions_of(steps)
        cooldown_state = self.waits.read(buckets)
        with ExitStack() as stack:
            steps = (
                small_groups
                if large_groups is None
                else small_groups.unionByName(
                    self._condense(large_groups, cooldown_state, stack)
                )
            )
            folded = stack.enter_context(
                materialized(self._walked(steps, cooldown_state))
            )
            notified_offsets = folded.selectExpr(
                "message_offset", "readings AS suppressed_before"
            )
            publish_events(
                notified_offsets.join(high_readings, "message_offset"),
                self.notifications,
                label,
                self.notify,
            )
            self.waits.replace(
                folded.where("message_offset IS NULL"), buckets, batch=label
            )

    def _walked(self, steps: DataFrame, cooldown_state: DataFrame) -> DataFrame:
        sorted_steps = aliased_columns(
            steps="sort_array(collect_list(struct(message_offset, sent, aqi, readings)))"
        )
        steps_by_city = (
            cooldown_state.unionByName(steps).groupBy("city").agg(*sorted_steps)
        )
        return steps_by_city.selectExpr(
            "city",
            f"inline({_cooldown_fold_expr(self.wait_minutes * clock.MICROS_PER_MINUTE)})",
        )

    def _condense(
        self, steps: DataFrame, cooldown_state: DataFrame, stack: ExitStack
    ) -> DataFrame:
        """Collapse steps into block summaries without changing the result of the fold.

        Blocks are expanded iteratively until no collapsed block triggers a notification.
        """
        sort_keys = ["city", "message_offset"]
        sorted_steps = steps.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        block_id = aliased_columns(
            block=f"monotonically_increasing_id() div {self.block_size:d}"
        )
        block_steps = stack.enter_context(
            materialized(sorted_steps.select("*", *block_id))
        )
        block_aggs = aliased_columns(
            message_offset="min(message_offset)",
            sent="max(sent)",
            aqi="max(aqi)",
            readings="count(*)",
        )
        collapsed_blocks = stack.enter_context(
            materialized(block_steps.groupBy("city", "block").agg(*block_aggs))
        )
        while True:
            condensed = (
                block_steps.join(collapsed_blocks, ["city", "block"], "anti")
                .unionByName(collapsed_blocks)
                .drop("block")
            )
            suppressed_blocks = stack.enter_context(
                materialized(
                    collapsed_blocks.join(
                        self._walked(condensed, cooldown_state), sort_keys, "anti"
                    )
                )
            )
            if suppressed_blocks.count() == collapsed_blocks.count():
                return condensed
            collapsed_blocks = suppressed_blocks

    def read(self) -> DataFrame:
        return self.notifications.read()
