"""Helpers for detecting and mitigating data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    identifier,
    aliased_columns,
)
from smogline.storage import materialize

# Maximum group size to collect and sort in a single task.
SORT_LIMIT = 100_000

MAX_BROADCAST_GROUPS = 20_000


def min_task_count(rows: DataFrame) -> int:
    """Return the minimum task count for a stage: the larger of default parallelism and shuffle partitions."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a fan-out join. Adaptive execution sees only input bytes, and would coalesce partitions."""
    return rows.repartition(min_task_count(rows), *keys)


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Return the same rows, prepared for a join back to the possibly skewed input they were aggregated from.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. By default, Spark would
    reuse the aggregation's partitioning instead, so this hides it from the planner.
    """
    return select_with_pushdown_barrier(
        aggregated, [], **{name: identifier(name) for name in aggregated.columns}
    )


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys and `group_size` of groups with more than `limit` rows, or None if there are none.

    The result gets a broadcast hint if it is small enough. Larger results fall back to a shuffle join.
    """
    large_groups = (
        rows.groupBy(*keys)
        .agg(*aliased_columns(group_size="count(*)"))
        .where(f"group_size > {limit:d}")
    )
    head = large_groups.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_GROUPS:
        return materialize(large_groups)
    return broadcast(rows.sparkSession.createDataFrame(head)) if head.num_rows else None


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int, superset: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most `limit` rows, and the remaining rows if any. Keys must not be null.

    If given, group sizes come from `superset`: the unfiltered input, from which only the key columns are read.
    """
    large_groups = find_large_groups(
        rows if superset is None else superset, keys, limit
    )
    if large_groups is None:
        return rows, None
    return rows.join(large_groups, list(keys), "anti"), rows.join(
        large_groups, list(keys), "semi"
    )
