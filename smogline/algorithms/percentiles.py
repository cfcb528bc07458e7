"""Exact percentiles per group, for groups of any size.

Uses the nearest-rank method: the smallest value with at least the given percent of the group at or below it, without
interpolation. Values must be finite, and neither values nor keys may be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smogline.algorithms.running import with_preceding_aggregate
from smogline.algorithms.skew import SORT_LIMIT, split_by_group_size
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.storage import materialize

# Monotonic log-scale block index, with 64 blocks per doubling. A block holds at most 2^18 distinct 32-bit floats.
_VALUE_BLOCK = "if({0} = 0, 0, signum({0}) * floor((log2(abs({0})) + 1100) * 64))"


def percentile_of(sorted_values: str, percent: int) -> str:
    """Return a SQL expression for a percentile of a sorted array."""
    return f"element_at({sorted_values}, int(greatest(1, (size({sorted_values}) * {percent:d}L + 99) div 100)))"


def percentiles_by_sorting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute `exact_percentiles` in one shuffle, for groups that are known to be small."""
    sorted_values = aliased_columns(
        **{name: f"sort_array(collect_list({name}))" for name in columns}
    )
    percentiles = {
        name: f"array({sql_list(percentile_of(name, percent) for percent in percents)})"
        for name in columns
    }
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(readings="count(*)"), *sorted_values)
        .select(*keys, "readings", *aliased_columns(**percentiles))
    )


def percentiles_by_counting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute `exact_percentiles` from value counts, ranking the values in parallel blocks."""
    series_keys = [*keys, "_column"]
    values = df.unpivot(list(keys), list(columns), "_column", "_value")
    counts = materialize(values.groupBy(*series_keys, "_value").count())
    sizes = counts.groupBy(*series_keys).agg(*aliased_columns(readings="sum(count)"))
    ranked = with_preceding_aggregate(
        counts, "sum", "count", series_keys, "_value", [_VALUE_BLOCK]
    ).join(sizes, series_keys)

    def percentile_expr(name: str, percent: int) -> str:
        return f"min(_value) FILTER (WHERE _column = '{name}' AND (preceding + count) * 100 >= readings * {percent:d})"

    percentiles = {
        name: f"array({sql_list(percentile_expr(name, percent) for percent in percents)})"
        for name in columns
    }
    return ranked.groupBy(*keys, "readings").agg(*aliased_columns(**percentiles))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    sort_limit: int = SORT_LIMIT,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its keys, its row count as `readings`, and an array of percentiles per column."""
    small_groups, large_groups = split_by_group_size(
        df.select(*keys, *columns), keys, sort_limit, superset
    )
    result = percentiles_by_sorting(small_groups, keys, columns, percents)
    return (
        result
        if large_groups is None
        else result.union(
            percentiles_by_counting(large_groups, keys, columns, percents)
        )
    )
