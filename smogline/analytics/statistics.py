"""Exact statistics per city and site, computed over valid readings only.

`valid_readings` is the output of `sound_readings`. Reports that must first detect skewed groups take the `stored`
readings instead, where counting only needs to read the key columns.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from smogline.algorithms.percentiles import (
    exact_percentiles,
    percentile_of,
    percentiles_by_counting,
)
from smogline.algorithms.skew import SORT_LIMIT, split_by_group_size
from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
    number,
)
from smogline.operators.soundness import sound_readings
from smogline.schema import POLLUTANTS, SITE_COLUMNS
from smogline.storage import materialize

# Slopes closer to zero than this count as neither rising nor falling.
FLAT_SLOPE_TOLERANCE = 1e-6


def city_percentiles(
    stored: DataFrame,
    percents: Sequence[int] = (50, 90, 98),
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return exact percentiles and the maximum of each pollutant per city."""
    percentiles = exact_percentiles(
        sound_readings(stored),
        ["city"],
        POLLUTANTS,
        [*percents, 100],
        sort_limit,
        stored,
    )
    column_names = [*(f"p{percent}" for percent in percents), "max_value"]
    return percentiles.unpivot(
        ["city", "readings"], list(POLLUTANTS), "pollutant", "picks"
    ).select(
        "city",
        "pollutant",
        "readings",
        *aliased_columns(
            **{name: f"picks[{index}]" for index, name in enumerate(column_names)}
        ),
    )


def pollutant_correlations(
    valid_readings: DataFrame, min_readings: int = 24
) -> DataFrame:
    """Return the Pearson correlation of each pollutant pair per city, or null if either pollutant is constant."""
    pairs = list(combinations(POLLUTANTS, 2))
    moments = aliased_columns(
        readings="count(*)",
        # Merging partial aggregates leaves floating-point error in the standard deviation of a constant column.
        **{
            f"spread_{name}": f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
            for name in POLLUTANTS
        },
        **{f"{a}_with_{b}": f"covar_pop({a}, {b})" for a, b in pairs},
    )
    stack_args = sql_list(
        f"'{a}', '{b}', {a}_with_{b}, spread_{a} * spread_{b}" for a, b in pairs
    )
    correlation = aliased_columns(
        correlation="if(spreads > 0, greatest(-1D, least(1D, covariance / spreads)), NULL)"
    )
    return (
        valid_readings.groupBy("city")
        .agg(*moments)
        .where(f"readings >= {min_readings:d}")
        .selectExpr(
            "*",
            f"stack({len(pairs)}, {stack_args}) AS (pollutant_a, pollutant_b, covariance, spreads)",
        )
        .select("city", "pollutant_a", "pollutant_b", "readings", *correlation)
    )


def _deviations_by_sorting(readings: DataFrame, min_readings: int) -> DataFrame:
    """Add per-site medians and median absolute deviations to each reading in one shuffle. For small groups only."""
    grouped = readings.groupBy(*SITE_COLUMNS).agg(
        *aliased_columns(
            kept=f"collect_list(struct(message_id, {sql_list(POLLUTANTS)}))"
        )
    )

    def with_median(df: DataFrame, prefix: str, array_template: str) -> DataFrame:
        sorted_arrays = {
            f"ordered_{name}": f"sort_array({array_template.format(name=name)})"
            for name in POLLUTANTS
        }
        medians = {
            f"{prefix}_{name}": percentile_of(f"ordered_{name}", 50)
            for name in POLLUTANTS
        }
        return df.select("*", *aliased_columns(**sorted_arrays)).select(
            *df.columns, *aliased_columns(**medians)
        )

    site_medians = with_median(
        grouped.where(f"size(kept) >= {min_readings:d}"), "usual", "kept.{name}"
    )
    site_deviations = with_median(
        site_medians,
        "spread",
        "transform(kept.{name}, value -> abs(value - usual_{name}))",
    )
    return site_deviations.selectExpr("* EXCEPT (kept)", "inline(kept)")


def _deviations_by_counting(readings: DataFrame, min_readings: int) -> DataFrame:
    """Add per-site medians and median absolute deviations to each reading, for groups of any size."""

    def with_median(df: DataFrame, prefix: str, value_template: str) -> DataFrame:
        values = df.select(
            *SITE_COLUMNS,
            *aliased_columns(
                **{name: value_template.format(name=name) for name in POLLUTANTS}
            ),
        )
        medians = percentiles_by_counting(values, SITE_COLUMNS, POLLUTANTS, [50]).where(
            f"readings >= {min_readings:d}"
        )
        median_cols = aliased_columns(
            **{f"{prefix}_{name}": f"{name}[0]" for name in POLLUTANTS}
        )
        return df.join(
            materialize(medians.select(*SITE_COLUMNS, *median_cols)), list(SITE_COLUMNS)
        )

    return with_median(
        with_median(readings, "usual", "{name}"), "spread", "abs({name} - usual_{name})"
    )


def pollutant_spikes(
    stored: DataFrame,
    factor: float = 10,
    min_readings: int = 24,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return values that exceed their site's median by more than `factor` times the median absolute deviation."""
    readings = sound_readings(stored).select("message_id", *SITE_COLUMNS, *POLLUTANTS)
    small_groups, large_groups = split_by_group_size(
        readings, SITE_COLUMNS, sort_limit, superset=stored
    )
    readings_with_stats = _deviations_by_sorting(small_groups, min_readings)
    if large_groups is not None:
        readings_with_stats = readings_with_stats.unionByName(
            _deviations_by_counting(materialize(large_groups), min_readings)
        )

    def is_spike(value: str, median: str, mad: str) -> str:
        return f"({mad} > 0 AND {value} - {median} > {number(factor)} * {mad})"

    stack_args = sql_list(
        f"'{name}', {name}, usual_{name}, spread_{name}" for name in POLLUTANTS
    )
    return (
        readings_with_stats.where(
            " OR ".join(
                is_spike(name, f"usual_{name}", f"spread_{name}") for name in POLLUTANTS
            )
        )
        .selectExpr(
            "message_id",
            "city",
            f"stack({len(POLLUTANTS)}, {stack_args}) AS (pollutant, measured, usual, spread)",
        )
        .where(is_spike("measured", "usual", "spread"))
        .selectExpr("message_id", "pollutant", "city", "measured", "usual", "spread")
        .select("*", *aliased_columns(score="(measured - usual) / spread"))
    )


def city_trends(valid_readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each city's Theil-Sen PM2.5 trend: the median of the pairwise slopes between its daily means.

    Slopes are computed in one array per city, whose size depends on the number of days rather than of readings.
    """
    later_days_expr = "slice(series, position + 2, size(series))"
    slope_expr = "(later.pm25 - earlier.pm25) / (later.day - earlier.day)"
    pairwise_slopes_expr = f"flatten(transform(series, (earlier, position) -> transform({later_days_expr}, later -> {slope_expr})))"
    city_series = (
        valid_readings.groupBy("city", "date")
        .agg(*aliased_columns(pm25="avg(fine_particles2_5)"))
        .groupBy("city")
        .agg(
            *aliased_columns(
                days="count(*)",
                series="sort_array(collect_list(struct(unix_date(date(date)) AS day, pm25)))",
            )
        )
        .where(f"days >= {max(min_days, 2):d}")
    )
    metrics = aliased_columns(
        slope_per_day="(slopes[int((size(slopes) - 1) div 2)] + slopes[int(size(slopes) div 2)]) / 2",
        rising_pairs=f"bigint(size(filter(slopes, slope -> slope > {number(FLAT_SLOPE_TOLERANCE)})))",
        falling_pairs=f"bigint(size(filter(slopes, slope -> slope < {number(-FLAT_SLOPE_TOLERANCE)})))",
    )
    return select_with_pushdown_barrier(
        city_series, ["city", "days"], slopes=f"sort_array({pairwise_slopes_expr})"
    ).select("city", "days", *metrics)
