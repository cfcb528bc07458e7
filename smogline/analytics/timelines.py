"""Air quality time series per site or city. `valid_readings` is the output of `sound_readings`.

Readings are aggregated to minutes or hours before any window function is applied, so the size of a window
partition depends only on the time range and not on how often a site is polled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smogline.algorithms.running import with_preceding_aggregate
from smogline.algorithms.skew import SORT_LIMIT, split_by_group_size, min_task_count
from smogline.functions import clock
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.operators.soundness import sound_readings
from smogline.schema import IS_HIGH, POLLUTANTS, SITE_COLUMNS
from smogline.storage import materialize

PARTITION_BY_SITE = f"PARTITION BY {sql_list(SITE_COLUMNS)}"


def site_hours(valid_readings: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute the given aggregates for each site and `hour` that has readings."""
    return valid_readings.groupBy(*SITE_COLUMNS, "hour").agg(
        *aliased_columns(**agg_exprs)
    )


def hourly_range_window(start: int | None, end: int) -> str:
    """Build a per-site range window between hour offsets from the current row. A `start` of None is unbounded."""

    def frame_bound(offset: int | None) -> str:
        return (
            "UNBOUNDED PRECEDING"
            if offset is None
            else f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
        )

    return f"OVER ({PARTITION_BY_SITE} ORDER BY hour RANGE BETWEEN {frame_bound(start)} AND {frame_bound(end)})"


def rolling_exposure(valid_readings: DataFrame) -> DataFrame:
    """Return each site's rolling 24-hour PM2.5 and 8-hour ozone means, or null below 75 percent window coverage."""
    metrics = {"hour_start": clock.hour_start("hour")}
    for pollutant, window_hours in (("pm25", 24), ("ozone", 8)):
        window = hourly_range_window(1 - window_hours, 0)
        metrics[f"hours_{window_hours}"] = f"int(count(*) {window})"
        metrics[f"{pollutant}_{window_hours}h"] = (
            f"if(count(*) {window} >= {window_hours * 3 // 4}, avg({pollutant}) {window}, NULL)"
        )
    return site_hours(
        valid_readings, pm25="avg(fine_particles2_5)", ozone="avg(ozone)"
    ).select(*SITE_COLUMNS, *aliased_columns(**metrics))


def hourly_gap_fill(valid_readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each site's hourly PM2.5 means, filling gaps of up to `max_gap_hours` by linear interpolation."""
    window = f"OVER ({PARTITION_BY_SITE} ORDER BY hour)"
    output_cols = aliased_columns(
        hour_start=clock.hour_start("hour + step"),
        pm25="if(step = 0, pm25, pm25 + (next_pm25 - pm25) * step / span)",
        readings="if(step = 0, readings, 0)",
        filled="step > 0",
    )
    return (
        site_hours(valid_readings, pm25="avg(fine_particles2_5)", readings="count(*)")
        .select(
            "*",
            *aliased_columns(
                span=f"lead(hour) {window} - hour", next_pm25=f"lead(pm25) {window}"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                step=f"explode(sequence(0, if(span - 1 <= {max_gap_hours:d}, span - 1, 0)))"
            ),
        )
        .select(*SITE_COLUMNS, *output_cols)
    )


def coverage_gaps(valid_readings: DataFrame, threshold_minutes: int = 240) -> DataFrame:
    """Return each site's gaps longer than `threshold_minutes`, with the number of hours in which no site reported."""
    site_minutes = valid_readings.select(*SITE_COLUMNS, "minute").distinct()
    gaps = site_minutes.select(
        *SITE_COLUMNS,
        *aliased_columns(
            first="minute",
            last=f"lead(minute) OVER ({PARTITION_BY_SITE} ORDER BY minute)",
        ),
    )
    gaps = gaps.where(f"last - first > {threshold_minutes:d}")

    # An hour minus its rank among active hours increases by one for each hour without readings. The ranking runs
    # in a single task, with at most 8,784 rows per year of history.
    active_hours = site_minutes.select(
        *aliased_columns(hour=clock.epoch_hour("minute"))
    ).distinct()
    ranked_hours = with_preceding_aggregate(active_hours, "sum", "1", [], "hour", [])
    for boundary in ("first", "last"):
        outages = ranked_hours.selectExpr(
            f"hour AS {boundary}_hour", f"hour - preceding AS {boundary}_outages"
        )
        gaps = gaps.select(
            "*", *aliased_columns(**{f"{boundary}_hour": clock.epoch_hour(boundary)})
        ).join(outages, f"{boundary}_hour")
    metrics = aliased_columns(
        gap_start=clock.minute_start("first"),
        gap_end=clock.minute_start("last"),
        minutes="last - first",
        outage_hours="last_outages - first_outages",
    )
    return gaps.select(*SITE_COLUMNS, *metrics)


def time_in_aqi_level(
    valid_readings: DataFrame, max_fill_minutes: int = 60
) -> DataFrame:
    """Return each site's daily minutes at each AQI level, forward-filling levels for up to `max_fill_minutes`."""
    minutes_per_day = clock.MINUTES_PER_DAY
    end_minute_expr = f"least(lead(minute) OVER ({PARTITION_BY_SITE} ORDER BY minute), minute + {max_fill_minutes:d})"
    return (
        valid_readings.groupBy(*SITE_COLUMNS, "minute")
        .agg(*aliased_columns(aqi="max(aqi)"))
        .select("*", *aliased_columns(until=end_minute_expr))
        .select(
            "*",
            *aliased_columns(
                day=f"explode(sequence(floor(minute / {minutes_per_day}), floor((until - 1) / {minutes_per_day})))"
            ),
        )
        .groupBy(*SITE_COLUMNS, "day", "aqi")
        .agg(
            *aliased_columns(
                minutes=f"sum(least(until, (day + 1) * {minutes_per_day}) - greatest(minute, day * {minutes_per_day}))"
            )
        )
        .select(
            *SITE_COLUMNS,
            *aliased_columns(date="string(date_from_unix_date(int(day)))"),
            "aqi",
            "minutes",
        )
    )


def aqi_transitions(
    valid_readings: DataFrame, lags: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return counts and probabilities of same-site transitions between hourly AQI levels, for each lag in hours."""
    future_aqi_cols = aliased_columns(
        **{
            f"after_{lag}": f"max(from_aqi) {hourly_range_window(lag, lag)}"
            for lag in lags
        }
    )
    stack_expr = f"stack({len(lags)}, {sql_list(f'{lag}, after_{lag}' for lag in lags)}) AS (lag_hours, to_aqi)"
    return (
        site_hours(valid_readings, from_aqi="max(aqi)")
        .select("from_aqi", *future_aqi_cols)
        .selectExpr("from_aqi", stack_expr)
        .where("to_aqi IS NOT NULL")
        .groupBy("lag_hours", "from_aqi", "to_aqi")
        .agg(*aliased_columns(pairs="count(*)"))
        .select(
            "*",
            *aliased_columns(
                probability="pairs / sum(pairs) OVER (PARTITION BY lag_hours, from_aqi)"
            ),
        )
    )


def pollution_episodes(valid_readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Return each city's runs of at least `min_hours` consecutive high-AQI hours, with their peak values."""
    hourly_aggs = aliased_columns(
        high_readings="count(*)",
        peak_aqi="max(aqi)",
        peak="max(struct(fine_particles2_5 AS pm25, -minute AS early))",
    )
    metrics = aliased_columns(
        start_at=clock.hour_start("min(hour)"),
        end_at=clock.hour_start("max(hour) + 1"),
        hours="count(*)",
        high_readings="sum(high_readings)",
        peak_aqi="max(peak_aqi)",
        peak_pm25="max(peak).pm25",
        peak_at=clock.minute_start("-max(peak).early"),
    )
    return (
        valid_readings.where(IS_HIGH)
        .groupBy("city", "hour")
        .agg(*hourly_aggs)
        .select(
            "*",
            *aliased_columns(
                run="hour - row_number() OVER (PARTITION BY city ORDER BY hour)"
            ),
        )
        .groupBy("city", "run")
        .agg(*metrics)
        .where(f"hours >= {min_hours:d}")
        .drop("run")
    )


def _merge_adjacent_runs(runs: DataFrame, window: str) -> DataFrame:
    """Merge consecutive runs in a window partition that have equal `measures` and whose adjoining ends are open.

    In the result, only a partition's first run has `open_start` set, and only its last run has `open_end` set.
    """

    def value_at_run_start(column: str) -> str:
        return f"last(if(continues, NULL, {column}), true) {window}"

    adjacency_cols = aliased_columns(
        continues=f"open_start AND measures <=> lag(measures) {window}",
        goes_on=f"open_end AND measures <=> lead(measures) {window}",
        is_last=f"lead(readings) {window} IS NULL",
        position=f"sum(readings) {window}",
    )
    merged_cols = aliased_columns(
        first_message_id=value_at_run_start("first_message_id"),
        first=value_at_run_start("first"),
        readings=f"position - {value_at_run_start('position - readings')}",
    )
    return (
        runs.select("*", *adjacency_cols)
        .select(
            *SITE_COLUMNS,
            "block",
            "measures",
            "last",
            "position",
            "is_last",
            "goes_on",
            *merged_cols,
        )
        .where("NOT goes_on")
        .selectExpr(
            "* EXCEPT (position, is_last, goes_on)",
            "position = readings AS open_start",
            "is_last AS open_end",
        )
    )


def _runs_across_blocks(singleton_runs: DataFrame, window: str) -> DataFrame:
    """Range-partition the readings into evenly sized blocks and find the runs within each.

    Only a site's first and last run in a block can cross a block boundary, so only those are regrouped and
    merged in a second pass.
    """
    partitioned = singleton_runs.repartitionByRange(
        4 * min_task_count(singleton_runs), *SITE_COLUMNS, "first", "first_message_id"
    )
    partial_runs = _merge_adjacent_runs(
        partitioned.selectExpr("*", "spark_partition_id() AS block"), window
    )
    regrouped = partial_runs.selectExpr(
        "* EXCEPT (block)", "if(open_start OR open_end, -1, block) AS block"
    )
    return _merge_adjacent_runs(regrouped, window)


def collapse_unchanged_readings(
    stored: DataFrame, frozen_hours: int = 6, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Run-length encode each site's valid readings, flagging runs that last at least `frozen_hours` as frozen.

    Every reading affects the result, so the input cannot be pre-aggregated. To handle skew, a site with more than
    `sort_limit` readings is split into blocks instead.
    """
    singleton_run_cols = aliased_columns(
        first_message_id="message_id",
        first="minute",
        last="minute",
        measures=f"struct(aqi, {sql_list(POLLUTANTS)})",
        readings="1L",
        open_start="true",
        open_end="true",
    )
    small_groups, large_groups = split_by_group_size(
        sound_readings(stored).select(*SITE_COLUMNS, *singleton_run_cols),
        SITE_COLUMNS,
        sort_limit,
        stored,
    )
    window = f"OVER ({PARTITION_BY_SITE}, block ORDER BY first, first_message_id)"
    runs = _merge_adjacent_runs(small_groups.selectExpr("*", "0 AS block"), window)
    if large_groups is not None:
        runs = runs.unionByName(_runs_across_blocks(materialize(large_groups), window))
    time_range_cols = aliased_columns(
        first_at=clock.minute_start("first"), last_at=clock.minute_start("last")
    )
    frozen_flag = aliased_columns(frozen=f"last - first >= {frozen_hours * 60:d}")
    return runs.select(
        "first_message_id",
        *SITE_COLUMNS,
        *time_range_cols,
        "readings",
        *frozen_flag,
        "measures.*",
    )
