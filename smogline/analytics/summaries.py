"""Summaries for dashboards and reports. `valid_readings` is the output of `sound_readings`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.schema import AQI_LEVELS, AQI_THRESHOLD, IS_HIGH, POLLUTANTS, SITE_COLUMNS

# Limits on the daily mean concentration, in micrograms per cubic metre.
DAILY_LIMITS = {
    "carbon_monoxide": 4000,
    "nitrogen_dioxide": 25,
    "ozone": 100,
    "sulphur_dioxide": 40,
    "fine_particles2_5": 15,
    "coarse_particles10": 45,
}

# Concentration breakpoints at which each pollutant reaches AQI levels 2 to 5, in micrograms per cubic metre.
INDEX_SCALE = {
    "carbon_monoxide": (4400, 9400, 12400, 15400),
    "nitrogen_dioxide": (40, 70, 150, 200),
    "ozone": (60, 100, 140, 180),
    "sulphur_dioxide": (20, 80, 250, 350),
    "fine_particles2_5": (10, 25, 50, 75),
    "coarse_particles10": (20, 50, 100, 200),
}

# Grid cell side length at each zoom level, in degrees.
CELL_DEGREES = (4.0, 1.0, 0.25)


def city_day_rollup(valid_readings: DataFrame) -> DataFrame:
    """Return counts and pollutant means per city and day, with city and day subtotals and a grand total."""
    sums = aliased_columns(**{name: f"sum({name})" for name in POLLUTANTS})
    site_days = valid_readings.groupBy(*SITE_COLUMNS, "date").agg(
        *aliased_columns(
            readings="count(*)",
            high_readings=f"count_if({IS_HIGH})",
            max_aqi="max(aqi)",
        ),
        *sums,
    )
    metrics = aliased_columns(
        level="element_at(array('city_day', 'city', 'day', 'all'), int(grouping_id()) + 1)",
        readings="sum(readings)",
        sites="count(DISTINCT site_city, lat, lon)",
        high_readings="sum(high_readings)",
        max_aqi="max(max_aqi)",
        **{f"mean_{name}": f"sum({name}) / sum(readings)" for name in POLLUTANTS},
    )
    cube = (
        site_days.selectExpr("*", "city AS site_city")
        .cube("city", "date")
        .agg(*metrics)
    )
    return cube.selectExpr("level", "* EXCEPT (level)")


def worst_cities_daily(
    valid_readings: DataFrame, top_n: int = 10, min_site_hours: int = 6
) -> DataFrame:
    """Return each day's `top_n` cities by mean PM2.5. Site-hours are weighted equally, regardless of poll rate."""
    return (
        valid_readings.groupBy(*SITE_COLUMNS, "date", "hour")
        .agg(*aliased_columns(pm25="avg(fine_particles2_5)"))
        .groupBy("date", "city")
        .agg(*aliased_columns(mean_pm25="avg(pm25)", site_hours="count(*)"))
        .where(f"site_hours >= {min_site_hours:d}")
        .select(
            "*",
            *aliased_columns(
                place="row_number() OVER (PARTITION BY date ORDER BY round(mean_pm25, 6) DESC, city)"
            ),
        )
        .where(f"place <= {top_n:d}")
        .select("date", "place", "city", "mean_pm25", "site_hours")
    )


def alert_threshold_sweep(
    stored: DataFrame, thresholds: Sequence[int] = AQI_LEVELS
) -> DataFrame:
    """Count the daily alerts and affected cities and sites for each candidate threshold, over all stored readings."""
    alert_counts = {
        f"alerts{index}": f"count_if(aqi > {threshold:d})"
        for index, threshold in enumerate(thresholds)
    }
    sum_exprs = {name: f"sum({name})" for name in alert_counts}
    threshold_structs = sql_list(
        f"""struct({threshold:d} AS threshold, sum({name}) AS alerts, count_if({name} > 0) AS cities,
            sum(sites_{name}) AS sites, sum({name}) / sum(readings) AS alert_share)"""
        for name, threshold in zip(alert_counts, thresholds)
    )
    return (
        stored.groupBy("date", *SITE_COLUMNS)
        .agg(*aliased_columns(readings="count(*)", **alert_counts))
        .groupBy("date", "city")
        .agg(
            *aliased_columns(
                readings="sum(readings)",
                **sum_exprs,
                **{f"sites_{name}": f"count_if({name} > 0)" for name in alert_counts},
            )
        )
        .groupBy("date")
        .agg(*aliased_columns(sweep=f"array({threshold_structs})"))
        .selectExpr("date", "inline(sweep)")
    )


def daily_limit_exceedances(
    valid_readings: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Return the number of days over the limit and the longest such run, per city and pollutant in `limits`."""
    mean_structs = sql_list(
        f"struct('{name}' AS pollutant, avg({name}) AS value, avg({name}) > {number(limit)} AS exceeded)"
        for name, limit in limits.items()
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    run_id_expr = "unix_date(date(date)) - row_number() OVER (PARTITION BY city, pollutant ORDER BY exceeded, date)"
    metrics = aliased_columns(
        days="sum(days)",
        days_over="sum(if(exceeded, days, 0))",
        longest_run="max(if(exceeded, days, 0))",
        last_day_over="max(if(exceeded, last_day, NULL))",
        worst_value="max(worst_value)",
    )
    return (
        valid_readings.groupBy("city", "date")
        .agg(*aliased_columns(means=f"array({mean_structs})"))
        .selectExpr("city", "date", "inline(means)")
        .select("*", *aliased_columns(run=run_id_expr))
        .groupBy("city", "pollutant", "exceeded", "run")
        .agg(
            *aliased_columns(
                days="count(*)", last_day="max(date)", worst_value="max(value)"
            )
        )
        .groupBy("city", "pollutant")
        .agg(*metrics)
    )


def daily_rhythm(valid_readings: DataFrame) -> DataFrame:
    """Return each city's hour-of-day profile for weekdays and weekends. Dates are weighted equally in the means."""
    source_columns = {
        "mean_pm25": "fine_particles2_5",
        "mean_no2": "nitrogen_dioxide",
        "mean_ozone": "ozone",
    }
    hourly_means = {name: f"avg({column})" for name, column in source_columns.items()}
    metrics = aliased_columns(
        readings="sum(readings)",
        days="count(*)",
        high_share="sum(high) / sum(readings)",
        **{name: f"avg({name})" for name in source_columns},
    )
    return (
        valid_readings.groupBy("city", "date", "hour")
        .agg(
            *aliased_columns(
                readings="count(*)", high=f"count_if({IS_HIGH})", **hourly_means
            )
        )
        .groupBy(
            "city",
            *aliased_columns(
                weekend="weekday(date(date)) >= 5", hour_of_day="int(pmod(hour, 24))"
            ),
        )
        .agg(*metrics)
    )


def grid_heatmap(
    valid_readings: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Aggregate readings by day and grid cell at each zoom level. Sites are weighted equally in each cell's mean."""
    cell_structs = sql_list(
        f"""struct({zoom} AS zoom, int(floor(lat / {number(size)})) AS cell_row,
            int(floor(lon / {number(size)})) AS cell_col)"""
        for zoom, size in enumerate(cell_degrees)
    )
    metrics = aliased_columns(
        sites="count(*)",
        readings="sum(readings)",
        mean_pm25="avg(pm25)",
        max_aqi="max(aqi)",
        high_sites=f"count_if(aqi > {AQI_THRESHOLD})",
    )
    return (
        valid_readings.groupBy("date", *SITE_COLUMNS)
        .agg(
            *aliased_columns(
                readings="count(*)", pm25="avg(fine_particles2_5)", aqi="max(aqi)"
            )
        )
        .selectExpr("*", f"inline(array({cell_structs}))")
        .groupBy("date", "zoom", "cell_row", "cell_col")
        .agg(*metrics)
    )


def dominant_pollutant(
    valid_readings: DataFrame, scale: Mapping[str, Sequence[float]] = INDEX_SCALE
) -> DataFrame:
    """Return each reading's highest AQI level on `scale`, its dominant pollutant and the number of high pollutants.

    Ties are broken by the largest ratio of concentration to the high-AQI breakpoint, then by order in `scale`.
    """
    level_structs = sql_list(
        f"""struct(1 + {" + ".join(f"int({name} >= {number(threshold)})" for threshold in breakpoints)} AS level,
            {name} / {number(breakpoints[AQI_THRESHOLD - 1])} AS share, {-index} AS priority, '{name}' AS name)"""
        for index, (name, breakpoints) in enumerate(scale.items())
    )
    high_count_expr = " + ".join(
        f"int({name} >= {number(breakpoints[AQI_THRESHOLD - 1])})"
        for name, breakpoints in scale.items()
    )
    graded = valid_readings.select(
        "*", *aliased_columns(worst=f"array_max(array({level_structs}))")
    )
    output_cols = aliased_columns(
        graded_aqi="worst.level", dominant="worst.name", high_pollutants=high_count_expr
    )
    return graded.select("message_id", "city", "date", "time", "aqi", *output_cols)
