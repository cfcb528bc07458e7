"""Health and efficiency metrics for the poller."""

from http import HTTPStatus

from pyspark.sql import DataFrame

from smogline.algorithms.percentiles import exact_percentiles
from smogline.functions import clock, geo
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.operators.responses import deduplicate_responses, flatten_responses
from smogline.schema import SITE_COLUMNS
from smogline.storage import materialize


def poll_cycle_health(
    cycles: DataFrame, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each poll cycle's duration, response counts by outcome and number of unpolled locations."""
    count_exprs = {
        "responses": "count(*)",
        "good": "count_if(reason IS NULL)",
        "failed": "count_if(reason = 'fetch_failed')",
        "bad": "count_if(reason = 'bad_response')",
        "throttled": f"count_if(status = {HTTPStatus.TOO_MANY_REQUESTS:d})",
    }
    known_locations = locations.selectExpr("location_id", "true AS known").distinct()
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    per_cycle = (
        flatten_responses(deduplicate_responses(responses))
        .groupBy("cycle_id", "location_id")
        .agg(*aliased_columns(**count_exprs, finished_at="max(fetched_at)"))
        .join(known_locations, "location_id", "left")
        .groupBy("cycle_id")
        .agg(
            *aliased_columns(
                **sum_exprs, called="count(known)", finished_at="max(finished_at)"
            )
        )
    )
    metrics = aliased_columns(
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        uncalled=f"{known_locations.count()} - coalesce(called, 0)",
        duration_ms=clock.elapsed("started_at", "finished_at", 1000),
    )
    return cycles.join(per_cycle, "cycle_id", "left").select(
        "cycle_id", "started_at", *metrics
    )


def location_health(
    locations: DataFrame, cycles: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each location's successful cycle count, longest run of missed cycles and maximum coordinate offset.

    Runs are derived from gaps between the ranks of successful cycles, so missed cycles need no rows. Only the
    cycles table is ranked in a single task, and it has one row per cycle regardless of the number of locations.
    """
    flagged_locations = locations.distinct().select(
        "*", *aliased_columns(in_range=f"{geo.in_range()} IS TRUE")
    )
    ranked_cycles = cycles.select(
        "*", *aliased_columns(rank="row_number() OVER (ORDER BY started_at, cycle_id)")
    )
    listed_coords = flagged_locations.where("in_range").selectExpr(
        "location_id", "lat AS listed_lat", "lon AS listed_lon"
    )
    distance_expr = geo.distance_km("listed_lat", "listed_lon", "lat", "lon")
    location_aggs = aliased_columns(
        served_cycles="count(*)",
        longest_miss="max(miss)",
        last_rank="max(rank)",
        last_served_at="max(started_at)",
        max_shift_km="max(shift_km)",
    )
    per_location = (
        flatten_responses(responses)
        .where("reason IS NULL")
        .select("location_id", "cycle_id", "lat", "lon")
        .distinct()
        .join(listed_coords, "location_id", "left")
        .groupBy("location_id", "cycle_id")
        .agg(
            *aliased_columns(
                shift_km=f"max(if(listed_lat IS NOT NULL AND {geo.in_range()}, {distance_expr}, NULL))"
            )
        )
        .join(ranked_cycles, "cycle_id")
        .select(
            "*",
            *aliased_columns(
                miss="rank - 1 - lag(rank, 1, 0) OVER (PARTITION BY location_id ORDER BY rank)"
            ),
        )
        .groupBy("location_id")
        .agg(*location_aggs)
    )
    metrics = aliased_columns(
        served_cycles="coalesce(served_cycles, 0)",
        longest_miss=f"greatest(longest_miss, {cycles.count()}L - coalesce(last_rank, 0))",
    )
    return flagged_locations.join(per_location, "location_id", "left").select(
        "location_id", "name", "in_range", *metrics, "last_served_at", "max_shift_km"
    )


def poll_interval_advice(runs: DataFrame, percent: int = 10) -> DataFrame:
    """Return each site's share of polls with unchanged values and its recommended poll interval.

    `runs` is the output of `collapse_unchanged_readings`. The recommended `interval_minutes` is a low percentile
    of the intervals between updates, at minute granularity, so polling at that rate would miss fewer than
    `percent` percent of updates. It is null for a site whose values never changed after its first minute.
    """
    updates = materialize(
        runs.groupBy(*SITE_COLUMNS, "first_at").agg(
            *aliased_columns(readings="sum(readings)", versions="count(*)")
        )
    )
    lag_cols = aliased_columns(
        previous=f"lag(first_at) OVER (PARTITION BY {sql_list(SITE_COLUMNS)} ORDER BY first_at)"
    )
    interval_cols = aliased_columns(
        minutes=clock.elapsed("previous", "first_at", clock.MICROS_PER_MINUTE)
    )
    intervals = (
        updates.select("*", *lag_cols)
        .where("previous IS NOT NULL")
        .select(*SITE_COLUMNS, *interval_cols)
    )
    recommended_intervals = exact_percentiles(
        intervals, SITE_COLUMNS, ["minutes"], [percent], superset=updates
    )
    return (
        updates.groupBy(*SITE_COLUMNS)
        .agg(
            *aliased_columns(
                readings="sum(readings)",
                unchanged_share="1 - sum(versions) / sum(readings)",
            )
        )
        .join(
            recommended_intervals.selectExpr(
                *SITE_COLUMNS, "minutes[0] AS interval_minutes"
            ),
            list(SITE_COLUMNS),
            "left",
        )
    )
