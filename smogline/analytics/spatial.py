"""Spatial analytics over nearby sites and locations. `valid_readings` is the output of `sound_readings`."""

from pyspark.sql import DataFrame

from smogline.algorithms.components import cluster_by_distance
from smogline.algorithms.neighbours import join_nearest, join_within_distance
from smogline.algorithms.patches import aggregate_within_distance
from smogline.algorithms.paths import longest_chains
from smogline.algorithms.skew import allow_skew_join
from smogline.analytics.timelines import PARTITION_BY_SITE, site_hours
from smogline.functions import clock, geo
from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.schema import IS_HIGH, SITE_COLUMNS
from smogline.storage import materialize

COORDINATE_COLUMNS = ["lat", "lon"]


def match_sites_to_locations(
    stored: DataFrame, locations: DataFrame, km: float = 10
) -> DataFrame:
    """Match each site to the nearest location within `km` whose name equals its city. Ties go to the lowest id."""
    sites = materialize(
        stored.where(geo.in_range())
        .groupBy(*SITE_COLUMNS)
        .agg(*aliased_columns(readings="count(*)"))
    )
    candidates = (
        locations.where(geo.in_range())
        .groupBy(*aliased_columns(city="name"), *COORDINATE_COLUMNS)
        .agg(*aliased_columns(location_id="min(location_id)"))
    )
    nearest = join_nearest(
        sites.select(*SITE_COLUMNS), candidates, km, tie="location_id", on=["city"]
    )
    return sites.join(nearest, list(SITE_COLUMNS), "left").select(
        *SITE_COLUMNS, "readings", "location_id", "distance_km"
    )


def location_estimates(
    valid_readings: DataFrame,
    locations: DataFrame,
    km: float = 30,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Estimate daily PM2.5 at each location from the sites within `km`, weighted by inverse squared distance."""
    measurements = (
        valid_readings.groupBy(*SITE_COLUMNS, "date")
        .agg(*aliased_columns(pm25="avg(fine_particles2_5)"))
        .groupBy(*COORDINATE_COLUMNS, "date")
        .agg(*aliased_columns(sites="count(*)", total="sum(pm25)"))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*aliased_columns(days="collect_list(struct(date, sites, total))"))
    )
    valid_locations = locations.where(geo.in_range()).select(
        "location_id", *COORDINATE_COLUMNS
    )
    metrics = aliased_columns(
        sites="sum(sites)",
        nearest_km="min(km)",
        pm25="sum(total / (km * km)) / sum(sites / (km * km))",
    )
    estimates = (
        join_within_distance(
            valid_locations.select(*COORDINATE_COLUMNS).distinct(), measurements, km
        )
        .select(
            *COORDINATE_COLUMNS,
            "near.days",
            *aliased_columns(km=f"greatest(distance_km, {number(min_distance_km)})"),
        )
        .selectExpr(*COORDINATE_COLUMNS, "km", "inline(days)")
        .groupBy(*COORDINATE_COLUMNS, "date")
        .agg(*metrics)
    )
    return (
        valid_locations.distinct()
        .join(estimates, COORDINATE_COLUMNS)
        .select("location_id", "date", "sites", "nearest_km", "pm25")
    )


def _hourly_array(template: str) -> str:
    return f"array({sql_list(template.format(hour) for hour in range(24))})"


def _shared_hour_means(site_days: DataFrame, km: float) -> DataFrame:
    """Return site and neighbour means over shared hours, summing by point and patch to avoid a pairwise join."""
    points = site_days.groupBy(*COORDINATE_COLUMNS, "day").agg(
        *aliased_columns(
            totals=_hourly_array("coalesce(sum(own[{}]), 0)"),
            counts=_hourly_array("count(own[{}])"),
        )
    )
    # Sum the site's own point separately, so subtracting its value loses no precision in the other points' totals.
    neighbour_totals = aggregate_within_distance(
        points,
        km,
        ["totals", "counts"],
        on=["day"],
        total=lambda column: _hourly_array(f"sum({column}[{{}}])"),
        itself=False,
    )
    neighbour_cols = aliased_columns(
        others="counts - 1 + coalesce(counts_around, 0)",
        total="totals - own + coalesce(totals_around, 0)",
    )
    return (
        site_days.join(allow_skew_join(neighbour_totals), [*COORDINATE_COLUMNS, "day"])
        .selectExpr(
            *SITE_COLUMNS,
            "posexplode(own) AS (hour, own)",
            "totals",
            "counts",
            "totals_around",
            "counts_around",
        )
        .selectExpr(
            *SITE_COLUMNS,
            "own",
            *(
                f"{name}[hour] AS {name}"
                for name in neighbour_totals.drop(*COORDINATE_COLUMNS, "day").columns
            ),
        )
        .select(*SITE_COLUMNS, "own", *neighbour_cols)
        .where("own IS NOT NULL AND others > 0")
        .groupBy(*SITE_COLUMNS)
        .agg(
            *aliased_columns(
                hours="count(*)", own_pm25="avg(own)", nearby_pm25="avg(total / others)"
            )
        )
    )


def _neighbour_counts(site_days: DataFrame, km: float) -> DataFrame:
    """Count each site's neighbours that share an hour, first grouping sites with identical coordinates and hours."""
    sites = materialize(
        site_days.groupBy(*SITE_COLUMNS).agg(
            *aliased_columns(schedule="sort_array(collect_list(struct(day, covered)))")
        )
    )
    group_keys = [*COORDINATE_COLUMNS, "schedule"]
    site_groups = materialize(
        sites.groupBy(*group_keys)
        .count()
        .select("*", *aliased_columns(kind="monotonically_increasing_id()"))
    )
    candidates = site_groups.select(
        *COORDINATE_COLUMNS,
        "count",
        *aliased_columns(covered="map_from_entries(schedule)"),
    )
    counts = (
        join_within_distance(site_groups.drop("count"), candidates, km)
        .select(
            "kind",
            "near",
            *aliased_columns(
                met="exists(schedule, own -> (own.covered & near.covered[own.day]) != 0)"
            ),
        )
        .groupBy("kind")
        .agg(*aliased_columns(neighbours="sum(if(met, near.count, 0)) - 1"))
    )
    return sites.join(site_groups.join(counts, "kind"), group_keys).select(
        *SITE_COLUMNS, "neighbours"
    )


def neighbour_comparison(valid_readings: DataFrame, km: float = 25) -> DataFrame:
    """Compare each site's PM2.5 with that of other sites within `km`, over the hours in which both have readings.

    A day's 24 hourly values are packed into one row, with `covered` as a bitmask of the hours that have readings.
    """
    daily_aggs = aliased_columns(
        own=_hourly_array("avg(if(of_day = {}, fine_particles2_5, NULL))"),
        covered="bit_or(shiftleft(1, of_day))",
    )
    readings_with_day = valid_readings.select(
        "*", *aliased_columns(day="floor(hour / 24)", of_day="int(pmod(hour, 24))")
    )
    site_days = materialize(
        readings_with_day.groupBy(*SITE_COLUMNS, "day").agg(*daily_aggs)
    )
    return (
        _shared_hour_means(site_days, km)
        .join(_neighbour_counts(site_days, km), list(SITE_COLUMNS))
        .select(*SITE_COLUMNS, "hours", "neighbours", "own_pm25", "nearby_pm25")
        .select("*", *aliased_columns(ratio="try_divide(own_pm25, nearby_pm25)"))
    )


def hotspot_regions(valid_readings: DataFrame, km: float = 25) -> DataFrame:
    """Cluster each day's high-AQI sites into regions: connected components with edges of at most `km`."""
    high_sites = (
        valid_readings.where(IS_HIGH)
        .groupBy("date", *SITE_COLUMNS)
        .agg(*aliased_columns(least_id="min(message_id)"))
    )
    clustered = materialize(cluster_by_distance(high_sites, km, on=["date"]))
    metrics = {
        "region_id": "min(least_id)",
        "region_sites": "count(*)",
        "region_cities": "count(DISTINCT city)",
    }
    regions = clustered.groupBy("date", "chain").agg(*aliased_columns(**metrics))
    return clustered.join(regions, ["date", "chain"]).select(
        "date", *SITE_COLUMNS, *metrics
    )


def merge_nearby_locations(locations: DataFrame, km: float = 1) -> DataFrame:
    """Cluster locations connected by edges of at most `km`, and label each with its cluster's lowest id and size."""
    distinct_locations = locations.select("location_id", *COORDINATE_COLUMNS).distinct()
    clustered = materialize(
        cluster_by_distance(distinct_locations.where(geo.in_range()), km)
    )
    groups = clustered.groupBy("chain").agg(
        *aliased_columns(group_id="min(location_id)", group_size="count(*)")
    )
    invalid_locations = distinct_locations.where(
        f"{geo.in_range()} IS NOT TRUE"
    ).select("location_id")
    grouped = clustered.join(groups, "chain").select(
        "location_id", "group_id", "group_size"
    )
    return grouped.unionByName(invalid_locations, allowMissingColumns=True)


def alert_spread(
    valid_readings: DataFrame, km: float = 25, within_hours: int = 3
) -> DataFrame:
    """Return the length and start time of the longest chain of onsets leading to each high-pollution onset.

    An onset is a high-AQI hour that directly follows an acceptable one. It links to the onsets at other sites
    within `km` over the next `within_hours` hours.
    """
    onsets = materialize(
        site_hours(valid_readings, high=f"bool_or({IS_HIGH})")
        .select(
            "*",
            *aliased_columns(
                acceptable_at=f"lag(if(high, NULL, hour)) OVER ({PARTITION_BY_SITE} ORDER BY hour)"
            ),
        )
        .where("high AND acceptable_at = hour - 1")
        .select(
            *SITE_COLUMNS,
            *aliased_columns(time="hour", event="monotonically_increasing_id()"),
        )
        .select("*", *aliased_columns(site=f"min(event) OVER ({PARTITION_BY_SITE})"))
    )
    chains = longest_chains(onsets.drop("city"), km, within_hours)
    output_cols = aliased_columns(
        onset_at=clock.hour_start("time"),
        depth="int(depth)",
        origin_at=clock.hour_start("origin"),
    )
    return onsets.join(chains, "event").select(*SITE_COLUMNS, *output_cols)
