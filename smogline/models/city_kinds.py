"""K-means clustering of cities by pollutant profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from smogline.functions.expressions import (
    sql_list,
    aliased_columns,
    number,
    array_literal,
)
from smogline.schema import POLLUTANTS
from smogline.storage import materialize

# Differences between means beyond this precision are floating-point summation error.
_DECIMALS = 12
_MAX_STARTS = 5


def _build_city_profiles(valid_readings: DataFrame, min_readings: int) -> DataFrame:
    """Build each city's `profile`: the mean of ln(1 + value) per pollutant, standardised across cities."""
    aggs = aliased_columns(
        readings="count(*)",
        **{name: f"round(avg(log1p({name})), {_DECIMALS})" for name in POLLUTANTS},
    )
    city_means = materialize(
        valid_readings.groupBy("city").agg(*aggs).where(f"readings >= {min_readings:d}")
    )
    stats = city_means.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in POLLUTANTS)
    ).first()
    z_scores = sql_list(
        (
            f"({name} - {number(mean)}) / {number(stddev)}"
            if round(stddev or 0, _DECIMALS)
            else "0D"
        )
        for name, (mean, stddev) in zip(POLLUTANTS, stats)
    )
    return city_means.select(
        "city", "readings", *aliased_columns(profile=f"array({z_scores})")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a cluster id as `prediction`. With too few distinct profiles for k-means, each gets its own cluster."""
    distinct_profiles = [
        array_literal(row.profile)
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        return profiles.select(
            "*",
            *aliased_columns(
                prediction=f"array_position(array({sql_list(distinct_profiles)}), profile)"
            ),
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=50, tol=0.01
        ).fit(features)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features)


def cluster_city_profiles(
    valid_readings: DataFrame, num_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return each city's cluster and distance to its centroid. Clusters are numbered in order of minimum city name."""
    profiles = _build_city_profiles(valid_readings, min_readings)
    if profiles.isEmpty():
        return profiles.selectExpr(
            "city", "readings", "0 AS cluster", "0D AS centre_distance"
        )
    assignments = _assign_clusters(profiles, num_clusters)
    mean_profile = f"array({sql_list(f'avg(profile[{index}])' for index in range(len(POLLUTANTS)))})"
    cluster_stats = (
        assignments.groupBy("prediction")
        .agg(*aliased_columns(least_city="min(city)", mean=mean_profile))
        .collect()
    )
    clusters = sorted(cluster_stats, key=lambda cluster: cluster.least_city)
    cluster_id = f"int(array_position(array({sql_list(cluster.prediction for cluster in clusters)}), prediction)) - 1"
    centroid = f"array({sql_list(array_literal(cluster.mean) for cluster in clusters)})[cluster]"
    squared_distance = f"aggregate(zip_with(profile, {centroid}, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b)"
    return assignments.select(
        "city",
        "readings",
        *aliased_columns(
            cluster=cluster_id, centre_distance=f"sqrt({squared_distance})"
        ),
    )
