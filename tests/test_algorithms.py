"""Check the code paths for large or skewed data against brute force, using low thresholds to trigger them on small inputs."""

from operator import itemgetter
from random import Random

import numpy as np
import pytest

from smogline.algorithms import skew
from smogline.algorithms.asof import forward_asof_join
from smogline.algorithms.components import cluster_by_distance, connected_components
from smogline.algorithms.neighbours import join_nearest, join_within_distance
from smogline.algorithms.patches import aggregate_within_distance
from smogline.algorithms.paths import extend_chains, longest_chains
from smogline.algorithms.percentiles import exact_percentiles
from smogline.analytics import poll_choice, statistics, timelines
from smogline.plans import sql
from smogline.sources.dataset import Dataset
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import READING, make_dataframe
from tests.support.rules import group_by, haversine_km
from tests.support.tables import write_tables

POINT_SCHEMA = "id BIGINT, lat DOUBLE, lon DOUBLE"


def generate_points(seed, per_area=60):
    """Generate dense clusters and sparse points on the equator, across the antimeridian and near the North Pole."""
    rng, coordinates = Random(seed), []
    for lat, lon, lon_scale in ((0, 0, 1), (-40, 180, 1), (89.8, 0, 400)):
        cluster_centres = [(rng.gauss(0, 0.2), rng.gauss(0, 0.2)) for _ in range(4)]
        for _ in range(per_area):
            (lat_offset, lon_offset), stddev = rng.choice(cluster_centres), rng.choice(
                (0.0005, 0.01, 0.02, 0.3)
            )
            lat_offset = rng.gauss(lat_offset, stddev)
            lon_offset = rng.gauss(lon_offset, stddev)
            coordinates.append(
                (
                    min(90.0, lat + lat_offset),
                    (lon + lon_offset * lon_scale + 180) % 360 - 180,
                )
            )
    return [
        {"id": point_id, "lat": lat, "lon": lon}
        for point_id, (lat, lon) in enumerate(coordinates)
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize(
    "report",
    [
        statistics.city_percentiles,
        statistics.pollutant_spikes,
        timelines.collapse_unchanged_readings,
    ],
)
def test_reports_match_sql_when_groups_exceed_sort_limit(spark, odd, report):
    result = report(Dataset(spark, odd.folder).stored_readings(), sort_limit=63)
    assert_same_rows(result, odd.query(sql.statement(report.__name__)), tolerance=1e-9)


def test_runs_within_one_minute_are_merged_across_blocks(spark, tmp_path):
    aqi_values = (
        [1] * 700
        + [2]
        + [1] * 3
        + [2, 1] * 200
        + [3] * 400
        + Random(3).choices((1, 1, 1, 2), k=600)
    )
    rows = [
        READING | {"message_id": f"{i:05d}", "aqi": aqi}
        for i, aqi in enumerate(aqi_values)
    ]
    data = write_tables(tmp_path, stored_readings=rows)
    runs = timelines.collapse_unchanged_readings(
        Dataset(spark, data.folder).stored_readings(), sort_limit=10
    )
    assert_same_rows(runs, data.query(sql.statement("collapse_unchanged_readings")))


def test_percentiles_handle_signed_and_extreme_values_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 1)
    rng, percents = Random(5), [1, 33, 50, 99, 100]
    population = [
        0.0,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        1.0,
        1.0000000000000002,
        *(rng.gauss(0, 9) for _ in range(40)),
    ]
    groups = {
        size: rng.choices(population, k=size) for size in (1, 2, 10, 11, 100, 301)
    }
    df = make_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key INT, x DOUBLE",
    )
    expected = [
        {
            "key": key,
            "readings": key,
            "x": [brute_force.percentile(values, percent) for percent in percents],
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["key"], ["x"], percents, sort_limit=10), expected
    )


@pytest.mark.parametrize("km", [1, 25, 9000])
def test_distance_join_returns_each_pair_once(spark, km):
    centres = generate_points(1)[::2]
    candidates = generate_points(1)[::3]
    pairs = join_within_distance(
        make_dataframe(spark, centres, POINT_SCHEMA),
        make_dataframe(spark, candidates, POINT_SCHEMA),
        km,
        centres_per_task=4,
    )
    distances = (
        {"id": a["id"], "other": b["id"], "distance_km": haversine_km(a, b)}
        for a in centres
        for b in candidates
    )
    expected = [pair for pair in distances if pair["distance_km"] <= km]
    assert_same_rows(
        pairs.selectExpr("id", "near.id AS other", "distance_km"),
        expected,
        tolerance=1e-9,
    )


def test_nearest_neighbour_join_handles_dense_and_sparse_regions(spark):
    centres = generate_points(2)[::2]
    candidates = generate_points(2)[::3]
    result = join_nearest(
        make_dataframe(spark, centres, POINT_SCHEMA).drop("id"),
        make_dataframe(spark, candidates, POINT_SCHEMA),
        10,
        tie="id",
        centres_per_task=5,
    )
    nearest = (
        (
            centre,
            *min((haversine_km(centre, point), point["id"]) for point in candidates),
        )
        for centre in centres
    )
    expected = [
        centre | {"id": nearest_id, "distance_km": km}
        for centre, km, nearest_id in nearest
        if km <= 10
    ]
    assert_same_rows(result, expected, tolerance=1e-9)


def test_aggregate_within_distance_matches_pairwise_sums(spark):
    points = generate_points(3, per_area=150)
    expected = [
        a | {"id_around": sum(b["id"] for b in points if haversine_km(a, b) <= 25)}
        for a in points
    ]
    assert_same_rows(
        aggregate_within_distance(
            make_dataframe(spark, points, POINT_SCHEMA),
            25,
            ["id"],
            direct_comparisons=6,
        ),
        expected,
    )


@pytest.mark.parametrize("km", [1, 12])
def test_cluster_by_distance_matches_pairwise_clustering(spark, km):
    points = generate_points(4, per_area=120)
    edges = [
        (a["id"], b["id"]) for a in points for b in points if haversine_km(a, b) <= km
    ]
    clusters = group_by(
        collect_rows(
            cluster_by_distance(
                make_dataframe(spark, points, POINT_SCHEMA), km, direct_comparisons=2
            )
        ),
        itemgetter("chain"),
    )
    actual = {frozenset(row["id"] for row in rows) for rows in clusters.values()}
    assert actual == set(reference_components(range(len(points)), edges).values())


def test_connected_components_are_merged_across_tasks(spark):
    rng = Random(6)
    path = rng.sample(range(400), 400)
    graphs = {
        "path": list(zip(path, path[1:])),
        "sparse": [rng.sample(range(400), 2) for _ in range(220)],
    }
    edges_df = make_dataframe(
        spark,
        [(name, a, b) for name in graphs for a, b in graphs[name]],
        "graph STRING, a BIGINT, b BIGINT",
    )
    expected = [
        {"graph": name, "node": node, "root": min(component)}
        for name, edges in graphs.items()
        for node, component in reference_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    ]
    assert_same_rows(
        connected_components(edges_df, ["graph"], edges_per_task=90), expected
    )


def test_longest_chains_span_tiles_and_dense_regions(spark):
    rng = Random(7)
    moving_front = [
        (time, rng.gauss(0, 0.02), 179 + time * 0.015)
        for time in range(300)
        for _ in range(time % 3)
    ]
    dense_cluster = [
        (rng.randint(40, 45), rng.gauss(0.3, 0.4), rng.gauss(179.6, 0.4))
        for _ in range(500)
    ]
    events = [
        {
            "event": event_id,
            "site": rng.randrange(9),
            "time": time,
            "lat": lat,
            "lon": (lon + 180) % 360 - 180,
        }
        for event_id, (time, lat, lon) in enumerate(
            sorted(moving_front + dense_cluster)
        )
    ]
    expected = []
    for event in events:
        predecessors = [
            label
            for label, other in zip(expected, events)
            if 1 <= event["time"] - other["time"] <= 3
            and event["site"] != other["site"]
            if haversine_km(event, other) <= 25
        ]
        depth = max(
            (predecessor["depth"] + 1 for predecessor in predecessors), default=0
        )
        origin = min(
            (predecessor["origin"] for predecessor in predecessors),
            default=event["time"],
        )
        expected.append({"event": event["event"], "depth": depth, "origin": origin})
    assert max(row["depth"] for row in expected) > 100
    events_df = make_dataframe(
        spark, events, "event BIGINT, site BIGINT, time BIGINT, lat DOUBLE, lon DOUBLE"
    )
    assert_same_rows(
        longest_chains(events_df, 25, 3, tile_km=110, events_per_tile=150), expected
    )


def test_extend_chains_comparisons_scale_near_linearly():
    def count_comparisons(size):
        rng = np.random.default_rng(size)
        fields = ["site", "x", "y", "z", "depth", "origin"]
        x, y = rng.uniform(0, 100 / 6371, (2, 2 * size))
        x_km = (x * 6371).astype(int)
        onsets = np.rec.fromarrays(
            [np.arange(2 * size), x, y, np.ones(2 * size), x_km, -x_km], names=fields
        )
        return extend_chains(onsets[:size], onsets[size:], 25)

    assert count_comparisons(8000) < 2.4 * count_comparisons(4000) < 4000 * 4000 / 10


def test_asof_join_handles_hot_key(spark):
    rng = Random(8)
    events = [("hot", rng.randint(-300, 300), tiebreaker) for tiebreaker in range(90)]
    probes = [
        (key, time) for key in ("hot", "hot", "cold") for time in range(-320, 320)
    ]
    schema = "key STRING, time BIGINT"
    result = forward_asof_join(
        make_dataframe(spark, probes, schema),
        make_dataframe(spark, events, f"{schema}, tie BIGINT"),
        "key",
        "time",
        "tie",
        reach=9,
    )

    def get_expected_tiebreaker(key, time):
        return min(
            (event for event in events if (key, time) <= event[:2] <= (key, time + 9)),
            default=[None],
        )[-1]

    expected = [
        {"key": key, "time": time, "tie": get_expected_tiebreaker(key, time)}
        for key, time in probes
    ]
    assert_same_rows(result.select("key", "time", "match.tie"), expected)


@pytest.mark.parametrize("size", [3, 60])
def test_greedy_selection_handles_overlapping_candidates(spark, tmp_path, size):
    rng = Random(size)
    locations = [
        {"location_id": n, "lat": rng.uniform(0, 0.6), "lon": rng.uniform(0, 0.6)}
        for n in range(size)
    ]
    data = write_tables(tmp_path, locations=locations)
    result = poll_choice.choose_poll_locations(Dataset(spark, data.folder).locations())
    assert_same_rows(result, brute_force.choose_poll_locations(data))
