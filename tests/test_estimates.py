"""Check sketches against their error bounds and evaluate models on held-out data."""

import math
from datetime import date, datetime, timedelta
from operator import itemgetter
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from smogline.analytics.sketches import QuantileSketches, SiteSketches
from smogline.models.apportionment import SOURCE_MARKERS, SourceProfiles
from smogline.models.index_bands import AqiBandModel
from smogline.plans import estimates
from smogline.sinks.id_filter import StoredIdFilter
from tests.support import brute_force, rules
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import POLLUTANTS, READING, SENT_AT, reading_text
from tests.support.rules import group_by
from tests.support.tables import write_tables

HOUR = timedelta(hours=1)
TRAIN_TEST_CUTOFF = datetime(2024, 3, 1)
site_hour = itemgetter("city", "lat", "lon", "hour_start")


def assert_rank_within_bounds(estimate, values, percent):
    values, quantile = np.array(values), percent / 100
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (quantile + 0.005) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - 0.005) * len(values) - 1


def test_quantile_estimates(spark, tables):
    valid_readings = brute_force.sound_stored(tables)
    periods = group_by(valid_readings, itemgetter("date")) | {"all": valid_readings}
    rows = collect_rows(estimates.approx_pollutant_quantiles(spark, tables.folder))
    assert (
        len(set(map(itemgetter("period", "pollutant", "percent"), rows)))
        == len(rows)
        == len(periods) * 8 * 3
    )
    for row in rows:
        values = [reading[row["pollutant"]] for reading in periods[row["period"]]]
        assert row["readings"] == len(values)
        assert_rank_within_bounds(row["estimate"], values, row["percent"])


def test_distinct_site_estimates(spark, tables):
    by_day = group_by(brute_force.sound_stored(tables), lambda row: row["stamp"].date())
    rows = collect_rows(estimates.approx_distinct_counts(spark, tables.folder))
    assert {row["date"]: row["readings"] for row in rows} == {
        str(day): len(readings) for day, readings in by_day.items()
    }
    for row in rows:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            window = [
                r
                for lag in range(window_days)
                for r in by_day[date.fromisoformat(row["date"]) - timedelta(lag)]
            ]
            for name, min_aqi in (("sites", 1), ("high_sites", 4)):
                exact_count = len(
                    {reading["site"] for reading in window if reading["aqi"] >= min_aqi}
                )
                assert abs(row[name + suffix] - exact_count) <= (
                    max(2, 0.05 * exact_count) if exact_count else 0
                )


def test_sketches_meet_error_bounds_at_capacity_and_overwrite_by_date(spark, tmp_path):
    def make_readings(day, size):
        value_exprs = (f"double(id) AS {name}" for name in ("lat", "lon", *POLLUTANTS))
        return spark.range(size).selectExpr(
            f"'2024-01-0{day}' AS date", "'A' AS city", "1 AS aqi", *value_exprs
        )

    quantiles = QuantileSketches(spark, f"{tmp_path}/q")
    sites = SiteSketches(spark, f"{tmp_path}/s")
    for sketches in (quantiles, sites):
        sketches.update(make_readings(1, 200_000).union(make_readings(2, 7)))
        sketches.update(make_readings(2, 100_000))
    values = {
        "2024-01-01": range(200_000),
        "2024-01-02": range(100_000),
        "all": [*range(200_000), *range(100_000)],
    }
    for row in collect_rows(quantiles.percentiles().where("pollutant = 'ozone'")):
        assert row["readings"] == len(values[row["period"]])
        assert_rank_within_bounds(
            row["estimate"], values[row["period"]], row["percent"]
        )
    last_day = sites.counts().where("date = '2024-01-02'").first()
    assert (last_day.sites, last_day.sites_7d, last_day.high_sites_7d) == pytest.approx(
        (100_000, 200_000, 0), rel=0.05
    )


def test_stored_id_filter_has_no_false_negatives(spark, tables):
    result = estimates.approx_already_stored(spark, tables.folder)
    valid_messages = (
        row for row in brute_force.messages(tables) if row["reason"] is None
    )
    assert_same_rows(
        result.drop("maybe_stored"),
        (rules.pick(r, "message_offset", "message_id") for r in valid_messages),
    )
    lookups = {(row["message_id"], row["maybe_stored"]) for row in collect_rows(result)}
    stored = brute_force.stored_by_id(tables)
    assert all(
        maybe_stored for message_id, maybe_stored in lookups if message_id in stored
    )
    false_positive_flags = [
        maybe_stored for message_id, maybe_stored in lookups if message_id not in stored
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_saved_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids = spark.range(400_000).selectExpr("id", "string(id) AS message_id")
    StoredIdFilter(spark, str(tmp_path)).build(ids.where("id < 200000"))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 2.5 * 200_000
    )
    positives = StoredIdFilter(spark, str(tmp_path)).screen(ids).where("maybe_stored")
    assert positives.where("id < 200000").count() == 200_000
    assert positives.where("id >= 200000").count() < 0.003 * 200_000


def group_by_site_hour(tables):
    return group_by(
        brute_force.sound_stored(tables), lambda row: (*row["site"], row["hour"])
    )


def test_forecast_outperforms_persistence_baseline(spark, sample):
    pm25 = {
        key: fmean(row["fine_particles2_5"] for row in rows)
        for key, rows in group_by_site_hour(sample).items()
    }
    rows = collect_rows(estimates.forecast_fine_particles(spark, sample.folder))
    assert sorted(map(site_hour, rows)) == sorted(
        key for key in pm25 if key[3] >= TRAIN_TEST_CUTOFF
    )
    for row in rows:
        *site, hour = site_hour(row)
        assert row["current_pm25"] == pytest.approx(pm25[*site, hour])
        assert row["actual_pm25"] == pytest.approx(pm25.get((*site, hour + 6 * HOUR)))
        assert 0 <= row["forecast_pm25"] < math.inf
    labelled = pd.DataFrame(rows).dropna()
    mae = (
        labelled[["forecast_pm25", "current_pm25"]]
        .sub(labelled.actual_pm25, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_pm25 < 0.95 * mae.current_pm25


def test_alert_onset_model_outperforms_current_aqi_baseline(spark, sample):
    max_aqi = {
        key: max(row["aqi"] for row in rows)
        for key, rows in group_by_site_hour(sample).items()
    }
    rows = collect_rows(estimates.predict_alert_onset(spark, sample.folder))
    assert sorted(map(site_hour, rows)) == sorted(
        key for key, aqi in max_aqi.items() if key[3] >= TRAIN_TEST_CUTOFF and aqi <= 3
    )
    for row in rows:
        *site, hour = site_hour(row)
        future_high_flags = [
            max_aqi[key] > 3
            for step in range(1, 7)
            if (key := (*site, hour + step * HOUR)) in max_aqi
        ]
        assert (row["current_aqi"], row["turned_high"]) == (
            max_aqi[*site, hour],
            max(future_high_flags, default=None),
        )
        assert 0 <= row["probability"] <= 1
    labelled = pd.DataFrame(rows).dropna().astype({"turned_high": bool})
    # ROC AUC increases with the mean rank of the positive examples.
    mean_ranks = (
        labelled[["probability", "current_aqi"]].rank()[labelled.turned_high].mean()
    )
    assert mean_ranks.probability > mean_ranks.current_aqi
    assert labelled.probability.mean() == pytest.approx(
        labelled.turned_high.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "plan", [estimates.forecast_fine_particles, estimates.predict_alert_onset]
)
def test_future_readings_do_not_leak_into_predictions(spark, sample, tmp_path, plan):
    history = [
        row
        for row in sample["stored_readings"]
        if (row["date"], row["time"]) < ("2024-03-01", "02:00")
    ]
    before, after = (
        plan(spark, folder)
        .where("hour_start < '2024-03-01 02:00'")
        .drop("actual_pm25", "turned_high")
        for folder in (
            write_tables(tmp_path, stored_readings=history).folder,
            sample.folder,
        )
    )
    assert not before.isEmpty()
    assert_same_rows(before, collect_rows(after), tolerance=1e-6)


@pytest.mark.parametrize(
    ("plan", "prediction"),
    [
        (estimates.forecast_fine_particles, "forecast_pm25 BETWEEN 0 AND 1e39"),
        (estimates.predict_alert_onset, "probability BETWEEN 0 AND 1"),
    ],
)
@pytest.mark.parametrize("training_hours", [0, 9, 60])
def test_predictions_stay_in_range_for_unseen_outlier_sites_with_short_history(
    spark, tmp_path, plan, prediction, training_hours
):
    def make_reading(step, **overrides):
        timestamp = TRAIN_TEST_CUTOFF + step * HOUR
        return (
            READING
            | {
                "message_id": str(step),
                "date": f"{timestamp:%Y-%m-%d}",
                "time": f"{timestamp:%H:%M}",
            }
            | overrides
        )

    rows = [
        make_reading(-step, aqi=1 if step % 8 else 5, fine_particles2_5=step % 5)
        for step in range(training_hours)
    ]
    for step, concentration in ((1, 0), (2, 3e38)):
        rows.append(
            make_reading(
                step, city="New", aqi=1, **dict.fromkeys(POLLUTANTS, concentration)
            )
        )
    result = plan(spark, write_tables(tmp_path, stored_readings=rows).folder)
    assert result.where(f"city = 'New' AND {prediction}").count() == 2


def test_estimated_aqi_matches_held_out_messages(spark, sample):
    result = estimates.estimate_missing_aqi(spark, sample.folder)
    expected = [
        {
            "message_offset": row["message_offset"],
            "reported_aqi": row["aqi"],
            "held_out": row["aqi"] in range(1, 6)
            and row["message_id"] not in brute_force.stored_by_id(sample),
        }
        for row in brute_force.messages(sample)
        if row["reason"] not in ("malformed", "missing_key", "bad_date")
        if all(rules.is_concentration(row[name]) for name in POLLUTANTS)
    ]
    assert_same_rows(result.drop("estimated_aqi"), expected)
    rows = collect_rows(result)
    assert {row["estimated_aqi"] for row in rows} == {1, 2, 3, 4, 5}
    assert (
        fmean(
            row["estimated_aqi"] == row["reported_aqi"]
            for row in rows
            if row["held_out"]
        )
        > 0.95
    )


def test_aqi_band_model_is_robust_to_label_noise(spark):
    rng = np.random.default_rng(1)
    readings = pd.DataFrame(rng.exponential(30, (20_000, 8)), columns=POLLUTANTS)
    readings["truth"] = np.minimum(
        5, np.maximum(readings.ozone // 25, readings.ammonia // 40) + 1
    ).astype(int)
    readings["aqi"] = np.where(
        rng.random(20_000) < 0.03, rng.integers(1, 6, 20_000), readings.truth
    )
    model = AqiBandModel.fit(spark.createDataFrame(readings[:15_000]))
    assert (
        spark.createDataFrame(readings[15_000:])
        .where(f"truth = {model.index()}")
        .count()
        > 0.85 * 5000
    )


def test_city_clusters_are_compact_and_labelled_in_order(spark, tables):
    by_city = group_by(brute_force.sound_stored(tables), itemgetter("city"))
    rows = sorted(
        collect_rows(estimates.cluster_city_profiles(spark, tables.folder)),
        key=itemgetter("city"),
    )
    assert {row["city"]: row["readings"] for row in rows} == {
        c: len(r) for c, r in by_city.items() if len(r) >= 24
    }
    labels = np.array([row["cluster"] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]

    profiles = np.array(
        [brute_force.log_transform(by_city[row["city"]]).mean(axis=0) for row in rows]
    )
    profiles = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row["centre_distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert len(rows) < 40 or np.sum(assigned_distances**2) <= np.sum(profiles**2) / 2


@pytest.mark.parametrize(
    "levels", [[1], [1, 1, 2], [1, 1.001, 1.002, 1.003, 1e30] + [1] * 20]
)
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, levels):
    rows = [
        READING | {"message_id": f"{city}/{i}", "city": f"{city:02d}", "ozone": level}
        for city, level in enumerate(levels)
        for i in range(24 + city)
    ]
    result = estimates.cluster_city_profiles(
        spark, write_tables(tmp_path, stored_readings=rows).folder
    )
    clusters = [
        row["cluster"] for row in sorted(collect_rows(result), key=itemgetter("city"))
    ]
    assert clusters == [sorted(set(levels)).index(level) for level in levels]


@pytest.mark.parametrize("fault", ["constant", "copied"])
def test_constant_or_collinear_pollutants_produce_no_spurious_estimates(
    spark, tmp_path, fault
):
    values = np.random.default_rng(2).exponential(30, (200, 8))
    values[:, 7] = 0.1 if fault == "constant" else values[:, 6]
    values[0, 0] = 1e9
    stored = [
        READING | {"message_id": str(n), **dict(zip(POLLUTANTS, row))}
        for n, row in enumerate(values.tolist())
    ]
    payloads = [reading_text(ozone=None), reading_text(ammonia=None)]
    messages = [
        {"message_offset": n, "sent_at": SENT_AT, "value": payload}
        for n, payload in enumerate(payloads)
    ]
    folder = write_tables(
        tmp_path, stored_readings=stored, reading_messages=messages
    ).folder
    assert estimates.unusual_pollutant_mixes(spark, folder).isEmpty()
    assert estimates.pollutant_components(spark, folder).count() == (
        0 if fault == "constant" else 24
    )
    imputed = {
        row["pollutant"]: row["estimate"]
        for row in collect_rows(estimates.impute_missing_pollutants(spark, folder))
    }
    assert imputed == {
        "ozone": None,
        "ammonia": pytest.approx(0.1 if fault == "constant" else 80.75),
    }


def test_source_shares_cover_every_city_day(spark, tables):
    by_city_day = group_by(
        collect_rows(estimates.source_apportionment(spark, tables.folder)),
        itemgetter("city", "date"),
    )
    assert by_city_day.keys() == set(
        map(itemgetter("city", "date"), brute_force.sound_stored(tables))
    )
    for rows in by_city_day.values():
        assert sorted(row["source"] for row in rows) == sorted(SOURCE_MARKERS)
        assert min(row["share"] for row in rows) >= 0
        assert sum(row["share"] for row in rows) == pytest.approx(1)


def test_synthetic_sources_are_recovered_on_held_out_days(spark):
    rng = np.random.default_rng(3)
    marker_mask = np.array(
        [
            [name in markers for name in POLLUTANTS]
            for markers in SOURCE_MARKERS.values()
        ]
    )
    profiles = np.where(
        marker_mask,
        rng.uniform(0.4, 1.6, marker_mask.shape),
        rng.uniform(0, 0.1, marker_mask.shape),
    )
    source_weights = rng.dirichlet([0.3] * len(SOURCE_MARKERS), 900)
    city_days = pd.DataFrame(
        source_weights @ profiles * [900, 5, 30, 60, 10, 20, 40, 8], columns=POLLUTANTS
    )
    city_days = city_days.assign(
        city=[f"{i:03d}" for i in range(900)], date="2024-01-05"
    )
    model = SourceProfiles.fit(spark.createDataFrame(city_days[:600]))
    result = model.apportion(spark.createDataFrame(city_days[600:])).toPandas()
    assert result.unexplained.mean() < 0.03
    shares = result.pivot(index="city", columns="source", values="share")
    for source_index, source in enumerate(SOURCE_MARKERS):
        assert (
            np.corrcoef(shares[source], source_weights[600:, source_index])[0, 1] > 0.9
        )
