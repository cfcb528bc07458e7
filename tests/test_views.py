"""Tests for streaming views, covering different batch boundaries, crash recovery and edge cases."""

import json
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from smogline.plans.views import approx_frequent_alert_cities
from smogline.schema import TOPIC_RECORD_SCHEMA
from smogline.sources.dataset import Dataset
from smogline.sources.topics import FolderTopic, Start
from smogline.streaming.alert_views import (
    AlertArchive,
    AlertSessions,
    FrequentAlertCities,
)
from smogline.streaming.cooldown import AlertCooldown
from smogline.streaming.health import AlertLatency, RejectRate
from smogline.streaming.horizon import RecentDedup
from smogline.streaming.levels import HourlyCityLevels, SlidingOzone
from smogline.streaming.notifications import AboveBaseline, RaiseAndClear
from smogline.streaming.replay import Replay, compute_chunk_end_offsets
from smogline.streaming.sites import LatestBoard, SilentSites
from smogline.streaming.view import ViewGroup
from tests.support import brute_force, rules
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import fail_once_after
from tests.support.records import (
    alert_text,
    make_dataframe,
    publish,
    reading_text,
    topic_records,
)
from tests.support.tables import write_tables

# (view class, reference model, write after which to inject a crash). None crashes after all of the view's writes.
CRASH_CASES = [
    (LatestBoard, brute_force.stream_latest_board, None),
    (SilentSites, brute_force.stream_silent_sites, None),
    (HourlyCityLevels, brute_force.stream_hourly_city_levels, "site_hours.replace"),
    (SlidingOzone, brute_force.stream_sliding_ozone, None),
    (AlertCooldown, brute_force.stream_alert_cooldown, "notifications.append"),
    (AlertCooldown, brute_force.stream_alert_cooldown, None),
    (RaiseAndClear, brute_force.stream_raise_and_clear, "events.append"),
    (RecentDedup, brute_force.stream_bounded_dedup, "passed.append"),
    (RejectRate, brute_force.stream_reject_rate, None),
    (AlertArchive, brute_force.stream_alert_archive, "archive.append"),
    (AlertSessions, brute_force.stream_alert_sessions, None),
]


@pytest.mark.parametrize(("kind", "model", "write"), CRASH_CASES)
def test_result_is_unaffected_by_crash_and_batch_boundaries(
    spark, odd, tmp_path, monkeypatch, kind, model, write
):
    dataset = Dataset(spark, odd.folder)
    records_df = (
        dataset.alert_messages()
        if kind in (AlertArchive, AlertSessions)
        else dataset.reading_messages()
    )
    replay = Replay(
        records_df,
        f"{tmp_path}/topic",
        compute_chunk_end_offsets(records_df, min_chunks=3),
    )
    crashing_view, restarted_view = (
        kind(source=replay.topic, folder=f"{tmp_path}/view") for _ in range(2)
    )
    replay.release()
    crashing_view.catch_up()

    sink, method = write.split(".") if write else (None, "update")
    fail_once_after(
        monkeypatch, getattr(crashing_view, sink) if sink else crashing_view, method
    )
    replay.release()
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        crashing_view.catch_up()
    replay.feed(restarted_view)
    assert_same_rows(restarted_view.read(), model(odd), tolerance=1e-9)

    if kind is AlertArchive:
        malformed_rows = (
            row for row in odd["alert_messages"] if not rules.parse_alert(row["value"])
        )
        assert_same_rows(
            restarted_view.quarantine.read(),
            (rules.pick(row, "alert_offset", "value") for row in malformed_rows),
        )
    if kind is SlidingOzone:
        late_rows = (
            row
            for row in brute_force.live_readings(odd)
            if row["sent_at"] - row["stamp"] > timedelta(hours=6)
        )
        assert_same_rows(
            restarted_view.late.read().select("message_id"),
            (rules.pick(row, "message_id") for row in late_rows),
        )


def test_view_group_shares_one_state_store_without_payloads(
    spark, odd, tmp_path, monkeypatch
):
    replay = Replay(Dataset(spark, odd.folder).reading_messages(), f"{tmp_path}/topic")
    ozone_view = SlidingOzone(source=replay.topic, folder=f"{tmp_path}/ozone")
    board_view = LatestBoard(source=replay.topic, folder=f"{tmp_path}/board")
    group = ViewGroup(
        source=replay.topic, folder=f"{tmp_path}/group", views=[ozone_view, board_view]
    )
    fail_once_after(monkeypatch, ozone_view, "update")
    replay.release()
    pytest.raises(StreamingQueryException, group.catch_up)
    replay.feed(group)
    assert_same_rows(
        ozone_view.read(), brute_force.stream_sliding_ozone(odd), tolerance=1e-9
    )
    assert_same_rows(board_view.read(), brute_force.stream_latest_board(odd))
    assert [path.parent.name for path in tmp_path.glob("*/checkpoint")] == ["group"]
    assert [
        dtype
        for _, dtype in spark.read.load(group.checkpoint, "statestore")
        .select("value.*")
        .dtypes
    ] == ["bigint"]


def test_view_reads_decodes_and_shuffles_each_record_once(
    spark, tmp_path, monkeypatch, capsys
):
    view = SlidingOzone(
        source=FolderTopic(spark, f"{tmp_path}/topic"),
        folder=f"{tmp_path}/view",
        state_partitions=2,
    )
    publish(
        view.source, *(reading_text(message_id=message_id) for message_id in "aabc")
    )
    original_parquet = DataFrameWriter.parquet
    captured_writes = []

    def parquet_spy(writer, path, **options):
        writer._df.explain()
        captured_writes.append((capsys.readouterr().out, writer._df.columns))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    query = view.start()
    query.processAllAvailable()
    query.stop()
    assert query.recentProgress[0].numInputRows == 4
    write_plan, columns = captured_writes[0]
    assert "is_first" in columns and "Exchange" not in write_plan
    assert "ammonia" not in columns


def test_sliding_ozone_counts_only_first_storable_record_per_id(spark, tmp_path):
    # Synthetic duplicate, null and malformed records.
    first_batch = [
        reading_text(message_id="a", city=None, ozone=1),
        reading_text(message_id="a", ozone=10),
        reading_text(message_id="a", ozone=2),
        reading_text(message_id="unsound", ozone=-1),
        reading_text(message_id="late", time="01:00"),
        reading_text(message_id=None, ozone=3),
    ]
    second_batch = [
        reading_text(message_id=message_id, ozone=30)
        for message_id in ("a", "unsound", "late", "")
    ]
    replay = Replay(
        topic_records(spark, [*first_batch, *second_batch, "junk", "", None]),
        f"{tmp_path}/topic",
        ends=[5, 9, 12],
    )
    view = SlidingOzone(source=replay.topic, folder=f"{tmp_path}/view")
    replay.feed(view)
    assert (
        view.read().select("readings", "mean_ozone", "max_ozone").collect()
        == [(2, 20, 30)] * 8
    )
    assert view.late.read().select("message_offset", "message_id").collect() == [
        (4, "late")
    ]


@pytest.mark.parametrize(
    ("hours", "time", "days"),
    [(8, "07:00", [5]), (8, "06:59", [4, 5]), (50, "09:30", [3, 4, 5])],
)
def test_sliding_ozone_finds_affected_date_partitions_without_aggregating(
    spark, tmp_path, monkeypatch, hours, time, days
):
    records_df = topic_records(
        spark, [reading_text(message_id=message_id, time=time) for message_id in "ab"]
    )
    replay = Replay(records_df, f"{tmp_path}/topic", ends=[0, 1])
    view = SlidingOzone(
        source=replay.topic, folder=f"{tmp_path}/view", window_hours=hours
    )
    original_partitions_of = view.windows.partitions_of
    aggregate_flags = []

    def partitions_of_spy(df):
        aggregate_flags.append(
            "Aggregate" in df._jdf.queryExecution().analyzed().toString()
        )
        return original_partitions_of(df)

    monkeypatch.setattr(view.windows, "partitions_of", partitions_of_spy)
    replay.feed(view)
    assert view.windows.partitions() == [f"2024-01-0{day}" for day in days]
    assert [row.readings for row in view.read().collect()] == [2] * hours
    assert aggregate_flags == [False, False]


def test_small_batch_is_summed_in_offset_order(spark, tmp_path):
    # Synthetic values: floating-point rounding drops each 1.0 added after 2**53, but not if the ones are summed first.
    values = [2.0**53, *[1.0] * 30]
    payloads = [
        reading_text(message_id=str(index), ozone=value)
        for index, value in enumerate(values)
    ]
    replay = Replay(
        topic_records(spark, payloads).coalesce(1), f"{tmp_path}/topic", ends=[30]
    )
    view = SlidingOzone(source=replay.topic, folder=f"{tmp_path}/view")
    replay.feed(view)
    assert {row.sum_ozone for row in view.windows.read().collect()} == {2.0**53}


@pytest.mark.parametrize("kind", [SlidingOzone, RejectRate, FrequentAlertCities])
def test_empty_batch_skips_update(spark, tmp_path, monkeypatch, kind):
    view = kind(
        source=FolderTopic(spark, f"{tmp_path}/topic"),
        folder=f"{tmp_path}/view",
        start_at=Start.LATEST,
    )
    updates = []
    monkeypatch.setattr(view, "update", lambda batch_df, label: updates.append(label))
    publish(view.source, reading_text())
    view.catch_up()
    assert (tmp_path / "view/checkpoint/commits/0").exists() and not updates


def test_single_site_batch_rewrites_one_bucket(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    table_attrs = {
        LatestBoard: "board",
        SilentSites: "sites",
        RaiseAndClear: "last_readings",
        AlertCooldown: "waits",
    }
    views = [
        view_cls(source=topic, folder=f"{tmp_path}/{name}", buckets=3)
        for view_cls, name in table_attrs.items()
    ]
    group = ViewGroup(source=topic, folder=f"{tmp_path}/group", views=views)
    snapshots = []
    for time, cities in (("09:00", range(30)), ("10:00", [7])):
        publish(
            topic,
            *(
                reading_text(message_id=f"{time} {city}", time=time, city=str(city))
                for city in cities
            ),
        )
        group.catch_up()
        snapshots.append(
            [
                set(getattr(view, name).pieces())
                for view, name in zip(views, table_attrs.values())
            ]
        )
    assert [(len(after), len(after - before)) for before, after in zip(*snapshots)] == [
        (3, 1)
    ] * len(views)


def test_bounded_dedup_emits_hot_key_once_per_horizon_and_evicts_expired_ids(
    spark, tmp_path
):
    events = [
        (0, "once"),
        *((minute, "hot") for minute in range(0, 200, 5)),
        (200, "few"),
        (260, "few"),
        (261, "few"),
    ]
    rows = [
        {
            "message_offset": offset,
            "sent_at": datetime(2024, 1, 5) + timedelta(minutes=minute),
        }
        | {"value": reading_text(message_id=message_id)}
        for offset, (minute, message_id) in enumerate(events)
    ]
    input_tables = write_tables(tmp_path, reading_messages=rows)
    replay = Replay(
        Dataset(spark, input_tables.folder).reading_messages(), f"{tmp_path}/topic"
    )
    view = RecentDedup(source=replay.topic, folder=f"{tmp_path}/view", sort_limit=5)
    replay.feed(view)
    assert_same_rows(view.read(), brute_force.stream_bounded_dedup(input_tables))
    assert {row.message_id for row in view.recent.read().collect()} == {"few"}


def test_late_alert_rewrites_only_affected_date_partitions(spark, tmp_path):
    view = AlertSessions(
        source=FolderTopic(spark, f"{tmp_path}/topic"), folder=f"{tmp_path}/view"
    )
    publish(
        view.source,
        *(
            alert_text(message_id=day, date=f"2024-01-{day}")
            for day in ("05", "06", "07")
        ),
    )
    view.catch_up()
    segments_before = set(view.incidents.pieces())
    publish(view.source, alert_text(message_id="late"))
    view.catch_up()
    assert [
        segment.partition for segment in segments_before - set(view.incidents.pieces())
    ] == ["2024-01-05"]


def test_cooldown_matches_reference_when_skewed_cities_are_processed_in_blocks(
    spark, odd, tmp_path
):
    replay = Replay(Dataset(spark, odd.folder).reading_messages(), f"{tmp_path}/topic")
    view = AlertCooldown(
        source=replay.topic, folder=f"{tmp_path}/view", sort_limit=100, block_size=8
    )
    replay.feed(view)
    assert_same_rows(view.read(), brute_force.stream_alert_cooldown(odd))


def test_view_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    view = RejectRate(
        source=FolderTopic(spark, f"{tmp_path}/topic"),
        folder=f"{tmp_path}/view",
        state_partitions=2,
    )
    publish(view.source, "junk")
    view.stream()
    conf_before = spark.conf.getAll
    query = view.start()
    query.processAllAvailable()
    query.stop()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numShufflePartitions == 2
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("order", ["rraa", "aarr"])
def test_alert_latency_is_independent_of_topic_arrival_order(
    spark, odd, tmp_path, order
):
    dataset = Dataset(spark, odd.folder)
    readings_replay = Replay(dataset.reading_messages(), f"{tmp_path}/r")
    alerts_replay = Replay(dataset.alert_messages(), f"{tmp_path}/a")
    view = AlertLatency(
        source=readings_replay.topic,
        alerts=alerts_replay.topic,
        folder=f"{tmp_path}/view",
    )
    for side in order:
        (readings_replay if side == "r" else alerts_replay).release()
        view.catch_up()
    assert_same_rows(view.read(), brute_force.stream_alert_latency(odd))


def test_baselines_persist_across_restart_and_events_are_published(
    spark, odd, tmp_path
):
    dataset = Dataset(spark, odd.folder)
    replay = Replay(dataset.reading_messages(), f"{tmp_path}/topic")
    output_topic = FolderTopic(spark, f"{tmp_path}/outbox")
    for history_df in (dataset.stored_readings(), dataset.stored_readings().limit(0)):
        view = AboveBaseline(
            source=replay.topic,
            folder=f"{tmp_path}/view",
            history=history_df,
            notify=output_topic,
        )
        replay.release()
        view.catch_up()
    assert_same_rows(view.read(), brute_force.stream_above_baseline(odd))
    assert_same_rows(
        view.read(),
        (json.loads(row["value"]) for row in collect_rows(output_topic.read())),
    )


def test_silent_site_is_detected_by_topic_timestamp_and_cleared_by_new_reading(
    spark, tmp_path
):
    start_time = datetime(2024, 1, 5, 12)
    events = [
        (0, reading_text()),
        (240, "junk"),
        (241.5, "junk"),
        (10, "junk"),
        (200, reading_text(message_id="back")),
    ]
    rows = [
        (offset, start_time + timedelta(minutes=minutes), value)
        for offset, (minutes, value) in enumerate(events)
    ]
    replay = Replay(
        make_dataframe(spark, rows, TOPIC_RECORD_SCHEMA),
        f"{tmp_path}/topic",
        ends=[1, 2, 3, 4],
    )
    view = SilentSites(source=replay.topic, folder=f"{tmp_path}/view")
    silent_minutes_per_batch = []
    while replay.release():
        view.catch_up()
        silent_minutes_per_batch.append(
            [row["silent_minutes"] for row in collect_rows(view.read())]
        )
    assert silent_minutes_per_batch == [[], [241], [241], []]


def test_late_alert_merges_two_sessions_across_midnight(spark, tmp_path):
    view = AlertSessions(
        source=FolderTopic(spark, f"{tmp_path}/topic"), folder=f"{tmp_path}/view"
    )
    publish(
        view.source,
        alert_text(time="22:00"),
        alert_text(message_id="b", date="2024-01-06", time="01:00"),
    )
    view.catch_up()
    assert view.read().count() == 2
    publish(view.source, alert_text(message_id="late", time="23:30", aqi=5))
    view.catch_up()
    session_bounds = {
        "first_at": datetime(2024, 1, 5, 22),
        "last_at": datetime(2024, 1, 6, 1),
    }
    assert_same_rows(
        view.read(),
        [{"city": "Northtown", **session_bounds, "alerts": 3, "peak_aqi": 5}],
    )


def assert_frequent_cities_within_bounds(result_df, cities):
    exact_counts, total = Counter(cities), len(cities)
    estimates = {row["city"]: row["alerts"] for row in collect_rows(result_df)}
    assert {row["total_alerts"] for row in collect_rows(result_df)} == {total}
    assert {
        city for city, count in exact_counts.items() if count > 0.01 * total
    } <= estimates.keys()
    for city, estimate in estimates.items():
        assert exact_counts[city] >= 0.005 * total
        assert abs(estimate - exact_counts[city]) <= 0.002 * total


def test_frequent_city_estimates_are_within_error_bounds(spark, tables):
    cities = [
        alert["city"]
        for alert in brute_force.alerts(tables)
        if alert["city"] is not None
    ]
    assert_frequent_cities_within_bounds(
        approx_frequent_alert_cities(spark, tables.folder), cities
    )


def test_frequent_cities_summary_stays_bounded_at_high_cardinality(
    spark, tmp_path, monkeypatch
):
    cities = (
        [f"rare {index}" for index in range(7000)]
        + ["often"] * 900
        + ["barely"] * 81
        + ["seldom"] * 39
    )
    Random(1).shuffle(cities)
    view = FrequentAlertCities(
        source=FolderTopic(spark, f"{tmp_path}/topic"), folder=f"{tmp_path}/view"
    )
    for batch_index in range(3):
        publish(
            view.source, *(alert_text(city=city) for city in cities[batch_index::3])
        )
        if batch_index == 1:
            fail_once_after(monkeypatch, view, "update")
            pytest.raises(StreamingQueryException, view.catch_up)
        view.catch_up()
        assert view.summary.read().count() <= view.counters
    assert_frequent_cities_within_bounds(view.read(), cities)
