"""Replay archived topics through the live views. Each view restarts between chunks and returns its final result."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from smogline.sources.dataset import Dataset
from smogline.sources.topics import Topic
from smogline.storage import scratch_folder, temporary_folder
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
from smogline.streaming.replay import Replay
from smogline.streaming.sites import LatestBoard, SilentSites
from smogline.streaming.view import LiveView


@contextmanager
def _replay(records: DataFrame) -> Iterator[Replay]:
    with temporary_folder(records.sparkSession, "topic") as folder:
        yield Replay(records, folder)


def _create_view(kind: type[LiveView], source: Topic, **settings: Any) -> LiveView:
    """Create a view with one state partition per current core, since its checkpoint does not outlive the application."""
    num_cores = source.spark.sparkContext.defaultParallelism
    return kind(
        source=source,
        folder=scratch_folder(source.spark, "view"),
        state_partitions=num_cores,
        **settings
    )


def _run_view_to_completion(
    kind: type[LiveView], records: DataFrame, **settings: Any
) -> DataFrame:
    with _replay(records) as replay:
        view = _create_view(kind, replay.topic, **settings)
        replay.feed(view)
    return view.read()


def stream_latest_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each site."""
    return _run_view_to_completion(
        LatestBoard, Dataset(spark, folder).reading_messages()
    )


def stream_silent_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sites that have stopped reporting."""
    return _run_view_to_completion(
        SilentSites, Dataset(spark, folder).reading_messages()
    )


def stream_hourly_city_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly aggregates per city, updating them as late readings arrive."""
    return _run_view_to_completion(
        HourlyCityLevels, Dataset(spark, folder).reading_messages()
    )


def stream_sliding_ozone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's mean ozone over an 8-hour sliding window, with a fixed allowed lateness."""
    return _run_view_to_completion(
        SlidingOzone, Dataset(spark, folder).reading_messages()
    )


def stream_alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle notifications to one per city every three hours, unless air quality worsens."""
    return _run_view_to_completion(
        AlertCooldown, Dataset(spark, folder).reading_messages()
    )


def stream_raise_and_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one warning when a site's pollution becomes high, and one all-clear when it recovers."""
    return _run_view_to_completion(
        RaiseAndClear, Dataset(spark, folder).reading_messages()
    )


def stream_above_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Detect live readings that are unusually high relative to their city's historical baseline."""
    dataset = Dataset(spark, folder)
    return _run_view_to_completion(
        AboveBaseline, dataset.reading_messages(), history=dataset.stored_readings()
    )


def stream_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly rate of rejected records and its alarm status."""
    return _run_view_to_completion(
        RejectRate, Dataset(spark, folder).reading_messages()
    )


def stream_bounded_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate storable readings, dropping those whose ID was emitted within the previous hour."""
    return _run_view_to_completion(
        RecentDedup, Dataset(spark, folder).reading_messages()
    )


def stream_alert_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated alerts with their delivery counts."""
    return _run_view_to_completion(
        AlertArchive, Dataset(spark, folder).alert_messages()
    )


def stream_alert_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize alerts into incidents per city."""
    return _run_view_to_completion(
        AlertSessions, Dataset(spark, folder).alert_messages()
    )


def approx_frequent_alert_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent cities on the alerts topic using a fixed-size sketch."""
    return _run_view_to_completion(
        FrequentAlertCities, Dataset(spark, folder).alert_messages()
    )


def stream_alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the latency between each high reading and its alert, if any."""
    dataset = Dataset(spark, folder)
    with _replay(dataset.reading_messages()) as readings_replay, _replay(
        dataset.alert_messages()
    ) as alerts_replay:
        view = _create_view(
            AlertLatency, readings_replay.topic, alerts=alerts_replay.topic
        )
        while any([readings_replay.release(), alerts_replay.release()]):
            view.catch_up()
    return view.read()
