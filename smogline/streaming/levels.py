"""Live pollution levels per city, updated as late readings arrive."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from smogline.functions import clock
from smogline.functions.expressions import aliased_columns, number
from smogline.schema import IS_HIGH, SITE_COLUMNS
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.streaming.view import ReadingView, merge_into, is_batch_applied


@dataclass(kw_only=True)
class HourlyCityLevels(ReadingView):
    """Aggregates readings by city and event-time hour, however late they arrive.

    Distinct site counts are not additive across batches, so the running totals are kept per site and hour.
    """

    @cached_property
    def site_hours(self) -> VersionedTable:
        schema = """city STRING, lat DOUBLE, lon DOUBLE, hour_start TIMESTAMP_NTZ, readings BIGINT,
            high_readings BIGINT, max_aqi INT, sum_pm25 DOUBLE, sum_pm10 DOUBLE"""
        return self.open_table("site_hours", schema, "date(hour_start)")

    @cached_property
    def levels(self) -> VersionedTable:
        schema = """city STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, sites BIGINT, high_readings BIGINT,
            max_aqi INT, mean_pm25 DOUBLE, mean_pm10 DOUBLE"""
        return self.open_table("levels", schema, "date(hour_start)")

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.levels, label):
            return
        increment_columns = aliased_columns(
            hour_start=clock.hour_start(clock.epoch_hour("minute")),
            readings="1L",
            high_readings=f"bigint({IS_HIGH})",
            max_aqi="aqi",
            sum_pm25="fine_particles2_5",
            sum_pm10="coarse_particles10",
        )
        common_aggs = {
            "readings": "sum(readings)",
            "high_readings": "sum(high_readings)",
            "max_aqi": "max(max_aqi)",
        }
        sum_aggs = {"sum_pm25": "sum(sum_pm25)", "sum_pm10": "sum(sum_pm10)"}
        readings = batch.where(self.COUNTS).select(*SITE_COLUMNS, *increment_columns)
        affected_days = merge_into(
            self.site_hours,
            readings,
            label,
            [*SITE_COLUMNS, "hour_start"],
            **common_aggs,
            **sum_aggs,
        )
        mean_aggs = {
            "mean_pm25": "sum(sum_pm25) / sum(readings)",
            "mean_pm10": "sum(sum_pm10) / sum(readings)",
        }
        by_city_hour = self.site_hours.read(affected_days).groupBy("city", "hour_start")
        self.levels.replace(
            by_city_hour.agg(
                *aliased_columns(sites="count(*)", **common_aggs, **mean_aggs)
            ),
            affected_days,
            batch=label,
        )

    def read(self) -> DataFrame:
        return self.levels.read()


@dataclass(kw_only=True)
class SlidingOzone(ReadingView):
    """Aggregates each city's ozone over sliding windows that start every hour, on the hour.

    A reading sent more than `lateness_hours` after its event time is routed to the `late` log instead.
    Unlike a watermark, this rule does not depend on batch boundaries.
    """

    window_hours: int = 8
    lateness_hours: int = 6
    limit: float = 100.0

    COLUMNS: ClassVar[str] = (
        "message_offset, message_id, sent_at, city, minute, ozone, sound"
    )

    @cached_property
    def windows(self) -> VersionedTable:
        schema = "city STRING, window_start TIMESTAMP_NTZ, readings BIGINT, sum_ozone DOUBLE, max_ozone DOUBLE"
        return self.open_table("windows", schema, "date(window_start)")

    @cached_property
    def late(self) -> BatchLog:
        schema = """message_offset BIGINT, message_id STRING, city STRING, observed_at TIMESTAMP_NTZ,
            sent_at TIMESTAMP_NTZ, ozone DOUBLE"""
        return self.open_log("late", schema)

    def update(self, batch: DataFrame, label: str) -> None:
        readings = batch.where(self.COUNTS).select(
            "*", *aliased_columns(observed_at=clock.minute_start("minute"))
        )
        is_late = f"sent_at > observed_at + INTERVAL {self.lateness_hours:d} HOURS"
        self.late.append(readings.where(is_late), label)
        on_time_readings = readings.where(f"NOT {is_late}")
        start_days = f"sequence(date(observed_at - INTERVAL {self.window_hours - 1:d} HOURS), date(observed_at))"
        affected_days = self.windows.partitions_of(
            on_time_readings.select(
                *aliased_columns(window_start=f"explode({start_days})")
            )
        )
        increments = (
            on_time_readings.groupBy(
                "city", *aliased_columns(hour=clock.epoch_hour("minute"))
            )
            .agg(
                *aliased_columns(
                    readings="count(*)", sum_ozone="sum(ozone)", max_ozone="max(ozone)"
                )
            )
            .select(
                "*",
                *aliased_columns(
                    start=f"explode(sequence(hour - {self.window_hours - 1:d}, hour))"
                ),
            )
            .select(
                "city",
                "readings",
                "sum_ozone",
                "max_ozone",
                *aliased_columns(window_start=clock.hour_start("start")),
            )
        )
        merge_aggs = {
            "readings": "sum(readings)",
            "sum_ozone": "sum(sum_ozone)",
            "max_ozone": "max(max_ozone)",
        }
        merge_into(
            self.windows,
            increments,
            label,
            ["city", "window_start"],
            affected_days,
            **merge_aggs,
        )

    def read(self) -> DataFrame:
        metrics = aliased_columns(
            window_end=f"window_start + INTERVAL {self.window_hours:d} HOURS",
            readings="readings",
            mean_ozone="sum_ozone / readings",
            max_ozone="max_ozone",
            over_limit=f"round(sum_ozone / readings, 6) > {number(self.limit)}",
        )
        return self.windows.read().select("city", "window_start", *metrics)
