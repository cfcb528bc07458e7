"""Lower-noise and location-aware alternatives to alerting on every high reading.

Each job writes its events to a log, and also publishes them as JSON if a `notify` topic is configured.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from smogline.algorithms.percentiles import exact_percentiles
from smogline.functions import clock
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.operators.readings import round_to_float32
from smogline.operators.soundness import sound_readings
from smogline.schema import IS_HIGH, SITE_COLUMNS
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.sources.topics import Topic
from smogline.storage import materialized
from smogline.streaming.view import ReadingView, publish_events, is_batch_applied


@dataclass(kw_only=True)
class RaiseAndClear(ReadingView):
    """Raises an alert when a site's AQI becomes high, and clears it after two consecutive acceptable readings.

    An alert is therefore active exactly while one of the site's last two readings is high. Those two readings are
    the only state required, and events are computed by a window function over at most one reading per minute.
    """

    notify: Topic | None = None

    @cached_property
    def last_readings(self) -> VersionedTable:
        schema = "city STRING, lat DOUBLE, lon DOUBLE, minute BIGINT, aqi INT, raised_minute BIGINT"
        return self.open_buckets("last_readings", schema, SITE_COLUMNS)

    @cached_property
    def events(self) -> BatchLog:
        schema = """message_offset BIGINT, city STRING, lat DOUBLE, lon DOUBLE, event STRING,
            observed_at TIMESTAMP_NTZ, aqi INT, raised_minutes BIGINT"""
        return self.open_log("events", schema)

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.last_readings, label):
            return
        first_per_minute = aliased_columns(
            message_offset="min(message_offset)", aqi="min_by(aqi, message_offset)"
        )
        new_readings = (
            batch.where(self.COUNTS)
            .groupBy(*SITE_COLUMNS, "minute")
            .agg(*first_per_minute)
        )
        buckets = self.last_readings.partitions_of(batch.where(self.COUNTS))
        readings = self.last_readings.read(buckets).unionByName(
            new_readings, allowMissingColumns=True
        )
        with materialized(self._mark_events(readings)) as flagged:
            event_columns = aliased_columns(
                observed_at=clock.minute_start("minute"),
                raised_minutes="if(event = 'cleared', minute - raised_minute, NULL)",
            )
            publish_events(
                flagged.where("event IS NOT NULL").select("*", *event_columns),
                self.events,
                label,
                self.notify,
            )
            self.last_readings.replace(
                flagged.where("among_last_two"), buckets, batch=label
            )

    @staticmethod
    def _mark_events(readings: DataFrame) -> DataFrame:
        """Drop stale readings and flag events. Readings loaded from state have a null offset, so they sort first."""
        window_spec = (
            f"PARTITION BY {sql_list(SITE_COLUMNS)} ORDER BY message_offset, minute"
        )
        max_prior_minute = f"max(minute) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        high_lag1, high_lag2 = (
            f"lag({IS_HIGH}, {lag}, false) OVER ({window_spec})" for lag in (1, 2)
        )
        event = f"""CASE WHEN message_offset IS NULL OR {high_lag1} THEN NULL
            WHEN {IS_HIGH} AND NOT {high_lag2} THEN 'raised'
            WHEN NOT {IS_HIGH} AND {high_lag2} THEN 'cleared' END"""
        raised_minute = f"last(if(event = 'raised', minute, raised_minute), true) OVER ({window_spec})"
        return (
            readings.select("*", *aliased_columns(newest_before=max_prior_minute))
            .where("newest_before IS NULL OR minute > newest_before")
            .select(
                "*",
                *aliased_columns(
                    event=event,
                    among_last_two=f"lead(minute, 2) OVER ({window_spec}) IS NULL",
                ),
            )
            .withColumn("raised_minute", expr(raised_minute))
        )

    def read(self) -> DataFrame:
        return self.events.read()


@dataclass(kw_only=True)
class AboveBaseline(ReadingView):
    """Alerts when PM2.5 exceeds a percentile of the city's own `history`, regardless of AQI.

    Baselines are computed on the first run and persisted, so they stay the same across restarts.
    """

    history: DataFrame
    percent: int = 95
    min_readings: int = 24
    notify: Topic | None = None

    @cached_property
    def baselines(self) -> VersionedTable:
        return self.open_table("baselines", "city STRING, baseline DOUBLE")

    @cached_property
    def alerts(self) -> BatchLog:
        schema = "message_id STRING, message_offset BIGINT, city STRING, aqi INT, pm25 DOUBLE, baseline DOUBLE"
        return self.open_log("alerts", schema)

    def prepare(self) -> None:
        if not self.baselines.exists():
            valid_history = sound_readings(self.history)
            percentiles = exact_percentiles(
                valid_history,
                ["city"],
                ["fine_particles2_5"],
                [self.percent],
                superset=self.history,
            )
            eligible_cities = percentiles.where(f"readings >= {self.min_readings:d}")
            self.baselines.replace(
                eligible_cities.selectExpr("city", "fine_particles2_5[0] AS baseline")
            )

    def update(self, batch: DataFrame, label: str) -> None:
        readings = batch.where(self.COUNTS).select(
            "*", *aliased_columns(pm25=round_to_float32("fine_particles2_5"))
        )
        above_baseline = (
            self.baselines.read().join(readings, "city").where("pm25 > baseline")
        )
        publish_events(above_baseline, self.alerts, label, self.notify)

    def read(self) -> DataFrame:
        return self.alerts.read()
