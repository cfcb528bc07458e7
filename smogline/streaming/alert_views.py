"""Live views of the alerts topic."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from smogline.functions import clock
from smogline.functions.expressions import aliased_columns, number
from smogline.operators.alerts import decode_alerts, decode_valid_alerts
from smogline.schema import ALERT_SCHEMA
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.versioned import VersionedTable
from smogline.storage import cached
from smogline.streaming.view import DeduplicatingJob, LiveView, is_batch_applied


@dataclass(kw_only=True)
class AlertView(LiveView, DeduplicatingJob):
    """Base class for alert views. Malformed records keep their raw `value` and have a null `message_id`."""

    def messages(self, records: DataFrame) -> DataFrame:
        return decode_alerts(records).selectExpr(
            "* EXCEPT (message_id, value)",
            "alert_offset AS offset",
            "if(readable, message_id, NULL) AS message_id",
            "if(readable, NULL, value) AS value",
        )


@dataclass(kw_only=True)
class AlertArchive(AlertView):
    """Deduplicates alerts from an at-least-once topic into a typed table.

    The table is append-only. Duplicate counts go to a separate log, so that a late duplicate never causes
    existing files to be rewritten.
    """

    @cached_property
    def archive(self) -> BatchLog:
        return self.open_log("archive", f"{ALERT_SCHEMA.toDDL()}, alert_offset BIGINT")

    @cached_property
    def repeats(self) -> BatchLog:
        return self.open_log("repeats", "message_id STRING, count BIGINT")

    @cached_property
    def quarantine(self) -> BatchLog:
        return self.open_log("quarantine", "alert_offset BIGINT, value STRING")

    def update(self, batch: DataFrame, label: str) -> None:
        self.archive.append(batch.where("is_first"), label)
        self.repeats.append(
            batch.where("message_id IS NOT NULL AND NOT is_first")
            .groupBy("message_id")
            .count(),
            label,
        )
        self.quarantine.append(batch.where("message_id IS NULL"), label)

    def read(self) -> DataFrame:
        delivery_counts = (
            self.repeats.read()
            .groupBy("message_id")
            .agg(*aliased_columns(deliveries="1 + sum(count)"))
        )
        return (
            self.archive.read()
            .join(delivery_counts, "message_id", "left")
            .fillna({"deliveries": 1})
        )


@dataclass(kw_only=True)
class AlertSessions(AlertView):
    """Sessionizes each city's alerts into incidents, separated by gaps of more than `gap_minutes`.

    Alerts are assigned by event time however late they arrive, and may merge two incidents. Spark's session windows
    need a watermark, which would drop late alerts, so incidents are merged as intervals instead.
    """

    gap_minutes: int = 90

    @cached_property
    def incidents(self) -> VersionedTable:
        schema = "city STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, alerts BIGINT, peak_aqi INT"
        return self.open_table("incidents", schema, "date(last_at)")

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.incidents, label):
            return
        gap = f"INTERVAL {self.gap_minutes:d} MINUTES"
        timestamped = batch.where("is_first").select(
            "city",
            "aqi",
            *aliased_columns(stamp=clock.minute_start(clock.epoch_minute())),
        )
        alerts = timestamped.where("city IS NOT NULL AND stamp IS NOT NULL")
        if not (affected_days := self._days_in_reach(alerts, gap)):
            return
        minute_stats = alerts.groupBy("city", "stamp").agg(
            *aliased_columns(alerts="count(*)", peak_aqi="max(aqi)")
        )
        intervals = self.incidents.read(affected_days).union(
            minute_stats.select("city", "stamp", "stamp", "alerts", "peak_aqi")
        )

        window_spec = "PARTITION BY city ORDER BY first_at, last_at"
        max_previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        incident_aggs = aliased_columns(
            first_at="min(first_at)",
            last_at="max(last_at)",
            alerts="sum(alerts)",
            peak_aqi="max(peak_aqi)",
        )
        merged = (
            intervals.select(
                "*", *aliased_columns(opens=f"first_at > {max_previous_end} + {gap}")
            )
            .select(
                "*", *aliased_columns(incident=f"count_if(opens) OVER ({window_spec})")
            )
            .groupBy("city", "incident")
            .agg(*incident_aggs)
        )
        self.incidents.replace(merged, affected_days, batch=label)

    def _days_in_reach(self, alerts: DataFrame, gap: str) -> set[str]:
        """Return the partitions to rewrite: the alerts' dates and the end dates of incidents they may merge with."""
        bounds = alerts.groupBy(
            *aliased_columns(alerted="city", day=clock.format_date("stamp"))
        ).agg(*aliased_columns(low=f"min(stamp) - {gap}", high=f"max(stamp) + {gap}"))
        alert_days, earliest_day = bounds.selectExpr(
            "collect_set(day)", clock.format_date("min(low)")
        ).first()
        if not (
            candidate_days := [
                day
                for day in self.incidents.partitions()
                if alert_days and day >= earliest_day and day not in alert_days
            ]
        ):
            return set(alert_days)
        overlaps = expr("city = alerted AND first_at <= high AND last_at >= low")
        return {
            *alert_days,
            *self.incidents.partitions_of(
                self.incidents.read(candidate_days).join(bounds, overlaps, "semi")
            ),
        }

    def read(self) -> DataFrame:
        return self.incidents.read()


@dataclass(kw_only=True)
class FrequentAlertCities(LiveView):
    """Tracks heavy hitters (cities with more than `share` of all alerts) in a Misra-Gries summary of size `counters`.

    After each batch is merged, the (counters + 1)-th largest count is subtracted from every counter. This undercounts
    a city by at most 1 / (counters + 1) of all alerts, regardless of batch boundaries
    (Agarwal et al., Mergeable Summaries, 2012).
    """

    share: float = 0.01
    counters: int = 1000

    output_mode = "append"

    @cached_property
    def summary(self) -> VersionedTable:
        return self.open_table("summary", "city STRING, alerts BIGINT")

    def stream(self) -> DataFrame:
        return (
            decode_valid_alerts(self.records())
            .where("city IS NOT NULL")
            .selectExpr("city", "1L AS alerts")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        if is_batch_applied(self.summary, label):
            return
        total = self.summary.notes().get("total", 0) + batch.count()
        with cached(
            self.summary.read()
            .union(batch)
            .groupBy("city")
            .agg(*aliased_columns(alerts="sum(alerts)"))
        ) as counts:
            top_counts = (
                counts.select("alerts")
                .orderBy("alerts", ascending=False)
                .take(self.counters + 1)
            )
            decrement = top_counts[-1].alerts if len(top_counts) > self.counters else 0
            pruned_counts = counts.where(f"alerts > {decrement}").selectExpr(
                "city", f"alerts - {decrement} AS alerts"
            )
            self.summary.replace(pruned_counts, batch=label, total=total)

    def read(self) -> DataFrame:
        total = self.summary.notes().get("total", 0)
        threshold = total * (self.share - 1 / (self.counters + 1))
        return (
            self.summary.read()
            .where(f"alerts > {number(threshold)}")
            .selectExpr("*", f"{total}L AS total_alerts")
        )
