"""Live pipeline health checks for faulty producers and delayed or missing alerts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from smogline.algorithms.asof import forward_asof_join
from smogline.functions import clock
from smogline.functions.expressions import floor_div, sql_list, aliased_columns, number
from smogline.operators.alerts import decode_valid_alerts
from smogline.operators.readings import DECODABLE, REJECT_REASONS, decode_readings
from smogline.schema import IS_HIGH
from smogline.sinks.versioned import VersionedTable
from smogline.sources.topics import Topic
from smogline.storage import materialized
from smogline.streaming.view import (
    LiveView,
    upsert_first_by_key,
    merge_into,
    is_batch_applied,
)

_MICROS_PER_DAY = clock.MINUTES_PER_DAY * clock.MICROS_PER_MINUTE
_MATCH_ORDER = "latency_micros NULLS LAST, alert_offset"


@dataclass(kw_only=True)
class RejectRate(LiveView):
    """Tracks the hourly reject rate by send time, with an alarm when it exceeds `alarm_share`."""

    alarm_share: float = 0.25
    alarm_min_messages: int = 5

    @cached_property
    def hours(self) -> VersionedTable:
        count_fields = sql_list(
            f"{name} BIGINT" for name in ("messages", *REJECT_REASONS)
        )
        return self.open_table(
            "hours", f"hour_start TIMESTAMP_NTZ, {count_fields}", "date(hour_start)"
        )

    def stream(self) -> DataFrame:
        hour_start = clock.hour_start("unix_date(date(sent_at)) * 24L + hour(sent_at)")
        counts = aliased_columns(
            messages="count(*)",
            **{reason: f"count_if(reason = '{reason}')" for reason in REJECT_REASONS},
        )
        return (
            decode_readings(self.records())
            .groupBy(*aliased_columns(hour_start=hour_start))
            .agg(*counts)
        )

    def update(self, batch: DataFrame, label: str) -> None:
        # The batch holds running totals, which never decrease, so the maximum is the latest value.
        max_aggs = {name: f"max({name})" for name in ("messages", *REJECT_REASONS)}
        merge_into(self.hours, batch, label, ["hour_start"], **max_aggs)

    def read(self) -> DataFrame:
        reject_rate = f"({' + '.join(REJECT_REASONS)}) / messages"
        alarm = f"messages >= {self.alarm_min_messages:d} AND {reject_rate} > {number(self.alarm_share)}"
        return self.hours.read().select(
            "*", *aliased_columns(reject_share=reject_rate, alarm=alarm)
        )


@dataclass(kw_only=True)
class AlertLatency(LiveView):
    """Joins each high reading on `source` to the first alert with the same ID sent within `limit_minutes` after it.

    Either topic may lag the other by any amount, so no watermark could safely expire an unmatched reading. Readings
    are written immediately, matched or not, and upserted if a later batch contains a first or earlier match. Both
    tables are partitioned by send date, and a batch reads only the partitions within the join tolerance.
    """

    alerts: Topic
    limit_minutes: int = 10

    output_mode = "append"

    @cached_property
    def seen(self) -> VersionedTable:
        schema = (
            "message_id STRING, sent BIGINT, message_offset BIGINT, alert_offset BIGINT"
        )
        return self.open_table("seen", schema, floor_div("sent", _MICROS_PER_DAY))

    @cached_property
    def matches(self) -> VersionedTable:
        schema = "message_offset BIGINT, message_id STRING, sent BIGINT, alert_offset BIGINT, latency_micros BIGINT"
        return self.open_table("matches", schema, floor_div("sent", _MICROS_PER_DAY))

    def stream(self) -> DataFrame:
        sent_micros = aliased_columns(sent=clock.epoch_micros("sent_at"))
        readings = decode_readings(self.records()).where(
            f"{DECODABLE} AND {IS_HIGH} AND message_id IS NOT NULL"
        )
        alerts = decode_valid_alerts(
            self.alerts.stream(self.start_at, f"{self.checkpoint}/alerts")
        )
        return readings.select(
            "message_id", *sent_micros, "message_offset"
        ).unionByName(
            alerts.select("message_id", *sent_micros, "alert_offset"),
            allowMissingColumns=True,
        )

    def update(self, batch: DataFrame, label: str) -> None:
        tolerance_micros = self.limit_minutes * clock.MICROS_PER_MINUTE
        if not is_batch_applied(self.seen, label):
            self.seen.append(batch, batch=label)
        first_day, last_day = (
            floor_div(f"sent {sign} {tolerance_micros}", _MICROS_PER_DAY)
            for sign in "-+"
        )
        days = (
            batch.selectExpr(f"explode(sequence({first_day}, {last_day}))")
            .distinct()
            .collect()
        )
        candidates = self.seen.read(str(day) for (day,) in days)
        with materialized(
            candidates.join(batch.select("message_id").distinct(), "message_id", "semi")
        ) as affected_records:
            readings = affected_records.where("message_offset IS NOT NULL").drop(
                "alert_offset"
            )
            alerts = affected_records.where("alert_offset IS NOT NULL")
            matched = forward_asof_join(
                readings, alerts, "message_id", "sent", "alert_offset", tolerance_micros
            )
            match_columns = aliased_columns(
                alert_offset="match.alert_offset", latency_micros="match.sent - sent"
            )
            upsert_first_by_key(
                self.matches,
                matched.select("*", *match_columns),
                ["message_offset"],
                _MATCH_ORDER,
            )

    def read(self) -> DataFrame:
        latency = "latency_micros div 1000 AS latency_ms"
        return self.matches.read().selectExpr(
            "message_offset", "message_id", "alert_offset", latency
        )
