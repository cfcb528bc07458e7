"""Live tables with one row per site."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from smogline.functions import clock
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.schema import IS_HIGH, POLLUTANTS, SITE_COLUMNS
from smogline.sinks.versioned import VersionedTable
from smogline.streaming.view import ReadingView, upsert_first_by_key


@dataclass(kw_only=True)
class LatestBoard(ReadingView):
    """Tracks the latest reading per site by event time. A late-arriving older reading is ignored."""

    @cached_property
    def board(self) -> VersionedTable:
        schema = f"""city STRING, lat DOUBLE, lon DOUBLE, observed_at TIMESTAMP_NTZ, message_id STRING, aqi INT,
            high BOOLEAN, {sql_list(f"{name} DOUBLE" for name in POLLUTANTS)}, message_offset BIGINT"""
        return self.open_buckets("board", schema, SITE_COLUMNS)

    def update(self, batch: DataFrame, label: str) -> None:
        derived_columns = aliased_columns(
            observed_at=clock.minute_start("minute"), high=IS_HIGH
        )
        updates = batch.where(self.COUNTS).select("*", *derived_columns)
        upsert_first_by_key(
            self.board, updates, SITE_COLUMNS, "observed_at DESC, message_offset DESC"
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("message_offset")


@dataclass(kw_only=True)
class SilentSites(ReadingView):
    """Tracks sites that have not reported for more than `silence_hours`, since no alert does not imply clean air.

    Inactivity is measured in stream time: the latest send time of any record. A backlog or a topic-wide outage
    therefore marks no site as inactive, and any record can reveal that another site has stopped reporting. Stream
    time is stored in the table metadata rather than in every row, so sites absent from a batch need no rewrite.
    """

    silence_hours: int = 4

    @cached_property
    def sites(self) -> VersionedTable:
        schema = "city STRING, lat DOUBLE, lon DOUBLE, last_heard_at TIMESTAMP_NTZ, last_aqi INT, message_offset BIGINT"
        return self.open_buckets("sites", schema, SITE_COLUMNS)

    def update(self, batch: DataFrame, label: str) -> None:
        stream_time = batch.selectExpr(f"max({clock.epoch_micros('sent_at')})").first()[
            0
        ]
        stream_time = max(
            stream_time, self.sites.notes().get("now_micros", stream_time)
        )
        updates = batch.where(self.COUNTS).select(
            "*", *aliased_columns(last_heard_at="sent_at", last_aqi="aqi")
        )
        upsert_first_by_key(
            self.sites,
            updates,
            SITE_COLUMNS,
            "last_heard_at DESC, message_offset DESC",
            now_micros=stream_time,
        )

    def read(self) -> DataFrame:
        inactive_micros = f"({self.sites.notes().get('now_micros', 0)}L - {clock.epoch_micros('last_heard_at')})"
        inactive_sites = self.sites.read().where(
            f"{inactive_micros} > {self.silence_hours * 60 * clock.MICROS_PER_MINUTE:d}"
        )
        duration_columns = aliased_columns(
            silent_minutes=f"{inactive_micros} div {clock.MICROS_PER_MINUTE}"
        )
        return inactive_sites.drop("message_offset").select("*", *duration_columns)
