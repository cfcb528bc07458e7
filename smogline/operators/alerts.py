"""Build alerts from readings, and encode and decode messages on the alerts topic."""

from pyspark.sql import DataFrame

from smogline.functions.expressions import select_with_pushdown_barrier, text
from smogline.functions.strict_json import encode, parse
from smogline.schema import (
    ALERT_SCHEMA,
    ALERT_COLUMNS,
    ALERT_TEXT,
    AQI_THRESHOLD,
    READING_COLUMNS,
)


def build_alerts(
    readings: DataFrame, threshold: int = AQI_THRESHOLD, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return an alert and the `keep` columns for every reading with AQI above `threshold`, without suppression."""
    high_readings = readings.where(f"aqi > {threshold:d}")
    return high_readings.selectExpr(
        *keep, *READING_COLUMNS, f"{text(ALERT_TEXT)} AS message"
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode alerts as JSON messages for the alerts topic."""
    return encode(alerts, ALERT_SCHEMA)


def decode_alerts(records: DataFrame) -> DataFrame:
    """Decode each topic record into `alert_offset`, `sent_at`, `value`, the alert columns and a `readable` flag.

    `readable` is true if the payload is a JSON object with every key, no type mismatches and a non-null id.
    """
    return select_with_pushdown_barrier(
        parse(
            records.withColumnRenamed("offset", "alert_offset"), "value", ALERT_SCHEMA
        ),
        ["alert_offset", "sent_at", "value"],
        readable="NOT (lacks_key OR has_misfit) AND record.message_id IS NOT NULL",
        **{name: f"record.{name}" for name in ALERT_COLUMNS},
    )


def decode_valid_alerts(records: DataFrame) -> DataFrame:
    """Decode records from the alerts topic and drop the invalid ones."""
    return decode_alerts(records).where("readable").drop("readable", "value")


def find_missed_alerts(
    stored_readings: DataFrame, records: DataFrame, threshold: int = AQI_THRESHOLD
) -> DataFrame:
    """Build an alert for each stored high-AQI reading whose id matches no valid alert in `records`."""
    alerted_ids = decode_valid_alerts(records).select("message_id").distinct()
    return build_alerts(stored_readings, threshold).join(
        alerted_ids, "message_id", "anti"
    )
