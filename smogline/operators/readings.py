"""Decode, validate and encode reading messages, and prepare rows for the readings table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from smogline.algorithms.keys import first_per_key
from smogline.functions import clock
from smogline.functions.expressions import (
    INFINITY,
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
)
from smogline.functions.strict_json import encode, parse
from smogline.schema import (
    FLOAT_COLUMNS,
    MAX_TEXT_LENGTH,
    READING,
    READING_COLUMNS,
    READING_TOPIC_KEYS,
)

TOPIC_KEYS = {name: READING_TOPIC_KEYS.get(name, name) for name in READING_COLUMNS}
MESSAGE_SCHEMA = StructType(
    [StructField(TOPIC_KEYS[field.name], field.dataType) for field in READING]
)

# Reject reasons, in evaluation order.
REJECT_REASONS = (
    "malformed",
    "missing_key",
    "bad_date",
    "null_aqi",
    "null_value",
    "too_long",
)
REJECT_SCHEMA = "message_offset BIGINT, reason STRING, value STRING"

# 'null_value' and 'too_long' are table constraint violations, as is 'nul_character' in some databases. These readings
# cannot be stored but can still trigger alerts.
DECODABLE = "(reason IS NULL OR reason IN ('null_value', 'too_long', 'nul_character'))"
STORABLE = "reason IS NULL"

HAS_NULL = "(" + " OR ".join(f"{name} IS NULL" for name in READING_COLUMNS) + ")"
TOO_LONG = f"greatest({sql_list(f'length({name})' for name in ('message_id', 'time', 'city'))}) > {MAX_TEXT_LENGTH}"


def decode_readings(
    records: DataFrame, strict: bool = False, allow_nul: bool = True
) -> DataFrame:
    """Decode each topic record into `message_offset`, `sent_at`, the reading columns and a reject `reason`.

    `value` retains the raw payload for rejected records only. With `strict`, the first rejected record fails the job.
    If `allow_nul` is false, readings containing U+0000 are also rejected, for tables that cannot store it.
    """
    column_exprs = {name: f"record.`{key}`" for name, key in TOPIC_KEYS.items()} | {
        "date": clock.normalise_date("record.date")
    }
    reason = f"""CASE
        WHEN NOT is_object OR has_misfit THEN 'malformed'
        WHEN lacks_key THEN 'missing_key'
        WHEN date IS NULL THEN 'bad_date'
        WHEN aqi IS NULL THEN 'null_aqi'
        WHEN {HAS_NULL} THEN 'null_value'
        WHEN {TOO_LONG} THEN 'too_long'
        WHEN {not allow_nul} AND contains(concat(message_id, time, city), chr(0)) THEN 'nul_character' END"""
    parsed = parse(records, "value", MESSAGE_SCHEMA).select(
        "*", *aliased_columns(message_offset="offset", **column_exprs)
    )
    decoded = select_with_pushdown_barrier(
        parsed,
        ["message_offset", "sent_at", "value"],
        reason=reason,
        **{name: name for name in READING_COLUMNS},
    )
    if strict:
        error_expr = "raise_error(concat('rejected the record at offset ', string(message_offset), ': ', reason))"
        decoded = select_with_pushdown_barrier(
            decoded,
            ["message_offset", "sent_at", "value", *READING_COLUMNS],
            reason=f"if(reason IS NULL, reason, {error_expr})",
        )
    return decoded.selectExpr(
        "* EXCEPT (value)", "if(reason IS NULL, NULL, value) AS value"
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Return the rejected records with their reason and raw payload."""
    return decoded.where("reason IS NOT NULL").select(
        "message_offset", "reason", "value"
    )


def deduplicate_storable(decoded: DataFrame) -> DataFrame:
    """Deduplicate storable messages by message id (not by city and minute), keeping the lowest offset."""
    storable = decoded.where(STORABLE).drop("reason", "value")
    return first_per_key(storable, ["message_id"], "message_offset")


def round_to_float32(column: str) -> str:
    """Build a DOUBLE expression that rounds a column to the 32-bit float precision of the readings table."""
    return f"double(float({column}))"


def to_storage_rows(readings: DataFrame, *keep: str) -> DataFrame:
    """Return the readings in the table's column order and precision, followed by the `keep` columns."""
    columns = (
        f"{round_to_float32(name)} AS {name}" if name in FLOAT_COLUMNS else name
        for name in READING_COLUMNS
    )
    return readings.selectExpr(*columns, *keep)


def nullify_non_finite(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since not all JSON consumers support them."""
    columns = (
        (
            f"if(abs({name}) < {INFINITY}, {name}, NULL) AS {name}"
            if name in FLOAT_COLUMNS
            else name
        )
        for name in READING_COLUMNS
    )
    return readings.selectExpr(*columns)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as JSON messages for the readings topic."""
    return encode(readings, READING, READING_TOPIC_KEYS)


def parse_unvalidated_readings(records: DataFrame) -> DataFrame:
    """Parse message fields as written and keep the raw payload. Intended for messages this library published."""
    columns = (f"record.`{key}` AS {name}" for name, key in TOPIC_KEYS.items())
    return parse(records, "value", MESSAGE_SCHEMA).selectExpr(*columns, "value")
