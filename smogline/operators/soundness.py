"""Data quality rules for analysis. Ingestion does not validate times or value ranges, so reports must."""

from pyspark.sql import DataFrame

from smogline.functions import clock
from smogline.functions.expressions import (
    INFINITY,
    select_with_pushdown_barrier,
    aliased_columns,
)
from smogline.schema import AQI_LEVELS, POLLUTANTS


def is_concentration(column: str) -> str:
    """Build a SQL predicate for finite, non-negative values. Spark orders NaN above infinity, so NaN fails too."""
    return f"({column} >= 0 AND {column} < {INFINITY})"


# Per-column predicates that a valid reading must satisfy.
TEXT_RULES = {
    "date": f"{clock.epoch_day('date')} IS NOT NULL",
    "time": f"{clock.minute_of_day('time')} IS NOT NULL",
}
NUMBER_RULES = {
    "lat": "lat BETWEEN -90 AND 90",
    "lon": "lon BETWEEN -180 AND 180",
    "aqi": f"aqi BETWEEN {AQI_LEVELS[0]} AND {AQI_LEVELS[-1]}",
    **{name: is_concentration(name) for name in POLLUTANTS},
}
NUMBERS_VALID = "(" + " AND ".join(NUMBER_RULES.values()) + ")"


def sound_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that pass all validation rules, adding `minute` and `hour` since the Unix epoch."""
    timestamped = select_with_pushdown_barrier(
        readings.where(NUMBERS_VALID), readings.columns, minute=clock.epoch_minute()
    )
    return timestamped.where("minute IS NOT NULL").select(
        "*", *aliased_columns(hour=clock.epoch_hour("minute"))
    )
