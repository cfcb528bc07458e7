"""Builders for single records. All their content is made up for the tests."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogline.sources.topics import Topic

COMPONENTS = {
    "co": 201.94,
    "no": 0,
    "no2": 7.25,
    "o3": 61.5,
    "so2": 3.1,
    "pm2_5": 55.2,
    "pm10": 80.75,
    "nh3": 1.4,
}
POLLUTANTS = (
    "carbon_monoxide",
    "nitrogen_monoxide",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "fine_particles2_5",
    "coarse_particles10",
    "ammonia",
)
READING = {
    "message_id": "00000000000040008000000000000001",
    "date": "2024-01-05",
    "time": "09:30",
    "lat": 12.3456,
    "lon": 65.4321,
    "city": "Northtown",
    "aqi": 4,
    **dict(zip(POLLUTANTS, COMPONENTS.values())),
}
SENT_AT = datetime(2024, 1, 5, 9, 30, 47)
ABSENT = object()


def _drop_absent(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def topic_key(column: str) -> str:
    return column.replace("2_5", "2.5")


def reading_text(**changes: object) -> str:
    return json.dumps(
        {
            topic_key(name): value
            for name, value in _drop_absent(READING | changes).items()
        }
    )


def alert_text(**changes: object) -> str:
    return json.dumps(
        _drop_absent(READING | {"message": "Pollution Level High"} | changes)
    )


def body_text(
    lat: object = 12.3456, lon: object = 65.4321, aqi: object = 4, **components: object
) -> str:
    entry = {
        "main": _drop_absent({"aqi": aqi}),
        "components": _drop_absent(COMPONENTS | components),
        "dt": 1704447047,
    }
    return json.dumps(
        {"coord": _drop_absent({"lon": lon, "lat": lat}), "list": [entry]}
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple] | list[dict], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def topic_records(
    spark: SparkSession, values: list[str | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of topic records from `values`, with send times one second apart."""
    rows = [
        (offset, SENT_AT + timedelta(seconds=offset), value)
        for offset, value in enumerate(values, first_offset)
    ]
    return make_dataframe(
        spark, rows, "offset BIGINT, sent_at TIMESTAMP_NTZ, value STRING"
    )


def publish(topic: Topic, *values: str | None) -> None:
    """Publish `values` to the topic, preserving their order."""
    topic.publish(
        make_dataframe(
            topic.spark, [(value,) for value in values], "value STRING"
        ).coalesce(1)
    )
