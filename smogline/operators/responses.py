"""Validate air-quality API responses and flatten them into readings."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from smogline.algorithms.keys import first_per_key
from smogline.functions import clock
from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    aliased_columns,
    text,
)
from smogline.functions.strict_json import iter_leaf_fields, parse
from smogline.schema import SERVICE_KEYS


def _struct_type(**members: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in members.items()]
    )


_BODY_SCHEMA = _struct_type(
    coord=_struct_type(lon=DoubleType(), lat=DoubleType()),
    list=ArrayType(
        _struct_type(
            main=_struct_type(aqi=IntegerType()),
            components=_struct_type(
                **{key: DoubleType() for key in SERVICE_KEYS.values()}
            ),
            dt=LongType(),
        )
    ),
)
_REQUIRED_FIELDS = {
    path: data_type
    for path, data_type in iter_leaf_fields(_BODY_SCHEMA)
    if path[-1] != "dt"
}

# Coordinates come from the response, not the request. Only the first element of `list` is used.
_MEASUREMENTS = {
    "lat": "record.coord.lat",
    "lon": "record.coord.lon",
    "aqi": "get(record.list, 0).main.aqi",
    **{
        name: f"get(record.list, 0).components.`{key}`"
        for name, key in SERVICE_KEYS.items()
    },
}


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Add the measurement columns and a reject `reason` to responses with `status`, `body` and `error` columns.

    `reason` is 'fetch_failed', 'bad_response', or null for a valid response.
    """
    reason = """CASE
        WHEN error IS NOT NULL OR status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'fetch_failed'
        WHEN lacks_key OR has_misfit THEN 'bad_response' END"""
    keep = [name for name in responses.columns if name not in _MEASUREMENTS]
    return select_with_pushdown_barrier(
        parse(responses, "body", _BODY_SCHEMA, _REQUIRED_FIELDS),
        keep,
        reason=reason,
        **_MEASUREMENTS,
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate saved responses by `response_id`."""
    return first_per_key(responses, ["response_id"], "response_id")


def rebuild_readings(
    responses: DataFrame, locations: DataFrame, cycles: DataFrame, archive: str = ""
) -> DataFrame:
    """Return one row per saved response, with its reading columns or a reject `reason`.

    The city comes from the requested location, and the timestamp is the cycle start time. Message ids are derived
    from the response id and the `archive` name, so they are stable across rebuilds.
    """
    cities = locations.selectExpr(
        "location_id", "name AS city", "true AS listed"
    ).distinct()
    cycle_timestamps = cycles.select(
        "cycle_id",
        *aliased_columns(
            date=clock.format_date("started_at"), time=clock.format_time("started_at")
        ),
    )
    unmatched_reason = "CASE WHEN listed IS NULL THEN 'unknown_location' WHEN date IS NULL THEN 'unknown_cycle' END"
    return (
        flatten_responses(deduplicate_responses(responses))
        .join(cities, "location_id", "left")
        .join(cycle_timestamps, "cycle_id", "left")
        .selectExpr(
            "* EXCEPT (reason, listed)",
            f"coalesce(reason, {unmatched_reason}) AS reason",
            f"md5(concat({text(archive)}, '/response/', string(response_id))) AS message_id",
        )
    )
