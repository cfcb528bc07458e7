"""Repair rejected readings whose errors have an unambiguous fix."""

from pyspark.sql import DataFrame

from smogline.functions import clock
from smogline.functions.expressions import sql_list, text
from smogline.functions.strict_json import json_type_of, parse
from smogline.operators.readings import HAS_NULL, MESSAGE_SCHEMA, TOO_LONG, TOPIC_KEYS
from smogline.schema import NUMBER_COLUMNS

_NUMBER_PATTERN = r"r'\A-?[0-9]+(?:\.[0-9]+)?\z'"


def attempt_repairs(rejects: DataFrame) -> DataFrame:
    """Reparse rejected records, adding the reading columns and a `repaired` flag for those that are now storable.

    Accepts column names as aliases for topic keys, casts numeric strings to numbers, and casts whole-number AQI
    values such as 4.0 to integers. Nothing else is coerced: other errors yield null, so the record stays rejected.
    """
    string_value = (
        f"CASE WHEN {json_type_of('member')} = 'string' THEN string(member) END"
    )
    is_number = (
        f"{json_type_of('member')} = 'number' OR {string_value} RLIKE {_NUMBER_PATTERN}"
    )
    typed_values = f"named_struct('text', {string_value}, 'number', if({is_number}, try_cast(member AS DOUBLE), NULL))"
    members = f"transform_values(try_cast(document AS MAP<STRING, VARIANT>), (key, member) -> {typed_values})"

    column_exprs = {
        name: f"coalesce(members['{key}'], members['{name}']).{'number' if name in NUMBER_COLUMNS else 'text'}"
        for name, key in TOPIC_KEYS.items()
    }
    column_exprs["date"] = clock.normalise_date(column_exprs["date"])
    column_exprs["aqi"] = (
        "CASE WHEN {0} = rint({0}) THEN try_cast({0} AS INT) END".format(
            column_exprs["aqi"]
        )
    )
    reading_struct = f"named_struct({sql_list(f'{text(name)}, {sql}' for name, sql in column_exprs.items())})"
    readings = parse(rejects, "value", MESSAGE_SCHEMA).selectExpr(
        *rejects.columns,
        f"inline(transform(array({members}), members -> {reading_struct}))",
    )
    return readings.selectExpr("*", f"NOT ({HAS_NULL} OR {TOO_LONG}) AS repaired")
