"""Strict JSON parsing and serialisation using only built-in functions.

`from_json` alone is too permissive to enforce a table's schema. It ignores trailing content, coerces numbers
to strings and cannot distinguish a missing key from a null. Spark's variant type preserves those differences but
is slower. Payloads that exactly match the producer's canonical format therefore take a fast path through
`from_json`, and only the rest are parsed as variants and validated.
"""

import json
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from smogline.functions.expressions import identifier, sql_list, aliased_columns, text
from smogline.session import ALLOW_DUPLICATE_KEYS_CONF

JsonPath = tuple[str | int, ...]

# Literals guaranteed to fit their data type. Longer numbers may also fit, and fall back to the variant parser.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL_PATTERNS = {
    StringType: _STRING_PATTERN,
    DoubleType: r"-?+(?:[1-9][0-9]{0,30}+|0)(?:\.[0-9]{1,30}+)?+(?:[eE][-+]?[0-9]{1,2})?+",
    IntegerType: r"-?+(?:[1-9][0-9]{0,8}+|0)",
    LongType: r"-?+(?:[1-9][0-9]{0,17}+|0)",
    BooleanType: "(?:true|false)",
}
_NEVER_MATCH_PATTERN = "(?!)"

# The `schema_of_variant` prefixes compatible with each column type. The first matching entry applies.
_COMPATIBLE_VARIANT_TYPES = (
    (IntegralType, ("BIG",)),
    (NumericType, ("BIG", "DEC", "DOU")),
    (BooleanType, ("BOO",)),
    ((StructType, MapType), ("OBJ",)),
    (ArrayType, ("ARR",)),
    (DataType, ("STR",)),
)


def json_type_of(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return f"""CASE left(schema_of_variant({variant}), 3)
        WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null'
        WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' ELSE 'number' END"""


def _canonical_pattern(data_type: DataType) -> str:
    """Build a regex for a type's canonical JSON format: every key once, in schema order, with no nulls."""
    if isinstance(data_type, StructType):
        field_patterns = (
            f"{re.escape(json.dumps(field.name))}: ?+{_canonical_pattern(field.dataType)}"
            for field in data_type
        )
        return r"\{" + ", ?+".join(field_patterns) + r"\}"
    if isinstance(data_type, ArrayType):
        return rf"\[{_canonical_pattern(data_type.elementType)}\]"
    return _LITERAL_PATTERNS.get(type(data_type), _NEVER_MATCH_PATTERN)


def iter_leaf_fields(
    data_type: DataType, path: JsonPath = ()
) -> Iterator[tuple[JsonPath, DataType]]:
    """Yield the path and type of every leaf field in a schema, following the first element of arrays."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, (*path, 0))
    else:
        yield path, data_type


def _variant_at_path(*path: str | int) -> str:
    """Extract the variant at `path` from `document`. A missing path yields SQL null; a JSON null remains a variant."""
    json_path = "".join(
        f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        for segment in path
    )
    return f"try_variant_get(document, {text('$' + json_path)})"


def _is_type_mismatch(variant: str, data_type: DataType) -> str:
    """Check whether a variant holds a non-null value that is incompatible with `data_type`."""
    allowed_prefixes = next(
        prefixes
        for types, prefixes in _COMPATIBLE_VARIANT_TYPES
        if isinstance(data_type, types)
    )
    type_mismatch = f"left(schema_of_variant({variant}), 3) NOT IN ('VOI', {sql_list(map(text, allowed_prefixes))})"
    if isinstance(data_type, (StringType, DoubleType, BooleanType)):
        return type_mismatch
    if isinstance(data_type, StructType):
        value_mismatch = " OR ".join(
            _is_type_mismatch(
                f"try_cast({variant} AS MAP<STRING, VARIANT>)[{text(field.name)}]",
                field.dataType,
            )
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        value_mismatch = f"exists(try_cast({variant} AS ARRAY<VARIANT>), item -> {_is_type_mismatch('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        map_values = f"map_values(try_cast({variant} AS MAP<STRING, VARIANT>))"
        value_mismatch = f"exists({map_values}, item -> {_is_type_mismatch('item', data_type.valueType)})"
    else:
        value_mismatch = f"NOT is_variant_null({variant}) AND isnotnull({variant})"
        value_mismatch += (
            f" AND try_cast({variant} AS {data_type.simpleString()}) IS NULL"
        )
    return f"({type_mismatch} OR {value_mismatch})"


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"STRUCT<{sql_list(f'{identifier(field.name)}: {_to_ddl(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def has_key(key: str) -> str:
    """Check whether a parsed payload contains the top-level `key`, even if its value is null."""
    return f"(usual OR {_variant_at_path(key)} IS NOT NULL)"


def parse(
    df: DataFrame,
    column: str,
    schema: StructType,
    required_paths: Mapping[JsonPath, DataType] | None = None,
) -> DataFrame:
    """Parse the JSON string in `column` against the expected `schema`, adding these columns:

    - `record`: the typed values.
    - `usual`: whether the payload exactly matches the schema's canonical format.
    - `document`: the payload as a variant, if it is non-canonical but still a single valid JSON object.
    - `is_object`: whether `usual` is true or `document` is non-null.
    - `lacks_key`, `has_misfit`: whether any of `required_paths` is missing or has a type mismatch, respectively.
      The paths default to the schema's top-level fields.
    - `has_unknown_key`: whether the object has a top-level key that is not in the schema.

    For duplicate keys, the last value wins. This requires a session config, which is checked here but not set.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        raise RuntimeError(
            f"decoding needs {ALLOW_DUPLICATE_KEYS_CONF}=true; call smogline.session.prepare(spark) once"
        )
    required_paths = required_paths or {
        (field.name,): field.dataType for field in schema
    }
    pattern = text(rf"\A{_canonical_pattern(schema)}\z")
    # The parser stops after the first value. To detect trailing content, wrap the payload in an array with its hash
    # as a sentinel: the hash is parsed as the second element only if the payload is exactly one value.
    sentinel = f"xxhash64({column})"
    wrapped_variant = (
        f"try_parse_json(concat('[', {column}, ',', string({sentinel}), ']'))"
    )
    starts_with_brace = rf"{column} RLIKE r'\A[ \t\r\n]*+\{{'"
    is_single_value = f"try_variant_get(sealed, '$[1]', 'BIGINT') = {sentinel}"
    keys = "map_keys(try_cast(document AS MAP<STRING, VARIANT>))"
    error_conditions = {
        "lacks_key": " OR ".join(
            f"{_variant_at_path(*path)} IS NULL" for path in required_paths
        ),
        "has_misfit": " OR ".join(
            _is_type_mismatch(_variant_at_path(*path), data_type)
            for path, data_type in required_paths.items()
        ),
        "has_unknown_key": f"size(array_except({keys}, array({sql_list(map(text, schema.names))}))) > 0",
    }
    return (
        df.selectExpr("*", f"({column} RLIKE {pattern}) IS TRUE AS usual")
        .selectExpr(
            "*",
            f"CASE WHEN NOT usual AND {starts_with_brace} THEN {wrapped_variant} END AS sealed",
        )
        .selectExpr(
            "* EXCEPT (sealed)",
            f"CASE WHEN {is_single_value} THEN try_variant_get(sealed, '$[0]') END AS document",
        )
        .selectExpr(
            "*",
            f"if(usual, from_json({column}, {text(_to_ddl(schema))}), try_cast(document AS {_to_ddl(schema)})) AS record",
            "usual OR document IS NOT NULL AS is_object",
            *(
                f"CASE WHEN usual THEN false ELSE ({condition}) IS TRUE END AS {name}"
                for name, condition in error_conditions.items()
            ),
        )
    )


def encode(
    df: DataFrame, schema: StructType, key_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialise each row to a JSON object in the `value` column, preserving schema order and null fields.

    `key_overrides` maps column names to JSON keys. JSON has no NaN or infinity, so NaN is written as null and an
    infinity as a number that overflows a double, which parses back to the same infinity.
    """
    json_keys = {
        field.name: (key_overrides or {}).get(field.name, field.name)
        for field in schema
    }
    double_columns = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    struct_args = sql_list(
        f"{text(key)}, "
        + (
            f"nanvl({identifier(name)}, NULL)"
            if name in double_columns
            else identifier(name)
        )
        for name, key in json_keys.items()
    )
    encoded_df = df.select(
        *aliased_columns(
            value=f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
        )
    )
    if not double_columns:
        return encoded_df
    # Spark serialises infinity as a string. Replace it with 1e999 or -1e999, but only in double fields.
    double_keys_pattern = "|".join(
        re.escape(json_keys[name]) for name in double_columns
    )
    infinity_pattern = text(f'("(?:{double_keys_pattern})":)"(-?)Infinity"')
    replace_expr = rf"regexp_replace(value, {infinity_pattern}, r'$1$2\1e999')"
    return encoded_df.select(
        *aliased_columns(
            value=f"if(contains(value, 'Infinity\"'), {replace_expr}, value)"
        )
    )
