"""Compile the JSON Schema subset used by tool definitions into SQL expressions that validate VARIANT values."""

import json
from collections.abc import Mapping
from typing import Any

from smogline.functions.expressions import sql_list, number, text

_NO_PROBLEMS = "CAST(array() AS ARRAY<STRING>)"

# Maps each bound keyword to the JSON type it applies to and the comparison operator that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", "<"),
    "maximum": ("number", ">"),
    "minLength": ("string", "<"),
    "maxLength": ("string", ">"),
    "minItems": ("array", "<"),
    "maxItems": ("array", ">"),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
    *_BOUND_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def problem_if(condition: str, message: str) -> str:
    """Build a SQL array expression that contains `message` if `condition` is true and is empty otherwise."""
    return f"if({condition}, array({text(message)}), {_NO_PROBLEMS})"


def _type_of(value: str) -> str:
    return f"""CASE left(to_json({value}), 1) WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def schema_violations(value: str, schema: Mapping[str, Any], path: str = "$") -> str:
    """Build a SQL array expression listing the violations of `schema` in `value`, such as `$.limit: maximum`.

    Raises ValueError on unsupported keywords, since ignoring them would let invalid values pass validation.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    json_type = _type_of(value)
    as_double = f"try_cast({value} AS DOUBLE)"
    as_string = f"try_cast({value} AS STRING)"
    as_map = f"try_cast({value} AS MAP<STRING, VARIANT>)"
    as_array = f"try_cast({value} AS ARRAY<VARIANT>)"
    checks = [_NO_PROBLEMS]

    def add_check(
        keyword: str,
        violation_condition: str,
        applies_to: str | None = None,
        error_path: str = path,
    ) -> None:
        type_guard = f"{json_type} = '{applies_to}'" if applies_to else "true"
        checks.append(
            problem_if(
                f"{type_guard} AND {violation_condition}", f"{error_path}: {keyword}"
            )
        )

    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        is_integer = f"{json_type} = 'number' AND {as_double} = rint({as_double})"
        is_allowed_type = " OR ".join(
            is_integer if name == "integer" else f"{json_type} = {text(name)}"
            for name in types
        )
        add_check("type", f"NOT ({is_allowed_type})")
    if "enum" in schema:
        choices = (
            f"to_json(parse_json({text(json.dumps(choice))}))"
            for choice in schema["enum"]
        )
        add_check("enum", f"to_json({value}) NOT IN ({sql_list(choices)})")
    if "pattern" in schema:
        add_check(
            "pattern",
            f"NOT regexp_like({as_string}, {text(schema['pattern'])})",
            "string",
        )
    operands = {
        "number": as_double,
        "string": f"length({as_string})",
        "array": f"size({as_array})",
    }
    for keyword, (bound_type, operator) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            add_check(
                keyword,
                f"{operands[bound_type]} {operator} {number(schema[keyword])}",
                bound_type,
            )
    for name in schema.get("required", ()):
        add_check(
            "required",
            f"NOT map_contains_key({as_map}, {text(name)})",
            "object",
            f"{path}.{name}",
        )
    if schema.get("additionalProperties") is False:
        declared_keys = f"CAST(array({sql_list(map(text, schema.get('properties', ())))}) AS ARRAY<STRING>)"
        add_check(
            "additionalProperties",
            f"size(array_except(map_keys({as_map}), {declared_keys})) > 0",
            "object",
        )
    for name, subschema in schema.get("properties", {}).items():
        property_value = f"try_element_at({as_map}, {text(name)})"
        checks.append(
            _element_violations(
                f"array_compact(array({property_value}))", subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        checks.append(_element_violations(as_array, schema["items"], f"{path}[]"))
    return f"concat({sql_list(checks)})"


def _element_violations(values: str, schema: Mapping[str, Any], path: str) -> str:
    """Build SQL for the distinct violations in `values`. The path length keeps nested lambda variable names unique."""
    lambda_var = f"value{len(path)}"
    per_element = f"transform({values}, {lambda_var} -> {schema_violations(lambda_var, schema, path)})"
    return f"coalesce(array_distinct(flatten({per_element})), array())"
