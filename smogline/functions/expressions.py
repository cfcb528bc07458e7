"""Helpers for building DataFrame transformations from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

INFINITY = "double('Infinity')"


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format a finite `value` as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def sql_list(items: Iterable[object]) -> str:
    """Join the items into a comma-separated SQL argument list."""
    return ", ".join(map(str, items))


def array_literal(values: Iterable[float]) -> str:
    """Format finite values as a SQL array literal."""
    return f"array({sql_list(map(number, values))})"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build the dot product of constant weights and SQL terms."""
    return (
        "("
        + " + ".join(
            f"{number(weight)} * {term}"
            for weight, term in zip(weights, terms, strict=True)
        )
        + ")"
    )


def floor_div(dividend: str, divisor: int) -> str:
    """Build an integer floor division. SQL's built-in `div` truncates towards zero instead."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def select_with_pushdown_barrier(
    df: DataFrame, keep: Iterable[str], **expressions: str
) -> DataFrame:
    """Select the `keep` columns and the expressions, so that downstream filters reuse the computed values.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse a JSON
    string once per predicate. Predicates on a generator's output are never pushed down.
    """
    fields = sql_list(
        f"{sql} AS {identifier(name)}" for name, sql in expressions.items()
    )
    return df.selectExpr(*map(identifier, keep), f"inline(array(struct({fields})))")
