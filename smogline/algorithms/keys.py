"""Deduplication and lookup by key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from smogline.functions.expressions import sql_list


def first_per_key(df: DataFrame, keys: Iterable[str], order_by: str) -> DataFrame:
    """Return the first row for each key, sorted by the SQL clause `order_by`.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = f"row_number() OVER (PARTITION BY {sql_list(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS _rank").where("_rank = 1").drop("_rank")


def find_existing_keys(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the keys of `df` that exist in a much larger `table`.

    With the table on the left, Spark broadcasts the keys of `df` whenever it knows they are small enough, and
    then only scans the table's key column. A plain anti join against the table would always shuffle it.
    """
    return table.select(key).join(df.select(key), key, "semi")
