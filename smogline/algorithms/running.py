"""Running totals and maxima over sequences too long for one window partition."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from smogline.functions.expressions import sql_list, aliased_columns

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}

# For ordering by unique 64-bit integers: three levels, each with at most 2^22 rows per window partition.
INTEGER_BLOCKS = ("shiftright({}, 20)", "shiftright({}, 22)")


def with_preceding_aggregate(
    df: DataFrame,
    aggregate: Literal["sum", "max"],
    value: str,
    keys: Sequence[str],
    order_col: str,
    block_templates: Sequence[str],
) -> DataFrame:
    """Add `preceding`: the sum or maximum of `value` over the earlier rows with the same key.

    `order_col` must be unique within a key. Each of the `block_templates` is a SQL template that maps the previous
    level's sort key to a coarser one. Each window then spans only one block, and starts from the aggregate of all
    earlier blocks. `df` is read twice per level, so it should be cheap to read.
    """
    carry = "NULL"
    partition_cols = list(keys)
    if block_templates:
        block_col = f"_block{len(block_templates)}"
        partition_cols.append(block_col)
        with_block = df.select(
            "*", *aliased_columns(**{block_col: block_templates[0].format(order_col)})
        )
        block_totals = with_block.groupBy(*partition_cols).agg(
            *aliased_columns(_total=f"{aggregate}({value})")
        )
        block_prefixes = with_preceding_aggregate(
            block_totals, aggregate, "_total", keys, block_col, block_templates[1:]
        )
        carry = "_carried"
        window_input = with_block.join(
            block_prefixes.selectExpr(*partition_cols, f"preceding AS {carry}"),
            partition_cols,
        )
    else:
        window_input = df
    window = f"ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    if partition_cols:
        window = f"PARTITION BY {sql_list(partition_cols)} {window}"
    preceding = _COMBINE_TEMPLATES[aggregate].format(
        carry, f"{aggregate}({value}) OVER ({window})"
    )
    return window_input.select(*df.columns, *aliased_columns(preceding=preceding))
