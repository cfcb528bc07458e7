"""A forward as-of join that avoids a per-key cross product."""

from pyspark.sql import DataFrame

from smogline.functions.expressions import floor_div, aliased_columns


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    reach: int,
) -> DataFrame:
    """Add `match` to each probe: the time and tiebreaker of its key's first event 0 to `reach` units later, or null.

    Times are integers, and simultaneous events are ordered by `tiebreaker`. Both sides are reduced to distinct
    timestamps and split into time buckets spanning `reach`, which spreads a hot key across partitions. A match is
    either in the same bucket or the first event of the next, so events are also replicated to the previous bucket.
    """
    bucket = floor_div(time_col, reach + 1)
    timestamps = (
        events.selectExpr(
            key, time_col, tiebreaker, f"explode(array({bucket}, {bucket} - 1)) AS slot"
        )
        .unionByName(
            probes.selectExpr(key, time_col, f"{bucket} AS slot"),
            allowMissingColumns=True,
        )
        .groupBy(key, "slot", time_col)
        .agg(
            *aliased_columns(
                **{tiebreaker: f"min({tiebreaker})"},
                probed=f"bool_or({tiebreaker} IS NULL)",
            )
        )
    )
    event = f"if({tiebreaker} IS NULL, NULL, struct({time_col}, {tiebreaker}))"
    next_event = (
        f"last({event}, true) OVER (PARTITION BY {key}, slot ORDER BY {time_col} DESC)"
    )
    candidates = timestamps.select(
        key, time_col, "probed", *aliased_columns(match=next_event)
    )
    matches = candidates.where(
        f"probed AND match.{time_col} - {time_col} <= {reach}"
    ).drop("probed")
    return probes.join(matches, [key, time_col], "left")
