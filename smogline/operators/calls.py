"""Plan the API calls for poll cycles and generate message ids for the resulting readings."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from smogline.functions.expressions import aliased_columns, text

CYCLE_PREFIX_LENGTH = 12
_COPIES_PER_ROW = 4096


class PollCycle(NamedTuple):
    """One polling pass over the locations. All its readings are timestamped with its start date and minute."""

    cycle_id: int
    date: str
    time: str


def cycle_prefix_expr(poller_id: str) -> str:
    """Build a SQL expression for the hex prefix shared by all message ids with the same `cycle_id`."""
    return f"left(md5(concat_ws('/', {text(poller_id)}, string(cycle_id))), {CYCLE_PREFIX_LENGTH})"


def _with_location_id(locations: DataFrame) -> DataFrame:
    if "location_id" in locations.columns:
        return locations
    return locations.select(
        "*", *aliased_columns(location_id="xxhash64(to_json(struct(lat, lon, name)))")
    )


def plan_calls(
    cycles: Sequence[PollCycle], read_locations: Callable[[], DataFrame], poller_id: str
) -> DataFrame:
    """Return one API call per cycle and location row, including duplicates. Locations are reloaded for each cycle.

    `message_id` is deterministic: it depends only on the poller, the cycle, the location and the row's index
    among its duplicates. A cycle retried after a crash therefore publishes the same ids.
    """
    calls_per_cycle = [
        _with_location_id(read_locations()).selectExpr(
            f"bigint({cycle.cycle_id}) AS cycle_id",
            f"{text(cycle.date)} AS date",
            f"{text(cycle.time)} AS time",
            "location_id",
            "lat",
            "lon",
            "name AS city",
        )
        for cycle in cycles
    ]
    call_columns = calls_per_cycle[0].columns
    suffix = f"md5(concat({text(poller_id)}, to_json(struct(cycle_id, location_id, lat, lon, city, copy))))"
    # Count duplicates, then number them in blocks to avoid skew: no single task has to number all copies of a row.
    return (
        reduce(DataFrame.union, calls_per_cycle)
        .groupBy(*call_columns)
        .agg(*aliased_columns(copies="count(*)"))
        .select(
            "*",
            *aliased_columns(
                block=f"explode(sequence(0L, copies - 1, {_COPIES_PER_ROW}L))"
            ),
        )
        .repartition(
            calls_per_cycle[0].sparkSession.sparkContext.defaultParallelism,
            "cycle_id",
            "location_id",
            "block",
        )
        .select(
            *call_columns,
            *aliased_columns(
                copy=f"explode(sequence(block, least(block + {_COPIES_PER_ROW}, copies) - 1))"
            ),
        )
        .select(
            *call_columns,
            *aliased_columns(
                message_id=f"concat({cycle_prefix_expr(poller_id)}, substr({suffix}, {CYCLE_PREFIX_LENGTH + 1}))"
            ),
        )
    )
