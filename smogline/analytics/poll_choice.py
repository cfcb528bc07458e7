"""Select representative locations to poll using greedy maximum coverage."""

from collections.abc import Sequence
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from smogline.algorithms.patches import aggregate_within_distance
from smogline.functions import geo
from smogline.functions.expressions import (
    sql_list,
    aliased_columns,
    number,
    array_literal,
)
from smogline.storage import materialize

_SHORTLIST_PER_PICK = 30
_BEST_CANDIDATE_EXPR = "min(struct(-gain AS rank, location_id, lat, lon, gain))"


def _shortlist_candidates(gains: DataFrame, km: float, count: int) -> list[Row]:
    """Return the top candidates by descending coverage gain, with at most one per grid cell."""
    cell_exprs = [
        f"floor({axis} / {number(geo.chord_length(km))})"
        for axis in geo.unit_vector().values()
    ]
    best_per_cell = (
        gains.groupBy(*map(expr, cell_exprs))
        .agg(*aliased_columns(leader=_BEST_CANDIDATE_EXPR))
        .select("leader.*")
    )
    return best_per_cell.orderBy("rank", "location_id").take(
        count * _SHORTLIST_PER_PICK
    )


def _best_pick_per_prefix(
    gains: DataFrame, speculative_picks: Sequence[Row], km: float
) -> list[Row]:
    """Return the best next pick after each prefix of `speculative_picks`, while any marginal gain is positive."""
    steps = range(len(speculative_picks) + 1)
    picks_expr = f"array({sql_list(array_literal([pick.lat, pick.lon]) for pick in speculative_picks)})"
    distances_expr = f"transform({picks_expr}, pick -> {geo.distance_km('lat', 'lon', 'pick[0]', 'pick[1]')})"
    uncovered = {
        f"uncovered{step}": f"if(array_min(slice(distances, 1, {step})) <= {number(km)}, 0, weight)"
        for step in steps
    }
    affected = (
        gains.select("*", *aliased_columns(distances=distances_expr))
        .where(f"array_min(distances) <= {number(2.001 * km)}")
        .select("location_id", "lat", "lon", *aliased_columns(**uncovered))
    )
    uncovered_totals = aggregate_within_distance(affected, km, list(uncovered)).drop(
        "lat", "lon"
    )
    marginal_gains = sql_list(
        f"gain - coalesce(uncovered0_around - {name}_around, 0)" for name in uncovered
    )
    best_per_step = (
        gains.join(uncovered_totals, "location_id", "left")
        .selectExpr(
            "location_id",
            "lat",
            "lon",
            f"posexplode(array({marginal_gains})) AS (step, gain)",
        )
        .where("gain > 0")
        .groupBy("step")
        .agg(*aliased_columns(best=_BEST_CANDIDATE_EXPR))
    )
    return [row.best for row in sorted(best_per_step.collect())]


def _speculate_picks(
    picks: list[Row], shortlist: list[Row], count: int, km: float
) -> list[Row]:
    speculative_picks = list(picks)
    for candidate in shortlist:
        if len(speculative_picks) < count and all(
            geo.km_between(candidate, pick) > 2 * km for pick in speculative_picks
        ):
            speculative_picks.append(candidate)
    return speculative_picks


def choose_poll_locations(
    locations: DataFrame, count: int = 10, km: float = 25
) -> DataFrame:
    """Greedily select up to `count` locations, each covering the most uncovered locations within `km`.

    A pick only changes gains within twice the radius, so a separate pass per pick is rarely needed. Instead, the
    remaining picks are chosen speculatively from the best non-overlapping candidates, and a single pass computes
    the true best pick after each prefix. These are accepted up to and including the first mismatch.
    """
    points = (
        locations.where(geo.in_range())
        .groupBy("lat", "lon")
        .agg(
            *aliased_columns(
                location_id="min(location_id)", weight="count(DISTINCT location_id)"
            )
        )
    )
    gains = materialize(
        aggregate_within_distance(points, km, ["weight"]).withColumnRenamed(
            "weight_around", "gain"
        )
    )
    shortlist = _shortlist_candidates(gains, km, count)
    picks: list[Row] = []
    while shortlist and len(picks) < count:
        speculative_picks = _speculate_picks(picks, shortlist, count, km)
        best_picks = _best_pick_per_prefix(gains, speculative_picks, km)
        confirmed_count = len(
            list(
                takewhile(
                    lambda pair: pair[0].location_id == pair[1].location_id,
                    zip(best_picks, speculative_picks),
                )
            )
        )
        picks = best_picks[: min(confirmed_count + 1, count)]
        if confirmed_count == len(best_picks):
            break
    columns = {
        "pick": pa.array(range(1, len(picks) + 1), pa.int32()),
        "location_id": pa.array([pick.location_id for pick in picks], pa.int64()),
        "newly_covered": pa.array([pick.gain for pick in picks], pa.int64()),
        "total_covered": pa.array(accumulate(pick.gain for pick in picks), pa.int64()),
    }
    return locations.sparkSession.createDataFrame(pa.table(columns))
