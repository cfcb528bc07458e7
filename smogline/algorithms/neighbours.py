"""Distance joins on the sphere."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smogline.algorithms.skew import find_large_groups, repartition_for_join
from smogline.functions import geo
from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.storage import materialize

# Maximum number of centres from one cell to join in a single task.
CENTRES_PER_TASK = 512

CELL = [f"_cell_{axis}" for axis in geo.AXES]

# Wider cells mean fewer copies of each point in the shuffle, but more distance checks.
_CELL_WIDTH_IN_RADII = 4
_SMALLEST_SEARCH_KM = 0.01


def _cell_index(position: str, cell_km: float) -> str:
    return f"int(floor(({position}) / {number(cell_km / geo.EARTH_RADIUS_KM)}))"


def _with_grid_cell(points: DataFrame, km: float) -> DataFrame:
    cell_exprs = {
        name: _cell_index(axis, _CELL_WIDTH_IN_RADII * km)
        for name, axis in zip(CELL, geo.AXES)
    }
    return points.select("*", *aliased_columns(**geo.unit_vector())).select(
        "*", *aliased_columns(**cell_exprs)
    )


def explode_to_nearby_cells(
    points: DataFrame, km: float, cell_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Replicate each point, as the struct `near`, to every grid cell of side `cell_km` that may lie within `km`."""
    fields = [name for name in points.columns if name not in on]
    fields += [f"{sql} AS {axis}" for axis, sql in geo.unit_vector().items()]
    replicas = points.selectExpr(*on, f"struct({sql_list(fields)}) AS near")
    radius = number(geo.chord_length(km) + geo.ROUNDING_MARGIN)
    for name, axis in zip(CELL, geo.AXES):
        low, high = (
            _cell_index(f"near.{axis} {sign} {radius}", cell_km) for sign in "-+"
        )
        replicas = replicas.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {name}"
        )
    return replicas


def _find_skewed_cells(
    centres: DataFrame, km: float, on: Sequence[str], centres_per_task: int
) -> DataFrame | None:
    skewed_cells = find_large_groups(
        _with_grid_cell(centres, km), [*on, *CELL], centres_per_task
    )
    if skewed_cells is None:
        return None
    return skewed_cells.selectExpr(
        *on, *CELL, f"int(ceil(group_size / {centres_per_task:d})) AS _slices"
    )


def _join_on_cells(
    centres: DataFrame,
    candidates: DataFrame,
    km: float,
    on: Sequence[str],
    skewed_cells: DataFrame | None,
) -> DataFrame:
    join_keys = [*on, *CELL]
    indexed_centres = _with_grid_cell(centres, km)
    replicas = explode_to_nearby_cells(candidates, km, _CELL_WIDTH_IN_RADII * km, on)
    if skewed_cells is not None:
        salt = (
            f"pmod(hash({sql_list(centres.columns)}), coalesce(_slices, 1)) AS _slice"
        )
        all_salts = "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
        indexed_centres = indexed_centres.join(
            skewed_cells, join_keys, "left"
        ).selectExpr("* EXCEPT (_slices)", salt)
        replicas = replicas.join(skewed_cells, join_keys, "left").selectExpr(
            "* EXCEPT (_slices)", all_salts
        )
        join_keys.append("_slice")
    return (
        repartition_for_join(replicas, join_keys)
        .join(repartition_for_join(indexed_centres, join_keys).hint("merge"), join_keys)
        .where(geo.is_within_distance("", "near.", km))
        .select(
            *centres.columns,
            "near",
            *aliased_columns(
                distance_km=geo.distance_km("lat", "lon", "near.lat", "near.lon")
            ),
        )
    )


def join_within_distance(
    centres: DataFrame,
    candidates: DataFrame,
    km: float,
    on: Sequence[str] = (),
    centres_per_task: int = CENTRES_PER_TASK,
) -> DataFrame:
    """Join each centre to every candidate within `km`, adding the candidate as the struct `near` and its `distance_km`.

    Both sides need valid `lat` and `lon`, and must match on the `on` columns. Rows that share coordinates
    should be merged first. Space is divided into cubic cells: each centre belongs to one, and candidates are
    replicated to every cell within range. Skewed cells are salted by centre. All matches for a centre are thus
    produced in one task, where a downstream aggregation can reduce them without shuffling the pairs.
    """
    return _join_on_cells(
        centres,
        candidates,
        km,
        on,
        _find_skewed_cells(centres, km, on, centres_per_task),
    )


def join_nearest(
    centres: DataFrame,
    candidates: DataFrame,
    km: float,
    tie: str,
    on: Sequence[str] = (),
    centres_per_task: int = CENTRES_PER_TASK,
) -> DataFrame:
    """Return the distinct `centres` that have a candidate within `km`, with the `distance_km` and `tie` of the nearest.

    Distance ties are broken by the smallest `tie`. If any cell is skewed, a much smaller radius is searched
    first, which resolves centres in dense regions with only a few comparisons each.
    """
    skewed_cells = _find_skewed_cells(centres, km, on, centres_per_task)
    resolved = None
    if skewed_cells is not None and km > _SMALLEST_SEARCH_KM:
        resolved = materialize(
            join_nearest(centres, candidates, km / 8, tie, on, centres_per_task)
        )
        centres = centres.join(resolved, centres.columns, "anti")
        skewed_cells = _find_skewed_cells(centres, km, on, centres_per_task)
    nearest = (
        _join_on_cells(centres, candidates, km, on, skewed_cells)
        .groupBy(*centres.columns)
        .agg(*aliased_columns(best=f"min(struct(distance_km, near.{tie}))"))
        .select(*centres.columns, "best.*")
    )
    return nearest if resolved is None else nearest.unionByName(resolved)
