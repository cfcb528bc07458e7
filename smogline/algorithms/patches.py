"""Radius queries over dense point sets, evaluated per patch (a cubic grid cell).

Two patches whose bounding boxes are entirely within range of each other, or entirely out of range, are resolved
without reading their points. Only boundary pairs are subdivided into finer patches, until they are small enough to
compare point by point. This is the dual-tree method of Gray and Moore (2001), one level per Spark job.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from smogline.functions import geo
from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.storage import materialize

# Maximum number of point pairs to compare by brute force for a pair of patches.
MAX_DIRECT_COMPARISONS = 4096

_SPLITS_PER_LEVEL = 4
_MAX_LEVEL = 16


def _squared_distance(distance_on_axis: str) -> str:
    return (
        "("
        + " + ".join(f"pow({distance_on_axis.format(axis)}, 2)" for axis in geo.AXES)
        + ")"
    )


_MIN_SQUARED_DISTANCE = _squared_distance(
    "greatest(0D, a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0})"
)
_MAX_SQUARED_DISTANCE = _squared_distance(
    "greatest(a.max_{0} - b.min_{0}, b.max_{0} - a.min_{0})"
)


class PatchTree:
    """Hierarchical grid over `points`, which need valid `lat` and `lon`. At level 0 a patch's diagonal is `km`.

    A pair of patches is a row with the structs `a` and `b`. Each holds the patch's grid position as `patch`, its
    `size`, its bounding box, the coordinates of a sample point, and the totals of the `sums` columns. Patches are
    paired only if their `on` columns match. `total` builds the SQL aggregate for one of the `sums` columns.
    """

    def __init__(
        self,
        points: DataFrame,
        km: float,
        on: Sequence[str] = (),
        sums: Sequence[str] = (),
        direct_comparisons: int = MAX_DIRECT_COMPARISONS,
        total: Callable[[str], str] = "sum({})".format,
    ):
        self.total = total
        self.km = km
        self.on = list(on)
        self.sums = list(sums)
        self.direct_comparisons = direct_comparisons
        self.width = (geo.chord_length(km) - geo.ROUNDING_MARGIN) / math.sqrt(3)
        self.points = materialize(
            points.select("*", *aliased_columns(**geo.unit_vector()))
        )
        self.all_in_reach = f"{_MAX_SQUARED_DISTANCE} < {number((geo.chord_length(km) - geo.ROUNDING_MARGIN) ** 2)}"
        self._any_in_reach = f"{_MIN_SQUARED_DISTANCE} <= {number((geo.chord_length(km) + geo.ROUNDING_MARGIN) ** 2)}"

    def patch(self, level: int) -> str:
        """Return a SQL expression for the grid position of a point's patch at `level`."""
        indexes = (
            f"floor({axis} / {number(self.width)} * {_SPLITS_PER_LEVEL**level}) AS {axis}"
            for axis in geo.AXES
        )
        return f"struct({sql_list(indexes)})"

    def is_small(self, level: int) -> str:
        """Return a SQL predicate for whether a pair should be compared point by point."""
        return (
            f"(double(a.size) * b.size <= {self.direct_comparisons:d})"
            if level < _MAX_LEVEL
            else "true"
        )

    def _boxes(self, level: int) -> DataFrame:
        fields = [
            "patch",
            "count(*) AS size",
            *(
                f"{bound}({axis}) AS {bound}_{axis}"
                for axis in geo.AXES
                for bound in ("min", "max")
            ),
            *(
                f"min_by({name}, xxhash64(lat, lon)) AS {name}"
                for name in ("lat", "lon")
            ),
            *(f"{self.total(name)} AS {name}" for name in self.sums),
        ]
        patch_points = self.points.select(
            "*",
            *aliased_columns(
                patch=self.patch(level), parent=self.patch(max(level - 1, 0))
            ),
        )
        return patch_points.groupBy(*self.on, "parent", "patch").agg(
            *aliased_columns(box=f"struct({sql_list(fields)})")
        )

    def top_pairs(self) -> DataFrame:
        """Return the level-0 pairs that may contain two points within range, in both orders and including self-pairs."""
        boxes = replicas = self._boxes(0)
        # Such patches are at most two cells apart on each axis, so two blocks of four cells cover all candidates.
        blocks = {f"block_{axis}": f"shiftright(patch.{axis}, 2)" for axis in geo.AXES}
        for axis in geo.AXES:
            nearby_blocks = f"explode(array(shiftright(patch.{axis} - 2, 2), shiftright(patch.{axis} + 2, 2)))"
            replicas = replicas.selectExpr("*", f"{nearby_blocks} AS block_{axis}")
        return (
            replicas.selectExpr(*self.on, "box AS b", *blocks)
            .join(
                boxes.select(*self.on, *aliased_columns(a="box", **blocks)).hint(
                    "merge"
                ),
                [*self.on, *blocks],
            )
            .where(self._any_in_reach)
            .select(*self.on, "a", "b")
        )

    def _expand(self, pairs: DataFrame, children: DataFrame) -> DataFrame:
        """Replace `a` and `b` with each of their child `part` values, joining on `parent`."""
        for side in "ab":
            parents = pairs.selectExpr(f"* EXCEPT ({side})", f"{side}.patch AS parent")
            pairs = (
                parents.join(children, [*self.on, "parent"])
                .withColumnRenamed("part", side)
                .drop("parent")
            )
        return pairs

    def split(self, pairs: DataFrame, level: int) -> DataFrame:
        """Subdivide pairs by one level, keeping those that may contain two points within range."""
        children = self._boxes(level + 1).selectExpr(*self.on, "parent", "box AS part")
        return self._expand(pairs, children).where(self._any_in_reach)

    def close_points(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand small patch pairs into the points `a` and `b` that are within range of each other."""
        point = f"struct({sql_list(['lat', 'lon', *geo.AXES, *self.sums])})"
        patch_points = self.points.select(
            *self.on, *aliased_columns(parent=self.patch(level), part=point)
        )
        return self._expand(pairs, patch_points).where(
            geo.is_within_distance("a.", "b.", self.km)
        )


def aggregate_within_distance(
    points: DataFrame,
    km: float,
    sums: Sequence[str],
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
    on: Sequence[str] = (),
    total: Callable[[str], str] = "sum({})".format,
    itself: bool = True,
) -> DataFrame:
    """Add `<name>_around` for each of the `sums` columns: its `total` over the points within `km` with the same `on`.

    The rows of `points` must be distinct, and should have distinct coordinates. If `itself` is false, coordinates
    must be distinct and each point's own value is excluded, so a point without neighbours gets null.
    """
    tree = PatchTree(points, km, on, sums, direct_comparisons, total)
    partial_aggs = aliased_columns(
        **{f"{name}_around": total(f"b.{name}") for name in sums}
    )
    is_resolved = (
        tree.all_in_reach if itself else f"({tree.all_in_reach} AND a.patch != b.patch)"
    )
    point_keys, partials = [*on, "lat", "lon"], []
    pairs = tree.top_pairs()
    for level in count():
        pairs = materialize(pairs)
        patch_totals = (
            pairs.where(is_resolved)
            .groupBy(*on, *aliased_columns(patch="a.patch"))
            .agg(*partial_aggs)
        )
        patch_points = tree.points.select(
            *point_keys, *aliased_columns(patch=tree.patch(level))
        )
        partials.append(patch_points.join(patch_totals, [*on, "patch"]).drop("patch"))

        boundary_pairs = pairs.where(f"NOT {is_resolved}")
        point_pairs = tree.close_points(
            boundary_pairs.where(tree.is_small(level)), level
        )
        neighbours = (
            point_pairs
            if itself
            else point_pairs.where("a.lat != b.lat OR a.lon != b.lon")
        )
        partials.append(
            neighbours.groupBy(*on, *aliased_columns(lat="a.lat", lon="a.lon")).agg(
                *partial_aggs
            )
        )

        large_pairs = boundary_pairs.where(f"NOT {tree.is_small(level)}")
        if large_pairs.isEmpty():
            break
        pairs = tree.split(large_pairs, level)
    final_aggs = aliased_columns(
        **{f"{name}_around": total(f"{name}_around") for name in sums}
    )
    point_totals = (
        reduce(DataFrame.unionByName, partials).groupBy(*point_keys).agg(*final_aggs)
    )
    return tree.points.select(*points.columns).join(point_totals, point_keys, "left")
