"""Connected components of a graph, and distance-based clustering of points."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from smogline.algorithms.patches import MAX_DIRECT_COMPARISONS, PatchTree
from smogline.functions import geo
from smogline.functions.expressions import aliased_columns, number
from smogline.storage import materialize

EDGES_PER_TASK = 200_000

_INDEX_BITS = 21


def _min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with the smallest node in their component, given edges from `src` to `dst`."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _partition_components(
    batches: Iterator[pd.DataFrame], on: list[str]
) -> Iterator[pd.DataFrame]:
    """Yield each node with the smallest node in its component, using only this partition's edges."""
    frames = list(batches)
    if frames:
        endpoints = pd.concat(
            frame[on].assign(node=frame[side]) for side in "ab" for frame in frames
        )
        codes = endpoints.groupby([*on, "node"]).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(codes, return_index=True)[1]]
        yield nodes.assign(
            root=nodes["node"].to_numpy()[
                _min_component_labels(len(nodes), *np.split(codes, 2))
            ]
        )


def connected_components(
    edges: DataFrame, on: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every `node` in the edge list (`a`, `b`), with the smallest node in its component as `root`.

    Each value of the `on` columns is a separate graph. Each pass range-partitions the edges into about
    `edges_per_task` per task and computes components locally. Conflicting roots assigned to a node by different
    partitions become the edges of the next pass. That graph is much smaller if adjacent nodes have nearby ids.
    """
    edges = materialize(
        edges.selectExpr(*on, "greatest(a, b) AS a", "least(a, b) AS b")
    )
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    schema = edges.selectExpr(*on, "a AS node", "b AS root").schema
    label_partition = partial(_partition_components, on=list(on))
    if num_tasks == 1:
        return edges.coalesce(1).mapInPandas(label_partition, schema)
    local_roots = materialize(
        edges.repartitionByRange(num_tasks, *on, "a", "b").mapInPandas(
            label_partition, schema
        )
    )
    min_roots = local_roots.groupBy(*on, "node").agg(*aliased_columns(b="min(root)"))
    conflicts = (
        local_roots.join(min_roots, [*on, "node"])
        .where("root != b")
        .selectExpr(*on, "root AS a", "b")
        .distinct()
    )
    merged = connected_components(conflicts, on, edges_per_task).withColumnRenamed(
        "node", "b"
    )
    return materialize(
        min_roots.join(merged, [*on, "b"], "left").selectExpr(
            *on, "node", "coalesce(root, b) AS root"
        )
    )


def _patch_morton_code(patch: str) -> str:
    """Return SQL that interleaves a patch's three grid indexes in 7-bit digits, so nearby patches get nearby ids."""
    offset = 1 << (_INDEX_BITS - 1)
    digits = [
        f"shiftright({patch}.{axis} + {offset}, {shift}) & 127"
        for shift in (0, 7, 14)
        for axis in geo.AXES
    ]
    return (
        "("
        + " | ".join(
            f"shiftleft({digit}, {7 * position})"
            for position, digit in enumerate(digits)
        )
        + ")"
    )


def _patch_edges(tree: PatchTree) -> DataFrame:
    """Return the ids `a` and `b` of linked level-0 patches. A pair is not refined once any two of its points link it."""
    edge_cols = [*tree.on, "one", "other"]
    samples_in_range = (
        f"{geo.distance_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= {number(tree.km)}"
    )
    node_ids = aliased_columns(
        one=_patch_morton_code("a.patch"), other=_patch_morton_code("b.patch")
    )
    pairs = tree.top_pairs().where("a.patch < b.patch").select("*", *node_ids)
    edge_dfs = []
    for level in count():
        pairs = materialize(pairs)
        linked = pairs.where(samples_in_range).select(*edge_cols).distinct()
        unresolved = (
            pairs.join(linked, edge_cols, "anti")
            if level
            else pairs.where(f"NOT {samples_in_range}")
        )
        edge_dfs += [
            linked,
            tree.close_points(unresolved.where(tree.is_small(level)), level).select(
                *edge_cols
            ),
        ]
        large_pairs = unresolved.where(f"NOT {tree.is_small(level)}")
        if large_pairs.isEmpty():
            break
        pairs = tree.split(large_pairs, level)
    return reduce(DataFrame.union, edge_dfs).distinct().toDF(*tree.on, "a", "b")


def cluster_by_distance(
    points: DataFrame,
    km: float,
    on: Sequence[str] = (),
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Add `chain`: a single-linkage cluster id shared by points connected through hops of at most `km`.

    Points need valid `lat` and `lon`, and are linked only if their `on` columns match. Space is divided into
    patches small enough that all points in a patch are linked, regardless of their count. The graph thus has one
    node per patch, each with bounded degree, which avoids all-pairs comparisons in dense regions.
    """
    tree = PatchTree(points, km, on, direct_comparisons=direct_comparisons)
    if tree.width * (1 << (_INDEX_BITS - 1)) <= 1:
        raise ValueError(
            "the linking distance is too short for the grid; use at least 0.011 km"
        )
    roots = connected_components(_patch_edges(tree), on)
    points_with_node = tree.points.select(
        "*", *aliased_columns(node=_patch_morton_code(tree.patch(0)))
    )
    return points_with_node.join(roots, [*on, "node"], "left").selectExpr(
        *points.columns, "coalesce(root, node) AS chain"
    )
