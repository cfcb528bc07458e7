"""Longest chains of events that follow one another closely in space and time."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.algorithms.neighbours import CELL, explode_to_nearby_cells
from smogline.algorithms.skew import find_large_groups, repartition_for_join
from smogline.functions import geo
from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.storage import materialize

# Tiles with more events than this are subdivided.
EVENTS_PER_TILE = 200_000

_SCHEMA = """tile BIGINT, time BIGINT, event BIGINT, site BIGINT, x DOUBLE, y DOUBLE, z DOUBLE,
    depth BIGINT, origin BIGINT"""
_FIELDS = ("tile", "time", "event", "site", *geo.AXES, "depth", "origin")

# Tiles overlap by more than one step, so that a chain running along a boundary stays within a single tile.
_OVERLAP_IN_STEPS = 2
_EVENT_BATCH_SIZE = 8192


def _kd_tree_order(positions: np.ndarray) -> np.ndarray:
    """Return point indexes, padded with repeats, ordered so that each aligned power-of-two range is a k-d tree node."""
    order = np.resize(
        np.arange(len(positions)), 1 << (len(positions) - 1).bit_length()
    )[None]
    while order.shape[1] > 2:
        boxes = positions[order]
        split_coords = np.take_along_axis(
            boxes, np.ptp(boxes, axis=1).argmax(axis=1)[:, None, None], axis=2
        )[..., 0]
        order = np.take_along_axis(order, split_coords.argsort(axis=1), axis=1).reshape(
            2 * len(order), -1
        )
    return order.ravel()


def _positions(events: np.ndarray) -> np.ndarray:
    return np.column_stack([events[axis] for axis in geo.AXES])


def extend_chains(events: np.ndarray, predecessors: np.ndarray, km: float) -> int:
    """Update the `depth` and `origin` of `events` in place from linked `predecessors`. Return the comparison count.

    Each event traverses a k-d tree of the predecessors and tests the best one in each node. Nodes that are out of
    range or cannot improve its value are pruned, so it needs only a few comparisons even in dense regions.
    """
    predecessors = predecessors[_kd_tree_order(_positions(predecessors))]
    event_pos = _positions(events)
    pred_pos = _positions(predecessors)
    radius_sq = geo.chord_length(km) ** 2
    comparisons = 0
    sizes = [
        len(predecessors) >> level for level in range(len(predecessors).bit_length())
    ]
    bounds = [
        (boxes.min(axis=1), boxes.max(axis=1))
        for boxes in (pred_pos.reshape(-1, size, 3) for size in sizes)
    ]
    for field, sign, step in (("depth", 1, 1), ("origin", -1, 0)):
        scores, best = sign * predecessors[field] + step, sign * events[field]
        argmax_by_level = [
            scores.reshape(-1, size).argmax(axis=1)
            + np.arange(0, len(predecessors), size)
            for size in sizes
        ]
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            event_idx = np.arange(start, min(start + _EVENT_BATCH_SIZE, len(events)))
            node_idx = np.zeros_like(event_idx)
            for (low, high), node_argmax in zip(bounds, argmax_by_level):
                pred_idx = node_argmax[node_idx]
                query_pos = event_pos[event_idx]
                in_range = ((query_pos - pred_pos[pred_idx]) ** 2).sum(
                    axis=1
                ) <= radius_sq
                is_linked = in_range & (
                    events["site"][event_idx] != predecessors["site"][pred_idx]
                )
                np.maximum.at(best, event_idx[is_linked], scores[pred_idx[is_linked]])
                gap = query_pos - query_pos.clip(low[node_idx], high[node_idx])
                can_improve = (scores[pred_idx] > best[event_idx]) & (
                    (gap**2).sum(axis=1) <= radius_sq
                )
                comparisons += len(event_idx)
                event_idx = event_idx[can_improve].repeat(2)
                node_idx = (2 * node_idx[can_improve, None] + [0, 1]).ravel()
        events[field] = sign * best
    return comparisons


def _group_by_time(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one record array of events per timestamp from time-sorted batches."""
    pending = []
    for batch in batches:
        events = np.asarray(
            np.rec.fromarrays(
                [column.to_numpy() for column in batch.columns], names=_FIELDS
            )
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(events["time"])) + 1, len(events)]
        ):
            if pending and pending[0]["time"][0] != events["time"][start]:
                yield np.concatenate(pending)
                pending = []
            pending.append(events[start:end])
    if pending:
        yield np.concatenate(pending)


def _sweep_tiles(
    batches: Iterator[pa.RecordBatch], km: float, longest_step: int
) -> Iterator[pa.RecordBatch]:
    """Extend chains through a task's tiles in time order, buffering only the last `longest_step` time units."""
    window: list[np.ndarray] = []
    for events in _group_by_time(batches):
        window = [
            predecessors
            for predecessors in window
            if predecessors["time"][0] >= events["time"][0] - longest_step
        ]
        if window:
            extend_chains(events, np.concatenate(window), km)
        window.append(events)
        yield pa.record_batch(
            {name: np.ascontiguousarray(events[name]) for name in _FIELDS}
        )


def _assign_tiles(
    events: DataFrame, overlap_km: float, tile_km: float, events_per_tile: int
) -> DataFrame:
    """Replicate each event to every `tile` within `overlap_km`. Tiles are never subdivided below that width."""
    replicas = explode_to_nearby_cells(events, overlap_km, tile_km).select(
        *CELL, "near.*"
    )
    tile_keys = list(CELL)
    if (skewed_cells := find_large_groups(replicas, CELL, events_per_tile)) is not None:
        num_splits = f"least(ceil(sqrt(coalesce(group_size, 1) / {events_per_tile:d})), {max(1, int(tile_km / overlap_km))})"
        replicas = replicas.join(skewed_cells, CELL, "left").select(
            "*", *aliased_columns(cuts=num_splits)
        )
        radius = number(geo.chord_length(overlap_km))
        width = number(tile_km / geo.EARTH_RADIUS_KM)
        for cell, axis in zip(CELL, geo.AXES):
            indexes = (
                f"floor((({axis} {sign} {radius}) / {width} - {cell}) * cuts)"
                for sign in "-+"
            )
            low, high = (f"greatest(0, least(cuts - 1, {index}))" for index in indexes)
            replicas = replicas.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS part_{axis}"
            )
            tile_keys.append(f"part_{axis}")
    return replicas.selectExpr("*", f"xxhash64({sql_list(tile_keys)}) AS tile")


def longest_chains(
    events: DataFrame,
    km: float,
    longest_step: int,
    tile_km: float = 400,
    events_per_tile: int = EVENTS_PER_TILE,
) -> DataFrame:
    """Return each `event` with its `depth` (steps in its longest incoming chain) and `origin` (earliest start of any).

    `events` has the integer columns `event`, `site` and `time`, and valid `lat` and `lon`. An event links to
    another if their sites differ, they lie within `km`, and the other occurs 1 to `longest_step` time units later.

    The edges are never materialized. Space is divided into overlapping tiles, and each pass streams the tiles in
    time order. The best values are then propagated across an event's replicas, and tiles that received updates are
    reprocessed. The number of passes therefore depends on how many tiles a chain crosses, not on its length.
    """
    tiled = _assign_tiles(events, _OVERLAP_IN_STEPS * km, tile_km, events_per_tile)
    replicas = tiled.selectExpr("*", "0L AS depth", "time AS origin")
    active = replicas.select(*_FIELDS)
    inactive = replicas.select(*_FIELDS).limit(0)
    depth = "max(depth) OVER (PARTITION BY event)"
    origin = "min(origin) OVER (PARTITION BY event)"
    merged_cols = aliased_columns(
        depth=depth, origin=origin, learned=f"depth < {depth} OR origin > {origin}"
    )
    while True:
        sorted_events = repartition_for_join(active, ["tile"]).sortWithinPartitions(
            "time"
        )
        swept = sorted_events.mapInArrow(
            partial(_sweep_tiles, km=km, longest_step=longest_step), _SCHEMA
        )
        replicas = materialize(
            swept.union(inactive).select(*_FIELDS[:-2], *merged_cols)
        )
        changed_tiles = replicas.where("learned").select("tile")
        if changed_tiles.isEmpty():
            return replicas.select("event", "depth", "origin").distinct()
        active, inactive = (
            replicas.join(changed_tiles.distinct(), "tile", how).select(*_FIELDS)
            for how in ("semi", "anti")
        )
