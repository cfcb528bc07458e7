"""Near-duplicate document detection using b-bit MinHash.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact copies add no comparisons.
2. Nodes with the same band key share an LSH bucket. Each is compared only with the bucket's minimum node (the *hub*),
   first by signature and then on the full shingle sets. This takes linear time and connects nearly every component.
3. Buckets that still span multiple components are resolved exactly. They are split into bounded-size tiles, where nodes
   outside the bucket's largest component are compared with all others. A tile only emits edges that merge components.

Buckets are never capped, the full pair list is never materialized, and text is only reread for nodes sharing a bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from smogline.algorithms.components import connected_components
from smogline.algorithms.keys import first_per_key
from smogline.algorithms.skew import allow_skew_join, repartition_for_join
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.llm.batches import list_array, to_matrix, slice_batches
from smogline.llm.columns import alias_document_columns
from smogline.llm.minhash import MinHash
from smogline.storage import materialize

# Average number of shingles per side of a tile. Each node adds a fixed overhead, which bounds the nodes per tile.
TILE_SHINGLES = 500_000
_NODE_SHINGLES = 1000

_SKETCH_SCHEMA = """doc_id BIGINT, size INT, version BIGINT, n_shingles BIGINT, set_name BINARY,
    bands ARRAY<BIGINT>, signature ARRAY<BIGINT>"""
_EDGE_SCHEMA = "a BIGINT, b BIGINT"
_TILE_KEYS = ["bucket", "probe_block", "target_block"]
_TILE_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "node", "root", "in_largest", "is_probe"]


def _with_version_columns(docs: DataFrame) -> DataFrame:
    """Add the `size` and `version` columns used to rank rows with the same id."""
    return alias_document_columns(docs).select(
        "*", *aliased_columns(size="octet_length(text)", version="xxhash64(text)")
    )


def _deduplicate_by_id(df: DataFrame, *tiebreakers: str) -> DataFrame:
    return first_per_key(
        df.where("doc_id IS NOT NULL"),
        ["doc_id"],
        sql_list(["size DESC", "version", *tiebreakers]),
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        sketches = scheme.sketch(shingle_sets)
        bands, signatures = (
            list_array(
                matrix.ravel(), matrix.shape[1] * np.arange(len(shingle_sets) + 1)
            )
            for matrix in sketches
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "size", "version")}
            | {
                "n_shingles": list(map(len, shingle_sets)),
                "set_name": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            }
            | {"bands": bands, "signature": signatures}
        )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket that has multiple nodes, with the minimum node id as `hub`."""
    members = nodes.selectExpr("node", "explode(bands) AS bucket")
    buckets = members.groupBy("bucket").agg(
        *aliased_columns(hub="min(node)", members="count(*)")
    )
    return members.join(allow_skew_join(buckets.where("members > 1")), "bucket")


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        is_match = map(
            scheme.linked,
            scheme.shingle_sets(batch["text"]),
            scheme.shingle_sets(batch["hub_text"]),
        )
        yield batch.select(["a", "b"]).filter(np.fromiter(is_match, bool))


def _find_hub_edges(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    def join_node_column(pairs: DataFrame, column: str) -> DataFrame:
        hubs = candidates.selectExpr("node AS b", f"{column} AS hub_{column}")
        return pairs.join(hubs, "b").join(
            candidates.selectExpr("node AS a", column), "a"
        )

    pairs = members.where("node != hub").selectExpr("node AS a", "hub AS b").distinct()
    similarity_filter = f"{scheme.estimate_sql('signature', 'hub_signature')} >= {scheme.least_estimate()}"
    screened = (
        join_node_column(pairs, "signature").where(similarity_filter).select("a", "b")
    )
    return join_node_column(screened, "text").mapInArrow(
        partial(_verify_pairs, scheme=scheme), _EDGE_SCHEMA
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign nodes to tiles for each bucket that spans multiple components.

    Every node is a target, and nodes outside the bucket's largest component are also probes.
    """
    component_weights = members.groupBy("bucket", "root").agg(
        *aliased_columns(weight=f"sum(n_shingles + {_NODE_SHINGLES})")
    )
    buckets = component_weights.groupBy("bucket").agg(
        *aliased_columns(
            largest="max(struct(weight, root)).root",
            probe_blocks=f"ceil((sum(weight) - max(weight)) / {tile_shingles:d})",
            target_blocks=f"ceil(sum(weight) / {tile_shingles:d})",
        )
    )
    target_tiles = """transform(sequence(0, probe_blocks - 1), block ->
        struct(block AS probe_block, pmod(xxhash64(node), target_blocks) AS target_block, false AS is_probe))"""
    probe_tiles = """transform(sequence(0, target_blocks - 1), block ->
        struct(pmod(xxhash64(node), probe_blocks) AS probe_block, block AS target_block, true AS is_probe))"""
    tiles = f"inline(if(root = largest, {target_tiles}, concat({target_tiles}, {probe_tiles})))"
    unresolved = members.join(
        allow_skew_join(buckets.where("probe_blocks > 0")), "bucket"
    )
    return unresolved.selectExpr("*", "root = largest AS in_largest", tiles).select(
        *_TILE_ASSIGNMENT_COLUMNS
    )


def _find_candidate_pairs(
    tile: pa.Table, scheme: MinHash, min_estimate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of probe-target pairs that could merge two components, by descending estimated similarity.

    A pair that shares multiple buckets is only processed in the bucket of its first matching band.
    """
    node, root, size, in_largest, is_probe = (
        tile[name].to_numpy()
        for name in ("node", "root", "n_shingles", "in_largest", "is_probe")
    )
    bands = to_matrix(tile["bands"])
    signatures = to_matrix(tile["signature"])
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    estimates = scheme.estimate(signatures[probes], signatures[targets])
    similar_pairs = np.nonzero(estimates >= min_estimate)
    order = np.argsort(-estimates[similar_pairs], kind="stable")
    a = probes[similar_pairs[0][order]]
    b = targets[similar_pairs[1][order]]
    is_candidate = (root[a] != root[b]) & (in_largest[b] | (node[a] < node[b]))
    is_candidate &= 100 * np.minimum(size[a], size[b]) >= scheme.percent * np.maximum(
        size[a], size[b]
    )
    for band in (
        range(np.argmax(bands[0] == tile["bucket"][0].as_py()))
        if is_candidate.any()
        else ()
    ):
        is_candidate &= bands[a, band] != bands[b, band]
    return a[is_candidate], b[is_candidate]


def _find_tile_edges(
    tile_assignments: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Find edges in two passes, so a text is only shuffled to tiles where its signature has a candidate match."""
    min_estimate = scheme.least_estimate()

    def screen_tile(tile: pa.Table) -> pa.Table:
        return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(
            np.union1d(*_find_candidate_pairs(tile, scheme, min_estimate))
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            hashes
            for batch in slice_batches(tile.to_batches())
            for hashes in scheme.shingle_sets(batch["text"])
        ]
        node = tile["node"].to_numpy()
        component = tile["root"].to_numpy().copy()
        edges = []
        for a, b in zip(*_find_candidate_pairs(tile, scheme, min_estimate)):
            if component[a] != component[b] and scheme.linked(
                shingle_sets[a], shingle_sets[b]
            ):
                component[component == component[a]] = component[b]
                edges.append((node[a], node[b]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    tile_sketches = repartition_for_join(
        tile_assignments.join(candidates.drop("text"), "node"), _TILE_KEYS
    )
    screened = tile_sketches.groupBy(*_TILE_KEYS).applyInArrow(
        screen_tile, tile_assignments.schema.toNullable()
    )
    return (
        repartition_for_join(screened.join(candidates, "node"), _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, scheme: MinHash, tile_shingles: int
) -> DataFrame:
    """Map each `node` that has an edge to `root`, the minimum node id in its connected component."""
    members = materialize(_find_bucket_collisions(nodes))
    colliding_nodes = nodes.drop("set_name").join(
        members.select("node").distinct(), "node", "semi"
    )
    candidates = materialize(texts.join(colliding_nodes, "node"))

    hub_components = materialize(
        connected_components(_find_hub_edges(members, candidates, scheme))
    )
    node_roots = candidates.join(hub_components, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root", "n_shingles"
    )
    tile_assignments = _assign_tiles(
        members.where("members > 2").join(node_roots, "node"), tile_shingles
    )
    return connected_components(
        hub_components.toDF("a", "b").union(
            _find_tile_edges(tile_assignments, candidates, scheme)
        )
    )


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` (true for that id).

    Every edge is verified on the full shingle sets of the untruncated texts. Null, empty or blank texts have no
    shingles and no edges. Rows with the same id are deduplicated to the longest text, with ties broken by the smallest
    hash. Rows with a null id have no edges, get a null component and are kept. Other columns are ignored, and empty
    input produces an empty result. `tile_shingles` bounds per-task memory and does not affect the result.
    """
    texts = _with_version_columns(docs).select("doc_id", "size", "version", "text")
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, scheme=scheme), _SKETCH_SCHEMA)
    )
    documents = _deduplicate_by_id(sketches).drop("size", "version")
    distinct_sets = first_per_key(
        documents.where("n_shingles > 0"), ["set_name"], "doc_id"
    )
    nodes = materialize(distinct_sets.withColumnRenamed("doc_id", "node"))
    roots = _find_duplicate_components(
        nodes,
        _deduplicate_by_id(texts).selectExpr("doc_id AS node", "text"),
        scheme,
        tile_shingles,
    )

    set_roots = nodes.join(roots, "node", "left").selectExpr(
        "set_name", "coalesce(root, node) AS root"
    )
    output_columns = ["doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"]
    null_id_docs = (
        sketches.where("doc_id IS NULL")
        .selectExpr("*", "doc_id AS root")
        .selectExpr(*output_columns)
    )
    grouped = (
        documents.join(set_roots, "set_name", "left")
        .selectExpr(*output_columns)
        .union(null_id_docs)
    )
    return grouped.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return one row for each document that `near_duplicate_groups` keeps, with all columns unchanged.

    Among rows with the same id and text, keep the one whose other columns sort first when serialised as JSON.
    """
    versioned = _with_version_columns(docs)
    columns = alias_document_columns(docs).columns
    tiebreaker = (
        f"to_json(struct({sql_list(name for name in columns if name != 'text')}))"
    )
    duplicate_ids = (
        near_duplicate_groups(docs, scheme).where("NOT kept").select("doc_id")
    )
    deduplicated = (
        _deduplicate_by_id(versioned, tiebreaker)
        .join(duplicate_ids, "doc_id", "anti")
        .unionByName(versioned.where("doc_id IS NULL"))
    )
    return deduplicated.select(*columns).toDF(*docs.columns)
