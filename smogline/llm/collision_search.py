"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Vectors are projected onto random lines, and each projection is stored as a sorted array. A vector *collides* with a
query on a projection if it falls within a window centred on the query's projected value. Vectors with enough collisions
become candidates and are scored exactly. While the k-th best result lies outside the search radius, the radius grows
and the windows widen over the same arrays (*virtual rehashing*). An extra coordinate maps all vectors onto a sphere,
which reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each task searches one shard for
one block of queries, and Spark merges the per-shard top-k results. As with any collision counting, the cost is
O(queries * rows), but each pair only reads a few bytes per projection instead of computing a full inner product.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.algorithms.keys import first_per_key
from smogline.algorithms.skew import repartition_for_join
from smogline.functions.expressions import INFINITY, aliased_columns
from smogline.llm.batches import to_matrix
from smogline.storage import materialize

_CELL_KEYS = ["dimensions", "shard", "block"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 32
_PILOT_COUNT = 32
_MIN_RADIUS = 0.01


@dataclass(frozen=True)
class CollisionSearchSettings:
    """Search settings. Windows extend `half_width` radii each way; `growth` caps the radius multiplier per iteration.

    A vector at the final radius meets the collision threshold with probability `recall`, and closer ones more often.
    """

    lines: int = 128
    half_width: float = 1.4
    growth: float = 2.0
    recall: float = 0.95
    shard_rows: int = 8192
    block_queries: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.growth <= 1
            or min(self.lines, self.half_width, self.shard_rows, self.block_queries)
            <= 0
        ):
            raise ValueError("growth must exceed 1, and all sizes must be positive")

    def random_lines(self, dimensions: int) -> np.ndarray:
        """Return a random semi-orthogonal matrix, scaled so that unit vectors have standard normal projections."""
        gaussian_matrix = np.random.default_rng(self.seed).standard_normal(
            (self.lines, dimensions)
        )
        u, _, vt = np.linalg.svd(gaussian_matrix, full_matrices=False)
        return u @ vt * math.sqrt(max(self.lines, dimensions))

    def threshold(self, dimensions: int) -> int:
        """Return the minimum collision count for a vector to become a candidate.

        Squared orthogonal projections have a fixed sum, so the count has lower variance than a binomial distribution.
        """
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.half_width) - 1
        explained_variance = (
            2
            * (self.half_width * normal.pdf(self.half_width)) ** 2
            * min(1, self.lines / dimensions)
        )
        std_dev = math.sqrt(
            self.lines * (collision_prob * (1 - collision_prob) - explained_variance)
        )
        return max(
            1,
            math.floor(
                self.lines * collision_prob - normal.inv_cdf(self.recall) * std_dev
            ),
        )


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without overflow or underflow on extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class SortedProjectionIndex:
    """An in-memory index of sorted random projections for one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSearchSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        norms = _stable_norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._lines = settings.random_lines(augmented.shape[1])
        self._threshold = settings.threshold(augmented.shape[1])
        projections = self._lines @ augmented.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def collisions(self, unit_queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the collisions between each normalised query and each vector at that query's radius."""
        window_offsets = np.outer([-1, 1], self._settings.half_width * radii)
        counts = np.zeros(
            (len(unit_queries), len(self._ids)),
            np.min_scalar_type(self._settings.lines),
        )
        for centres, values, ranks in zip(
            self._lines[:, :-1] @ unit_queries.T, self._sorted, self._places
        ):
            low, high = np.searchsorted(values, centres + window_offsets).astype(
                ranks.dtype
            )[:, :, None]
            # Ranks are unsigned, so those below the window wrap around and one comparison checks both bounds.
            counts += (ranks - low < high - low).view(np.uint8)
        return counts

    def verified_scores(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return exact inner products for each query's candidates, and -inf for all other vectors."""
        norms = _stable_norms(queries)
        unit_queries = queries / norms[:, None]
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        seen = query_ids[:, None] == self._ids
        k = min(k, len(self._ids))

        pilot_scores = np.where(
            seen[:, :_PILOT_COUNT],
            -self._scale,
            unit_queries @ self._vectors[:_PILOT_COUNT].T,
        )
        radii = np.maximum(
            self._distance(pilot_scores.max(axis=1)) / self._settings.growth,
            _MIN_RADIUS,
        )
        active = np.arange(len(queries))
        top_k = np.full((len(queries), k), -np.inf)
        while len(active):
            counts = self.collisions(unit_queries[active], radii)
            # Always score the k vectors with the most collisions, since their scores bound the final radius.
            min_collisions = np.clip(
                np.sort(counts, axis=1, kind="stable")[:, -k], 1, self._threshold
            )
            for query_idx, is_candidate in zip(
                active, counts >= min_collisions[:, None]
            ):
                rows = np.flatnonzero(is_candidate & ~seen[query_idx])
                # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
                products = np.einsum(
                    "ij,j->i", self._vectors.take(rows, axis=0), queries[query_idx]
                )
                scores[query_idx, rows], seen[query_idx, rows] = products, True
                top_k[query_idx] = np.sort(
                    np.append(
                        top_k[query_idx], products[products > top_k[query_idx, 0]]
                    )
                )[-k:]
            required_radii = self._distance(top_k[active, 0] / norms[active])
            needs_expansion = ~(required_radii <= radii) & ~seen[active].all(axis=1)
            active = active[needs_expansion]
            radii = np.fmin(radii * self._settings.growth, required_radii)[
                needs_expansion
            ]
        return scores

    def _distance(self, unit_query_scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_query_scores / self._scale, 0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top `k` candidates for each query, ranked by exact score."""
        scores = self.verified_scores(query_ids, queries, k)
        candidates = map(np.flatnonzero, scores > -np.inf)
        top_k = [
            rows[np.lexsort((self._ids[rows], -query_scores[rows]))[:k]]
            for query_scores, rows in zip(scores, candidates)
        ]
        query_idx = np.repeat(np.arange(len(top_k)), list(map(len, top_k)))
        row_idx = np.concatenate(top_k)
        return pa.table(
            [query_ids[query_idx], self._ids[row_idx], scores[query_idx, row_idx]],
            schema=_RESULT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Float vectors are shuffled as is and only upcast inside a task."""
    element_type = (
        "FLOAT"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "DOUBLE"
    )
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )
    all_finite = f"forall(embedding, x -> x IS NOT NULL AND abs(x) < {INFINITY})"
    valid = typed.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return materialize(first_per_key(valid, ["vec_id"], "embedding"))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: CollisionSearchSettings = CollisionSearchSettings(),
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Both inputs need `vec_id` and `embedding`;
    other columns are ignored. A query never matches a vector with the same id or a different dimensionality. Ties are
    broken by the smaller id, and a query with fewer than `k` candidates returns all of them.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or has a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Empty inputs produce an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        is_query = cell["is_query"].to_numpy()
        ids = cell["vec_id"].to_numpy()
        embeddings = to_matrix(cell["embedding"]).astype(np.float64, copy=False)
        query_rows = np.flatnonzero(is_query)
        if len(query_rows) in (0, len(cell)):
            return _RESULT_SCHEMA.empty_table()
        index = SortedProjectionIndex(ids[~is_query], embeddings[~is_query], settings)
        query_batches = np.array_split(
            query_rows, math.ceil(len(query_rows) / _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            index.search(ids[batch], embeddings[batch], k) for batch in query_batches
        ).combine_chunks()

    hash_sql = "int(pmod(xxhash64(vec_id), {}))"
    replicate_sql = "explode(sequence(0, {} - 1))"
    index_side = vectors.select(
        "*",
        *aliased_columns(
            shard=hash_sql.format(num_shards),
            block=replicate_sql.format(num_blocks),
            is_query="false",
        ),
    )
    query_side = queries.select(
        "*",
        *aliased_columns(
            shard=replicate_sql.format(num_shards),
            block=hash_sql.format(num_blocks),
            is_query="true",
        ),
    )
    cells = repartition_for_join(
        index_side.union(query_side).select(
            "*", *aliased_columns(dimensions="size(embedding)")
        ),
        _CELL_KEYS,
    )
    shard_results = cells.groupBy(*_CELL_KEYS).applyInArrow(
        search_cell, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return shard_results.selectExpr("query_id", rank_sql, "vec_id", "score").where(
        f"rank <= {k:d}"
    )
