"""Tests for collision-counting nearest-neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from smogline.llm import plans
from smogline.llm.collision_search import (
    CollisionSearchSettings,
    SortedProjectionIndex,
    nearest_neighbours,
)
from tests.llm.support import with_clashing_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(
    retrieved_pairs: set[tuple[int, int]], vectors: np.ndarray, queries: np.ndarray
) -> float:
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    return np.mean(
        [
            (query, neighbour) in retrieved_pairs
            for query, neighbours in zip(queries, top_k)
            for neighbour in neighbours
        ]
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_achieves_high_recall_without_scoring_all_vectors(shape):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 48))
    if shape == "clustered":
        vectors = (
            0.2 * vectors + rng.standard_normal((30, 48))[rng.integers(30, size=6000)]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.uniform(0.5, 2, (6000, 1))
    index = SortedProjectionIndex(np.arange(6000), vectors, CollisionSearchSettings())
    queries = np.arange(0, 6000, 100)
    result = index.search(queries, vectors[queries], 20).to_pydict()
    assert (
        recall(set(zip(result["query_id"], result["vec_id"])), vectors, queries) >= 0.93
    )
    assert (
        np.isfinite(index.verified_scores(queries, vectors[queries], 20)).mean() < 0.4
    )


@pytest.mark.parametrize("component", ["DOUBLE", "FLOAT"])
def test_handles_edge_case_rows(spark, component):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [3.0, 1.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [9.0, 0.0]),
        (None, [5.0, 0.0]),
    ]
    rows += [(3, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA.replace("DOUBLE", component))
    )
    result = nearest_neighbours(vectors.where("vec_id NOT IN (1, 2, 3)"), vectors)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 1.0),
        (0, 3, 2, -1.0),
    ]


def test_breaks_ties_by_smallest_id_across_shards(spark):
    vectors = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], SCHEMA
    )
    result = nearest_neighbours(
        vectors.where("vec_id % 50 = 0"),
        vectors,
        3,
        CollisionSearchSettings(shard_rows=70, block_queries=2),
    )
    expected = [
        (query, rank, rank - (query > 0))
        for query in range(0, 300, 50)
        for rank in (1, 2, 3)
    ]
    assert sorted(row[:3] for row in result.collect()) == expected


def test_preserves_query_precision_with_float32_vectors(spark):
    queries = spark.createDataFrame([(0, [0.1, 0.0])], SCHEMA)
    vectors = spark.createDataFrame(
        [(1, [0.1, 1.0])], SCHEMA.replace("DOUBLE", "FLOAT")
    )
    assert [row.score for row in nearest_neighbours(queries, vectors).collect()] == [
        0.1 * float(np.float32(0.1))
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []


def test_scores_and_recall_on_sample_embeddings(spark, corpus):
    folder = corpus.with_name("sf0.1")
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    index_by_id = {
        vec_id: index for index, vec_id in enumerate(table["vec_id"].to_pylist())
    }
    queries = np.array(
        [index for vec_id, index in index_by_id.items() if vec_id % 20 == 0]
    )
    neighbours = plans.embedding_neighbours(spark, str(folder)).collect()
    pair_scores = {
        (index_by_id[row.query_id], index_by_id[row.vec_id]): row.score
        for row in neighbours
    }
    assert len(pair_scores) == 20 * len(queries)
    assert pair_scores == pytest.approx(
        {(a, b): vectors[a] @ vectors[b] for a, b in pair_scores}, abs=1e-14
    )
    assert recall(set(pair_scores), vectors, queries) >= 0.93
