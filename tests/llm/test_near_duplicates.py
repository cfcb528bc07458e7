"""Tests for b-bit MinHash and near-duplicate grouping."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import plans
from smogline.llm.minhash import MinHash
from smogline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    as_tuples,
    make_documents,
    near_duplicate_rows,
    random_words,
    with_clashing_columns,
)


def make_overlapping_texts(seed: object, num_shared: int, num_unique: int) -> list[str]:
    """Return two texts with `num_shared` shingles in common and `num_unique` shingles unique to each."""
    words = random_words(seed, num_shared + 4 + 2 * num_unique, 10**9)
    return [" ".join(words[: len(words) - num_unique]), " ".join(words[num_unique:])]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared, own", [(0, 50), (40, 30), (90, 15)])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared, own):
    minhash = MinHash(bits=bits)
    texts = [
        text
        for seed in range(300)
        for text in make_overlapping_texts(seed, shared, own)
    ]
    _, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    assert signatures.shape[1] == 2 * bits
    estimates = minhash.estimate(signatures[::2], signatures[1::2]).diagonal()
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.02)


def test_pairs_exactly_at_the_threshold_are_all_candidates():
    minhash = MinHash()
    texts = [
        text
        for seed in range(3000)
        for text in make_overlapping_texts(seed, 6 * (1 + seed % 9), 1 + seed % 9)
    ]
    bands, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    band_matches = bands[::2] == bands[1::2]
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.75**4, abs=0.01)
    estimates = [
        minhash.estimate(pair[:1], pair[1:]).item()
        for pair in signatures.reshape(3000, 2, -1)
    ]
    assert min(estimates) > minhash.least_estimate() > 0.5


def test_sql_estimate_matches_numpy(spark):
    minhash = MinHash()
    _, signatures = minhash.sketch(
        minhash.shingle_sets(pa.array(make_overlapping_texts(0, 50, 20)))
    )
    pair = spark.createDataFrame(
        [signatures.tolist()], "a ARRAY<BIGINT>, b ARRAY<BIGINT>"
    )
    assert pair.selectExpr(minhash.estimate_sql("a", "b")).first()[
        0
    ] == minhash.estimate(*np.split(signatures, 2))


def test_groups_many_near_threshold_documents_with_small_tiles(spark):
    rng = random.Random(1)
    base_words = random_words("base", 110)
    chain_words = random_words("chain", 600)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    for variant in range(250):
        edited = list(base_words)
        for position in rng.sample(range(0, 110, 9), rng.randint(2, 5)):
            edited[position] = f"edit{variant}"
        texts.append(" ".join(edited))
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    expected = near_duplicate_rows(rows)
    assert 20 < len({component for _, _, component, _ in expected}) < 200
    assert (
        sorted(
            map(
                tuple,
                near_duplicate_groups(
                    make_documents(spark, rows), tile_shingles=25_000
                ).collect(),
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words("long", 120_000))
    texts = [
        *make_overlapping_texts("at", 60, 10),
        *make_overlapping_texts("below", 59, 10),
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
    ]
    rows = list(
        enumerate(
            [*texts, "É a", "é a", "one two three", long_text, f"{long_text} more"], -3
        )
    )
    extra_rows = [(None, "one two"), (None, None), rows[0], (5, "x")]
    docs = with_clashing_columns(make_documents(spark, rows + extra_rows))
    expected = near_duplicate_rows(rows) + [
        (None, 1, None, True),
        (None, 0, None, True),
    ]
    assert as_tuples(near_duplicate_groups(docs)) == sorted(expected, key=repr)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_docs = [
        row for row, group_row in zip(rows, expected) if group_row[3]
    ] + extra_rows[:2]
    assert as_tuples(
        deduplicated.where("size = 'extra'").select("doc_id", "text")
    ) == sorted(expected_docs, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus, corpus_rows):
    result = plans.near_duplicate_documents(spark, str(corpus))
    assert sorted(map(tuple, result.collect())) == near_duplicate_rows(corpus_rows)
