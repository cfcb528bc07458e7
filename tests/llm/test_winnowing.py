"""Tests for winnowing against a pure-Python sliding-window reference implementation."""

import random

import pytest
from pyspark.sql.functions import col, lit, split, transform, xxhash64

from smogline.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    gram_hashes,
    jaccard_similarity,
    matches,
    winnow,
)
from tests.llm.support import (
    make_documents,
    random_words,
    has_python_operator,
    with_clashing_columns,
)


def reference_winnow(hashes: list[int], window: int) -> list[tuple[int, int]]:
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    )
    min_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos))
        for positions in windows
        if positions
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize("window", [1, 2, 3, 8, 11])
def test_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    rows = [(rng.choices(range(-2, 3), k=length),) for length in range(60)]
    winnowed_df = spark.createDataFrame(rows, "hashes ARRAY<BIGINT>").select(
        "hashes", winnow(col("hashes"), window)
    )
    for hashes, minima in winnowed_df.collect():
        assert list(map(tuple, minima)) == reference_winnow(hashes, window)


def test_gram_hashes_match_rolling_hash(spark):
    text = lit(" ".join(random_words(0, 40)))
    word_hashes_col = transform(split(text, " "), lambda word: xxhash64(word))
    word_hashes, actual = (
        spark.range(1).select(word_hashes_col, gram_hashes(text)).first()
    )
    rolling_hash, expected = 0, []
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            (rolling_hash << 1)
            ^ word_hash
            ^ (word_hashes[pos - 5] << 5 if pos >= 5 else 0)
        )
        expected.append(rolling_hash % 2**64)
    assert [gram_hash % 2**64 for gram_hash in actual] == expected[4:]


def test_matches_twelve_shared_words_but_not_four(spark):
    def pad_passage(seed: str, prefix_length: int, passage: list[str]) -> str:
        return " ".join(
            random_words(f"{seed} before", prefix_length, 10**9)
            + passage
            + random_words(f"{seed} after", 15, 10**9)
        )

    cases = [
        (size, offset, random_words(offset, size, 10**9))
        for size in (4, 12)
        for offset in range(100)
    ]
    rows = [
        (
            size,
            offset,
            pad_passage(f"a{offset}", offset, words),
            pad_passage(f"b{offset}", 7, words).upper(),
        )
        for size, offset, words in cases
    ]
    pairs_df = spark.createDataFrame(rows, "size INT, at INT, a STRING, b STRING")
    fingerprints_df = pairs_df.withColumns(
        {side: fingerprint(col(side)) for side in "ab"}
    )
    for size, offset, matched_positions in fingerprints_df.select(
        "size", "at", matches(col("a"), col("b"))
    ).collect():
        assert {left_pos - right_pos for left_pos, right_pos in matched_positions} == (
            {offset - 7} if size == 12 else set()
        )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words("long", 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (4, "Two  words"),
        (None, "two\twords "),
        (5, long_text),
    ]
    fingerprints_df = fingerprint_documents(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert not has_python_operator(fingerprints_df)
    fingerprint_col = col("fingerprint")
    result = fingerprints_df.select(
        "doc_id",
        fingerprint_col,
        jaccard_similarity(fingerprint_col, fingerprint_col),
        format_fingerprint(fingerprint_col),
    ).collect()
    assert [(row[0], row[2]) for row in result] == [(doc_id, 1) for doc_id, _ in rows]
    assert [len(row.fingerprint) for row in result[:6]] == [0, 0, 0, 1, 1, 1]
    assert result[0][3] == "" and result[3][3] == result[5][3]
    assert result[6].fingerprint[-1].position >= 100_000 - 12
    assert len(result[6].fingerprint) == pytest.approx(100_000 * 2 / 9, rel=0.03)


def test_empty_input(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
