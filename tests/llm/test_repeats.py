"""Tests for recompression and repeated passage removal."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smogline.llm import plans
from smogline.llm.recompression import compute_anchors
from smogline.llm.repeats import remove_repeated_passages
from smogline.llm.words import Words
from tests.llm.support import (
    make_documents,
    random_words,
    duplicate_word_positions,
    with_clashing_columns,
    split_words,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x00 abé"), max_size=5))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize(
    "vocabulary, window, anchor_words",
    [(2, 12, 3), (3, 50, 8), (1000, 50, 8), (1000, 20, 12)],
)
def test_identical_passages_share_anchors_regardless_of_context(
    vocabulary, window, anchor_words
):
    rng = random.Random(vocabulary)
    phrases = (
        random_words(seed, rng.randint(1, 6), vocabulary) * rng.choice([1, 1, 7])
        for seed in range(80)
    )
    source = [word for phrase in phrases for word in phrase]
    words = [
        word
        for start in rng.choices(range(len(source)), k=200)
        for word in source[start : start + rng.randrange(150)]
    ]
    anchors = compute_anchors(
        Words(pa.array([" ".join(words)])),
        np.arange(len(words) - window + 1),
        window,
        anchor_words,
    )
    passages = [tuple(words[start : start + window]) for start in range(len(anchors))]
    assert len(set(zip(passages, anchors))) == len(set(passages)) < 0.9 * len(passages)


def test_anchors_are_shared_across_windows():
    anchors = compute_anchors(
        Words(pa.array([" ".join(random_words(0, 20_000))])), np.arange(19_951), 50, 8
    )
    assert len(set(anchors)) < len(anchors) / 12


@pytest.mark.parametrize("period", [1, 2, 3, 5])
def test_anchor_is_constant_for_periodic_text(period):
    for seed in range(20):
        anchors = compute_anchors(
            Words(pa.array([" ".join(random_words(seed, period) * 300)])),
            np.arange(250),
            50,
            8,
        )
        assert np.count_nonzero(np.diff(anchors)) == 0


def assert_repeats_removed(docs_df, rows, **options):
    result = {
        (row.doc_id, row.text): row
        for row in remove_repeated_passages(docs_df, **options).collect()
    }
    assert result.keys() == set(rows)
    for (doc_id, text), duplicate_positions in zip(
        rows, duplicate_word_positions(rows, options.get("window", 50))
    ):
        row, words = result[doc_id, text], split_words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert [
            pos for start, end in row.removed_spans for pos in range(start, end)
        ] == sorted(duplicate_positions)
        assert split_words(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.kept_text == text


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = random_words("passage", 120)
    long_doc = random_words("long", 150_000)
    words_by_doc = {
        -5: passage,
        1: random_words(1, 30) + passage[10:59] + random_words(-1, 9),
        2: random_words(2, 30) + passage[10:60] + random_words(-2, 9),
        3: passage[:55] + ["between"] + passage[60:],
        4: random_words(4, 60) * 3,
        5: ["again"] * 300,
        6: ["before"] + ["again"] * 50 + ["after"],
        7: [word.upper() for word in passage],
        8: long_doc,
        2**40: long_doc[-70:],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    rows += [
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, "\t" + "\r\n".join(passage)),
        (None, " ".join(random_words(4, 60))),
    ]
    rows += [
        (13, " ".join(random_words(13, 70))),
        (13, " ".join(random_words(13, 70) + passage)),
        rows[2],
        (None, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert_repeats_removed(docs_df, rows)


def test_handles_near_duplicate_passages_from_small_vocabulary(spark):
    rows = [
        (doc_id, " ".join(random_words(doc_id, 5 * doc_id, 2))) for doc_id in range(40)
    ]
    assert_repeats_removed(make_documents(spark, rows), rows, window=14, anchor_words=3)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "b c d"), (2, "a\n\nb c d\te  f"), (2, "a\n\nb c d\te  f")]
    result = (
        remove_repeated_passages(
            with_clashing_columns(make_documents(spark, rows)), window=3
        )
        .where("doc_id = 2")
        .collect()
    )
    assert [(row.kept_text, row["odd.name"], row.spans) for row in result] == [
        ("a\n\ne  f", "extra", "extra")
    ] * 2


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus, corpus_rows):
    expected = []
    for (doc_id, text), duplicate_positions in zip(
        corpus_rows, duplicate_word_positions(corpus_rows)
    ):
        kept_text = " ".join(
            word
            for pos, word in enumerate(split_words(text))
            if pos not in duplicate_positions
        )
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(duplicate_positions),
                hashlib.sha256(kept_text.encode()).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, plans.repeated_passages(spark, str(corpus)).collect())
    ) == sorted(expected)
