"""Tests for best-fit decreasing sequence packing."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogline.llm import plans
from smogline.llm.bpe import TOKEN_DTYPE
from smogline.llm.packing import (
    OpenSequences,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from smogline.llm.vocabulary import Vocabulary, resolve_vocabulary_path
from tests.llm.support import (
    as_tuples,
    make_documents,
    random_words,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokens_of():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(plans.TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_place_selects_best_fit_sequence(capacity):
    rng, sequences, free_space = random.Random(capacity), OpenSequences(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence, offset = sequences.place(length)
        free_space += [capacity] * (sequence == len(free_space))
        assert free_space[sequence] == best_fit == capacity - offset
        free_space[sequence] -= length


def test_padded_sequences_preserve_all_tokens_of_edge_case_rows(spark, tokens_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 63),
        (5, " a" * 64),
    ]
    rows += [
        (6, " ".join(random_words(6, 20_000))),
        *(
            (doc_id, " ".join(random_words(doc_id, doc_id % 20)))
            for doc_id in range(10, 90)
        ),
    ]
    vocabulary = Vocabulary.from_json(resolve_vocabulary_path(plans.TOKENIZER_FILE))
    pieces_df = split_into_pieces(
        with_clashing_columns(make_documents(spark, rows)), vocabulary, 64
    ).cache()
    packed_df = pack_pieces(pieces_df, 3, 64)
    assert as_tuples(packed_df) == as_tuples(
        pack_pieces(pieces_df.repartition(5), 3, 64)
    )

    piece_counts = Counter()
    for sequence in assemble_sequences(packed_df, 64, padding_id=99_999).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE)
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        assert set(ids[sequence.n_tokens :]) <= {99_999}
        piece_counts.update(
            tuple(piece)
            for piece in np.split(ids[: sequence.n_tokens], sequence.offsets[1:])
        )
    pieces_df.unpersist()
    tokenized_docs = (tokens_of(text) for _, text in rows)
    assert piece_counts == Counter(
        tuple(ids[start : start + 64])
        for ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            plans.packing_manifest(make_documents(spark, []), with_ids=True)
        ).collect()
        == []
    )


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, corpus, corpus_rows, tokens_of
):
    tokens = {
        doc_id: np.array(tokens_of(text), TOKEN_DTYPE) for doc_id, text in corpus_rows
    }
    pieces = plans.packed_sequences(spark, str(corpus)).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
