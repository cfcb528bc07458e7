"""Tests for byte-pair encoding, using the tiktoken and tokenizers libraries as references."""

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smogline.llm import plans
from smogline.llm.bpe import (
    SPLIT_PATTERN,
    LruCache,
    TreeEncoder,
    decode_documents,
    encode_documents,
)
from smogline.llm.vocabulary import Vocabulary, resolve_vocabulary_path
from tests.llm.support import (
    as_tuples,
    make_documents,
    random_words,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'sa1.-é漢😀\x00«€",
    "  ",
    "'ll",
    "ing",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=20,
)


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.spellings.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(encoder: TreeEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(resolve_vocabulary_path(plans.RANKS_FILE))


def test_edge_case_texts_match_tiktoken_and_tokenizers(vocabulary):
    tokenizer_path = resolve_vocabulary_path(plans.TOKENIZER_FILE)
    ranks_encoder = TreeEncoder(vocabulary)
    merges_encoder = TreeEncoder(Vocabulary.from_json(tokenizer_path))
    reference = make_tiktoken_encoding(vocabulary)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True

    @settings(deadline=None, max_examples=60)
    @given(TEXTS)
    def assert_encodings_match(texts):
        assert encode(ranks_encoder, texts) == list(
            map(reference.encode_ordinary, texts)
        )
        assert encode(merges_encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize("seed", range(10))
def test_boundary_merges_match_tiktoken_for_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(60)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    vocabulary = Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=length)) for length in range(150)] + [
        "a" * 999,
        "b" + "ab" * 500,
    ]
    assert encode(TreeEncoder(vocabulary), texts) == list(
        map(make_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )


def test_cache_evicts_least_recently_used_entries():
    cache_misses, cache = [], LruCache(limit=30)

    def to_upper(parts: pa.Array) -> pa.Array:
        cache_misses.append(b"".join(parts.to_pylist()))
        return pa.array([part.upper() for part in parts.to_pylist()], pa.binary())

    for letters in (b"a b c", b"d a", b"", b"c b a d"):
        assert (
            cache.through(to_upper, pa.array(letters.split(), pa.binary())).to_pylist()
            == letters.upper().split()
        )
    assert cache_misses == [b"abc", b"d", b"", b"c"]


@pytest.mark.parametrize("memo_bytes", [0, 300, 1 << 20])
def test_cache_state_does_not_affect_token_ids(vocabulary, memo_bytes):
    rng = random.Random(0)
    encoder = TreeEncoder(vocabulary, memo_bytes)
    reference = make_tiktoken_encoding(vocabulary)
    for _ in range(40):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
            for _ in range(rng.randrange(30))
        ]
        for _ in range(2):
            assert encode(encoder, texts) == list(map(reference.encode_ordinary, texts))


def test_encodes_long_run_that_shifts_every_token_boundary(vocabulary):
    first_token, repeated_token, *_ = make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary("x" + "a" * 64)
    assert encode(TreeEncoder(vocabulary), ["x" + "a" * 400_000]) == [
        [first_token] + [repeated_token] * 100_000
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " " + "-" * 20_001),
    ]
    rows += [
        (5, " ".join(random_words(5, 400_000))),
        (6, "".join(random.Random(6).choices("acgt", k=20_000))),
    ]
    reference = make_tiktoken_encoding(vocabulary)
    encoded = encode_documents(
        with_clashing_columns(make_documents(spark, rows)), vocabulary
    )
    assert as_tuples(encoded) == sorted(
        ((doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows),
        key=repr,
    )
    decoded = decode_documents(encoded, vocabulary)
    assert as_tuples(decoded) == sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows), key=repr
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(resolve_vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="256 single bytes"):
        Vocabulary.of({b"a": 0})


def test_sample_corpus_matches_tiktoken(spark, corpus, corpus_rows, vocabulary):
    reference = make_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in corpus_rows:
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, plans.token_round_trip(spark, str(corpus)).collect())
    ) == sorted(expected)
