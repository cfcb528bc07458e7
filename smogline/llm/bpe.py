"""Byte-level byte-pair encoding (BPE), implemented as a binary tree reduction.

Encodings form a monoid: combining the encodings of two byte strings gives the encoding of their concatenation. This
relies on one property: a token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens, because the first merge across any boundary would also occur in that isolated
pair. So if re-encoding a window around the boundary leaves its outermost tokens unchanged, every adjacent pair is
valid and nothing outside the window can change.

The trees of all words in a batch are reduced together, level by level, using vectorised operations. Only the windows
are encoded from individual bytes, and they are short and repeat far more often than words.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from smogline.llm.batches import (
    binary_array,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    to_byte_buffers,
    slice_batches,
)
from smogline.llm.columns import select_clean_texts
from smogline.llm.vocabulary import Vocabulary

# The pre-tokenisation pattern that byte-level vocabularies are trained with. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_DTYPE = np.dtype("<u4")

# Each distinct word is looked up once per slice, so use larger slices than the default.
ENCODING_SLICE_BYTES = 2 << 20

# Size limit for each of an encoder's two caches (text chunks and words), which persist across slices.
CACHE_BYTES = 12 << 20

# Lookup table for the UTF-8 lead bytes of all characters that may count as whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_LEAF_BYTES = 4


def _chunk_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that directly precede a word in the same text.

    The split pattern always starts a match there, and handles the preceding bytes as if they ended the text.
    """
    mask = np.zeros(len(data) + 1, bool)
    separator_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    mask[separator_positions] = ~_IS_WHITESPACE_LEAD_BYTE[data[separator_positions + 1]]
    mask[offsets - 1] = False
    return mask


def _map_distinct_chunks(
    data: np.ndarray,
    chunk_offsets: np.ndarray,
    offsets: np.ndarray,
    transform: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Transform each distinct chunk of `data` once, and concatenate the results within each range of `offsets`."""
    chunks = binary_array(data, chunk_offsets).dictionary_encode()
    results, result_offsets = to_byte_buffers(
        transform(chunks.dictionary).take(chunks.indices)
    )
    return binary_array(
        results, result_offsets[np.searchsorted(chunk_offsets, offsets)]
    )


class LruCache:
    """An LRU cache of binary keys and values, capped at `limit` bytes."""

    _OFFSET_BYTES = 8

    def __init__(self, limit: int):
        self._limit = limit
        self._parts = self._results = pa.array([], pa.binary())

    def through(
        self, transform: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Return the value for each of the distinct `keys`, passing only cache misses to `transform`."""
        key_indices = pc.index_in(self._parts, keys)
        result_indices = np.full(len(keys), -1)
        result_indices[key_indices.drop_null().to_numpy()] = np.flatnonzero(
            key_indices.is_valid()
        )
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._parts) + np.arange(len(misses))
        results = pa.concat_arrays([self._results, transform(keys.take(misses))]).take(
            result_indices
        )

        is_unused = key_indices.is_null()
        keys_by_recency = pa.concat_arrays([keys, self._parts.filter(is_unused)])
        results_by_recency = pa.concat_arrays(
            [results, self._results.filter(is_unused)]
        )
        entry_sizes = pc.add(
            pc.binary_length(keys_by_recency), pc.binary_length(results_by_recency)
        ).to_numpy()
        num_retained = np.searchsorted(
            np.cumsum(entry_sizes + self._OFFSET_BYTES), self._limit, side="right"
        )
        self._parts, self._results = (
            keys_by_recency[:num_retained],
            results_by_recency[:num_retained],
        )
        return results


class TreeEncoder:
    """Encodes and decodes batches of texts within one task. `cache_bytes` affects performance only."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES):
        self._vocabulary = vocabulary
        self._spellings = vocabulary.spellings
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._chunks = LruCache(cache_bytes)
        self._words = LruCache(cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Repeated words are encoded only once."""
        data, offsets = to_byte_buffers(texts)
        is_chunk_start = _chunk_start_mask(data, offsets)
        is_chunk_start[offsets] = True
        encode_chunks = partial(self._chunks.through, self._encode_chunks)
        id_bytes, byte_offsets = to_byte_buffers(
            _map_distinct_chunks(
                data, np.flatnonzero(is_chunk_start), offsets, encode_chunks
            )
        )
        return id_bytes.view(TOKEN_DTYPE), byte_offsets // TOKEN_DTYPE.itemsize

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Tokens are contiguous, so each result is a slice of one buffer."""
        tokens = self._spellings.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("some ids are null or not in the vocabulary")
        data, token_offsets = to_byte_buffers(tokens)
        return binary_array(
            data,
            token_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(chunks)
        is_run_start = ~_chunk_start_mask(data, offsets)[offsets] | (offsets == 0)
        runs = (
            binary_array(data, offsets[is_run_start])
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        _, word_offsets = to_byte_buffers(
            pa.array(list(chain.from_iterable(map(self._split, runs))), pa.string())
        )
        return _map_distinct_chunks(
            data,
            word_offsets,
            offsets,
            partial(self._words.through, self._encode_words),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        is_token_start = self._reduce(data, offsets)
        if self._vocabulary.keeps_whole_words:
            in_vocab_indices = np.flatnonzero(pc.is_in(words, self._spellings))
            is_token_start[
                expand_ranges(
                    offsets[in_vocab_indices] + 1,
                    np.diff(offsets)[in_vocab_indices] - 1,
                )[1]
            ] = False
        token_offsets = np.flatnonzero(is_token_start)
        ids = (
            pc.index_in(binary_array(data, token_offsets), self._spellings)
            .to_numpy()
            .astype(TOKEN_DTYPE)
        )
        return binary_array(
            ids.view(np.uint8),
            np.searchsorted(token_offsets, offsets) * TOKEN_DTYPE.itemsize,
        )

    def _reduce(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token-start mask for the words at `offsets`, reducing bottom-up from leaves of a few bytes."""
        is_token_start = np.ones(len(data) + 1, bool)
        lengths = np.diff(offsets)
        word_idx, leaf_idx = expand_ranges(
            np.zeros_like(lengths), -(-lengths // _LEAF_BYTES)
        )
        leaf_starts = offsets[word_idx] + leaf_idx * _LEAF_BYTES
        self._rewrite(
            data,
            is_token_start,
            leaf_starts,
            np.minimum(leaf_starts + _LEAF_BYTES, offsets[word_idx + 1]),
        )
        child_size = _LEAF_BYTES
        pending = np.flatnonzero(lengths > _LEAF_BYTES)
        while len(pending):
            word_idx, node_idx = expand_ranges(
                np.zeros_like(pending),
                (lengths[pending] + child_size - 1) // (2 * child_size),
            )
            splits = offsets[pending[word_idx]] + (2 * node_idx + 1) * child_size
            self._join(
                data,
                is_token_start,
                splits - child_size,
                splits,
                np.minimum(splits + child_size, offsets[pending[word_idx] + 1]),
            )
            child_size *= 2
            pending = pending[lengths[pending] > child_size]
        return is_token_start

    def _join(
        self,
        data: np.ndarray,
        is_token_start: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Merge the encodings around each split point, doubling the window on each side whose outer token changed."""
        token_offsets = np.flatnonzero(is_token_start)
        first, split_idx, last = (
            np.searchsorted(token_offsets, positions)
            for positions in (starts, splits, ends)
        )
        left, right = split_idx - 1, split_idx + 1
        while len(split_idx):
            head_length, tail_length = self._rewrite(
                data, is_token_start, token_offsets[left], token_offsets[right]
            )
            expand_left = (left > first) & (
                head_length != token_offsets[left + 1] - token_offsets[left]
            )
            expand_right = (right < last) & (
                tail_length != token_offsets[right] - token_offsets[right - 1]
            )
            left = np.maximum(left - expand_left * (split_idx - left), first)
            right = np.minimum(right + expand_right * (right - split_idx), last)
            pending = np.flatnonzero(expand_left | expand_right)
            first, left, split_idx, right, last = (
                indices[pending] for indices in (first, left, split_idx, right, last)
            )

    def _rewrite(
        self,
        data: np.ndarray,
        is_token_start: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode each window from individual bytes, and return the lengths of its first and last tokens."""
        _, positions = expand_ranges(starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)
        mask, _ = to_byte_buffers(
            _map_distinct_chunks(
                data[positions], offsets, offsets[[0, -1]], self._mark_windows
            )
        )
        is_token_start[positions] = mask = mask.view(bool)
        token_offsets = np.append(np.flatnonzero(mask), len(mask))
        token_lengths = np.diff(token_offsets)
        window_bounds = np.searchsorted(token_offsets, offsets)
        return token_lengths[window_bounds[:-1]], token_lengths[window_bounds[1:] - 1]

    def _mark_windows(self, windows: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(windows)
        return binary_array(
            self._vocabulary.merge(data, offsets).view(np.uint8), offsets
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], sent: Broadcast, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    encoder = TreeEncoder(Vocabulary(*sent.value))
    for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": list_array(token_ids.view(np.int32), offsets),
        }
        if round_trip:
            columns["decoded"] = encoder.decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = TreeEncoder(Vocabulary(*sent.value))
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": encoder.decode(batch["ids"])}
        )


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row's full `text`, returning `doc_id` and token `ids`. `round_trip` adds their `decoded` bytes.

    No special tokens are used. Null and empty texts yield no ids. Rows are independent, so null document ids and
    duplicate rows are preserved, and empty input gives empty output. Other columns are ignored. No shuffle is needed.
    """
    encode = partial(
        _encode_batches,
        sent=vocabulary.broadcast(docs_df.sparkSession),
        round_trip=round_trip,
    )
    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded BINARY" if round_trip else ""
    )
    return select_clean_texts(docs_df).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`. Null lists count as empty; unknown ids fail the job."""
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS ARRAY<INT>) AS ids"
    )
    decode = partial(
        _decode_batches, sent=vocabulary.broadcast(encoded_df.sparkSession)
    )
    return ids_df.mapInArrow(decode, "doc_id BIGINT, decoded BINARY")
