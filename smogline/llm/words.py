"""Whitespace tokenisation for batches of texts, with word-span hashes that are deterministic across tasks."""

import numpy as np
import pyarrow as pa
import xxhash

from smogline.llm.batches import binary_array, lengths_to_offsets, to_byte_buffers

# The SplitMix64 increment and multipliers. The increment is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words of a batch of texts, flattened into one sequence. Delimiters are spaces and U+0009 to U+000D.

    Text `i` has `counts[i]` words starting at position `first[i]`, and `hashes` holds one hash per word.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffers(texts)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

        encoded = binary_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[encoded.indices.to_numpy()]

        self._sums = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, len(starts)), out=self._sums[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(starts) + 1)

    def name(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash for each span of words. The hash depends only on the words, not the span's offset."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
