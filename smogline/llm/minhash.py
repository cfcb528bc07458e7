"""b-bit MinHash (Li and König, 2010): shingle sets, LSH band keys and bit-packed signatures."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smogline.llm.batches import expand_ranges, lengths_to_offsets
from smogline.llm.words import Words, mix64

# Probability that signature screening rejects a pair exactly at the similarity threshold before it is verified.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Each set has `bands` * `rows` MinHash values. Two sets are a candidate pair if all values in any band match. With
    the defaults, the false negative rate is 5e-6 at the threshold and 5e-8 at 80% similarity. The signature stores
    only the low `bits` bits of each value: 64 bytes instead of 512.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("percent must be 1 to 100, and all sizes positive")
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature must fill whole 64-bit words"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

        A text with fewer than `shingle_words` words yields one shingle, and a text with no words yields none.
        """
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        text_indices, starts = expand_ranges(words.first, counts)
        shingle_hashes = words.name(starts, starts + widths[text_indices])
        sorted_hashes = (
            np.sort(shingle_hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute band keys and packed signatures, one row per set. Rows for empty sets are not meaningful."""
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[non_empty]
        salts = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        min_hashes = np.zeros((len(shingle_sets), self.minima), np.uint64)
        permuted = np.empty_like(values)
        for column, multiplier in enumerate(salts.astype(np.uint32) | 1):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )

        band_keys = salts[: self.bands]
        for row in range(self.rows):
            band_keys = mix64(band_keys ^ min_hashes[:, row :: self.rows])
        bit_fields = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return band_keys.view(np.int64), signatures.view(np.int64)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(a[np.searchsorted(a[:-1], b)] == b)
        return 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )

    @property
    def _low_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of each field in a signature word."""
        return int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).view(
                np.int64
            )
        )

    @property
    def _differences_if_unrelated(self) -> float:
        """The expected mismatch count for disjoint sets, which corrects the estimate for random low-bit collisions."""
        return self.minima * (1 - 2.0**-self.bits)

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the signatures in `a` and those in `b`."""
        mismatches = np.zeros((len(a), len(b)), np.int32)
        for word in range(a.shape[1]):
            diff_bits = a[:, word, None] ^ b[:, word]
            for log_shift in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> (1 << log_shift)
            mismatches += np.bitwise_count((diff_bits & self._low_bits).view(np.uint64))
        return 1 - mismatches / self._differences_if_unrelated

    def estimate_sql(self, a: str, b: str) -> str:
        """Build the SQL equivalent of `estimate` for two signature columns."""
        diff_bits = " | ".join(
            f"shiftright(x ^ y, {shift})" for shift in range(self.bits)
        )
        word_mismatches = f"zip_with({a}, {b}, (x, y) -> bit_count(({diff_bits}) & {self._low_bits}L))"
        return f"(1 - aggregate({word_mismatches}, 0, (total, n) -> total + n) / {self._differences_if_unrelated}D)"

    def least_estimate(self) -> float:
        """Return the minimum estimate for a pair to be verified, from the binomial distribution of field mismatches."""
        n = self.minima
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(n + 1)
        )
        max_mismatches = sum(prob < 1 - _SCREENING_FALSE_NEGATIVE_RATE for prob in cdf)
        return 1 - (max_mismatches + 0.5) / self._differences_if_unrelated
