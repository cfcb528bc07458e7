"""Byte-level BPE vocabularies loaded from tiktoken rank files or JSON tokenizer definitions."""

import base64
import json
import os
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from smogline.llm.batches import lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Vocabularies are broadcast, so their size is capped.
MAX_TOKENS = 1 << 21

_NO_RANK = 1 << 30
_NO_PAIR = -1

# JSON definitions map these bytes to the same code points, and the remaining bytes, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first, as adjacent pairs share a token."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_starts) % 2 == 0]


class Vocabulary(NamedTuple):
    """Tokens indexed by id, and a merge table sorted by pair whose last entry is a sentinel for unmergeable pairs."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    # Whether a split-pattern match that is already in the vocabulary is emitted without applying merges.
    keeps_whole_words: bool

    @classmethod
    def of(
        cls,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[bytes, bytes], int] | None = None,
    ) -> "Vocabulary":
        """Build a vocabulary from token ids and merge ranks.

        Without `merges`, any two tokens that concatenate to a third can merge, using its id as the rank.
        """
        if (
            any(bytes([byte]) not in ids for byte in range(256))
            or max(ids.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs all 256 single bytes, and ids below {MAX_TOKENS}"
            )
        if keeps_whole_words := merges is None:
            merges = {
                (token[:split], token[split:]): rank
                for token, rank in ids.items()
                for split in range(1, len(token))
            }
        merge_table = sorted(
            (ids[left] * MAX_TOKENS + ids[right], rank, ids[left + right])
            for (left, right), rank in merges.items()
            if left in ids and right in ids
        )
        id_to_token = dict(zip(ids.values(), ids))
        token_bytes = pa.array(
            list(map(id_to_token.get, range(max(id_to_token) + 1))), pa.binary()
        )
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        return cls(
            token_bytes,
            byte_ids,
            *map(np.array, zip(*merge_table, (MAX_TOKENS**2, _NO_RANK, 0))),
            keeps_whole_words,
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE definition in the `tokenizers` format. Special tokens are never emitted."""
        definition = json.loads(Path(path).read_bytes())
        model = definition["model"]
        pre_tokenizer = {"use_regex": True} | (definition["pre_tokenizer"] or {})
        unsupported_options = [
            definition["normalizer"],
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(not token["special"] for token in definition["added_tokens"]),
        ]
        is_byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }.items() <= pre_tokenizer.items()
        if "merges" not in model or not is_byte_level or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100
            )
        )
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        return cls.of(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            merges,
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the vocabulary so executors do not need its file. Restore it with `Vocabulary(*result.value)`."""
        return spark.sparkContext.broadcast(tuple(self))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = pa.array(left * MAX_TOKENS + right).dictionary_encode()
        positions = np.searchsorted(
            self.pairs, distinct_keys := pair_keys.dictionary.to_numpy()
        )
        return np.where(self.pairs[positions] == distinct_keys, positions, _NO_PAIR)[
            pair_keys.indices.to_numpy()
        ]

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges within the windows delimited by `offsets` and return a mask of each token's first byte.

        Each iteration merges every window's lowest-ranked pairs from left to right, stopping after the first merge
        that creates a pair with priority over the rest. Even a long run of one byte needs only a few iterations.
        """
        is_token_start = np.ones(len(data), bool)
        starts = np.arange(len(data))
        tokens = self.byte_ids[data]
        pair_ids = self._find(tokens, np.roll(tokens, -1))
        sizes = np.diff(offsets)
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            pair_ids[offsets[1:] - 1] = _NO_PAIR
            ranks = self.ranks[pair_ids]
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), sizes)
            is_active = min_ranks < _NO_RANK
            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            window_ids = np.searchsorted(offsets, positions, side="right") - 1
            merged = self.merged_ids[pair_ids[positions]]
            follows_merge = (np.diff(positions, prepend=-3) == 2) & (
                positions != offsets[window_ids]
            )
            left_pairs = self._find(
                np.where(follows_merge, merged, tokens[positions - 1]), merged
            )
            right_pairs = self._find(merged, tokens.take(positions + 2, mode="wrap"))
            conflict_counts = lengths_to_offsets(
                np.minimum(self.ranks[left_pairs], self.ranks[right_pairs])
                <= ranks[positions]
            )
            can_merge = (
                conflict_counts[:-1]
                == conflict_counts[np.searchsorted(window_ids, window_ids)]
            )

            positions = positions[can_merge]
            tokens[positions], pair_ids[positions] = (
                merged[can_merge],
                right_pairs[can_merge],
            )
            pair_ids[positions - 1 - follows_merge[can_merge]] = left_pairs[can_merge]
            is_token_start[starts[positions + 1]] = is_active[positions + 1] = False
            merge_counts = np.bincount(window_ids[can_merge], minlength=len(sizes))
            remaining = np.flatnonzero(is_active)
            sizes = (sizes - merge_counts)[merge_counts > 0]
            starts = starts[remaining]
            tokens = tokens[remaining]
            pair_ids = pair_ids[remaining]
        return is_token_start
