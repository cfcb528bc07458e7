"""Recompression (Jeż, 2015): parse texts so that identical passages get the same symbols, except at their edges.

Every word starts as a symbol. Each round has two steps: run compression merges a run of equal symbols, and pair
compression merges a "left" symbol with a following "right" symbol. A symbol's name is a hash of its words, and one
bit of that hash makes it left or right in each round. All tasks therefore agree on both without coordination.

The *interior* of a passage is the range of symbols that do not depend on the surrounding context. It starts as the
whole passage, and each step drops a boundary symbol if it could have merged with a symbol outside.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from smogline.llm.words import Words

# Each round uses a different hash bit to assign left and right. Interiors rarely last more than ten rounds.
_ROUNDS = 32


class Step(NamedTuple):
    """The merge decisions of one compression step over n symbols."""

    # For each of the n - 1 adjacent pairs, whether it is merged.
    joins: np.ndarray
    # For each symbol, whether it could have merged with a different preceding or following neighbour.
    open_before: np.ndarray
    open_after: np.ndarray


def _compress_runs(
    words: Words, cuts: np.ndarray, names: np.ndarray, level: int
) -> Step:
    """Plan the merges for runs of equal symbols.

    After the first round, the word adjacent to an interior belongs to the same passage and usually rules out a run.
    """
    open_before, open_after = np.ones((2, len(names)), bool)
    if level:
        heads = words.hashes[cuts[:-1]]
        tails = words.hashes[cuts[1:] - 1]
        open_before[1:], open_after[:-1] = (
            tails[1:] == tails[:-1],
            heads[1:] == heads[:-1],
        )
    return Step(names[1:] == names[:-1], open_before, open_after)


def _compress_pairs(
    words: Words, cuts: np.ndarray, names: np.ndarray, level: int
) -> Step:
    is_left = (names & np.uint64(1 << level)) != 0
    return Step(is_left[:-1] & ~is_left[1:], ~is_left, is_left)


def iter_rounds(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each round's symbol boundaries (as word positions), symbol hashes, and two symbol index maps.

    The maps translate an interior's start and end indices from before the round to after it.
    """
    cuts = np.arange(len(words.hashes) + 1)
    symbol_hashes = words.name(cuts[:-1], cuts[1:])
    for level in range(_ROUNDS):
        start_map = end_map = slice(None)
        for compress in (_compress_runs, _compress_pairs):
            step = compress(words, cuts, symbol_hashes, level)
            keep_mask = np.concatenate([[True], ~step.joins, [True]])
            rank = np.cumsum(keep_mask) - 1
            start_map = (rank + np.append(step.open_before, False))[start_map]
            end_map = (rank - (keep_mask & np.append(False, step.open_after)))[end_map]
            cuts = cuts[np.flatnonzero(keep_mask)]
            symbol_hashes = words.name(cuts[:-1], cuts[1:])
        yield cuts, symbol_hashes, start_map, end_map


def compute_anchors(
    words: Words, starts: np.ndarray, window: int, anchor_words: int
) -> np.ndarray:
    """Return the anchor of each passage of `window` words at `starts`. Identical passages always get the same anchor.

    The anchor is the first symbol of at least `anchor_words` words to form in the interior, with ties broken by the
    smallest hash. Adjacent passages usually share it. If the interior becomes empty first, as in highly repetitive
    text, the anchor falls back to the minimum hash of any `anchor_words` consecutive words in the passage.
    """
    anchors = np.zeros(len(starts), np.uint64)
    unanchored = np.ones(len(starts), bool)
    pending = np.arange(len(starts))
    low = starts
    high = starts + window
    for cuts, symbol_hashes, start_map, end_map in (
        iter_rounds(words) if len(starts) else ()
    ):
        low, high = start_map[low], end_map[high]
        is_long = np.diff(cuts) >= anchor_words
        long_prefix_counts, long_hashes = (
            np.append(0, np.cumsum(is_long)),
            symbol_hashes[is_long],
        )
        first, stop = long_prefix_counts[low], long_prefix_counts[high]
        found = first < stop
        if found.any():
            first, last = first[found], stop[found] - 1
            candidates = [
                long_hashes[np.minimum(first + offset, last)]
                for offset in range((last - first).max() + 1)
            ]
            anchors[pending[found]], unanchored[pending[found]] = (
                np.minimum.reduce(candidates),
                False,
            )
        active = ~found & (low < high)
        if not active.any():
            break
        pending = pending[active]
        low = low[active]
        high = high[active]
    fallback_starts = starts[unanchored]
    width = min(anchor_words, window)
    ngram_hashes = (
        words.name(fallback_starts + shift, fallback_starts + shift + width)
        for shift in range(window - width + 1)
    )
    anchors[unanchored] = reduce(np.minimum, ngram_hashes)
    return anchors
