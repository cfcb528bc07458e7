"""Passage-level deduplication: remove long passages that already occur in an earlier document.

1. Recompression assigns every window of words an anchor: a high-level symbol shared by all identical windows.
   Consecutive windows with the same anchor form a *span*, so only about one row per twenty windows is shuffled.
2. A span whose anchor occurs in no other document is pruned, since none of its windows is a duplicate.
3. A span whose content hash (`name`), which covers all its words, occurs in an earlier document is a full duplicate.
4. Only differing spans that share an anchor, such as at the edges of a duplicate, are compared window by window.

There is no pairwise comparison. Each occurrence is joined only to the minimum id for its hash, which is aggregated
before the shuffle, so a passage found in a third of all documents costs no more than as many distinct passages.
Passages are considered equal if both their 64-bit anchor and their 64-bit content hash match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smogline.algorithms.skew import allow_skew_join
from smogline.functions.expressions import select_with_pushdown_barrier, aliased_columns
from smogline.llm.batches import expand_ranges, slice_batches
from smogline.llm.columns import alias_document_columns
from smogline.llm.recompression import compute_anchors
from smogline.llm.words import Words
from smogline.storage import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 8

# `version` is a hash of the text that distinguishes rows with the same id.
_ROW_KEYS = ["doc_id", "version"]
_SPAN_SCHEMA = (
    "doc_id BIGINT, version INT, start INT, end INT, anchor BIGINT, name BIGINT"
)
_RESULT_COLUMNS = ["kept_text", "n_words", "n_removed", "removed_spans"]
_MAX_WINDOWS_PER_SPAN = 64
_SLICE_BYTES = 1 << 19


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    positions = {"start": starts, "end": ends}
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _ROW_KEYS}
        | {
            name: (position - words.first[rows]).astype(np.int32)
            for name, position in positions.items()
        }
        | {
            "anchor": anchors.view(np.int64),
            "name": words.name(starts, ends).view(np.int64),
        }
    )


def _extract_spans(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"])
        rows, starts = expand_ranges(
            words.first, np.maximum(words.counts - window + 1, 0)
        )
        if not len(starts):
            continue
        anchors = compute_anchors(words, starts, window, anchor_words)
        run_starts = np.flatnonzero(
            np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
        )
        run_lengths = np.diff(run_starts, append=len(starts))
        run_indices, chunk_indices = expand_ranges(
            np.zeros_like(run_starts), -(-run_lengths // _MAX_WINDOWS_PER_SPAN)
        )
        first = run_starts[run_indices] + chunk_indices * _MAX_WINDOWS_PER_SPAN
        last = np.append(first[1:], len(starts)) - 1
        yield _build_span_batch(
            batch,
            words,
            rows[first],
            starts[first],
            starts[last] + window,
            anchors[first],
        )


def _split_spans_into_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        span_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["stretches"]).to_numpy()
        )
        span_starts, span_ends, anchors = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        span_indices, starts = expand_ranges(
            words.first[span_rows] + span_starts, span_ends - span_starts - window + 1
        )
        yield _build_span_batch(
            batch,
            words,
            span_rows[span_indices],
            starts,
            starts + window,
            anchors[span_indices],
        )


def _find_shared_keys(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the values of `keys` that occur in multiple documents, with the minimum `doc_id` as `origin`."""
    doc_id_bounds = spans.groupBy(*keys).agg(
        *aliased_columns(origin="min(doc_id)", latest="max(doc_id)")
    )
    return allow_skew_join(doc_id_bounds.where("origin < latest").drop("latest"))


def _join_to_texts(texts: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Join on the row keys. The join is null-safe so no filter is pushed into `texts` and its shuffle can be reused."""
    matches = matches.withColumnsRenamed({name: f"found_{name}" for name in _ROW_KEYS})
    return texts.join(
        matches,
        [texts[name].eqNullSafe(matches[f"found_{name}"]) for name in _ROW_KEYS],
        how,
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return word ranges that together cover exactly the duplicate windows. A range that starts later also ends later."""
    extract_spans = partial(_extract_spans, window=window, anchor_words=anchor_words)
    spans = materialize(
        texts.where("doc_id IS NOT NULL")
        .select(*_ROW_KEYS, "text")
        .mapInArrow(extract_spans, _SPAN_SCHEMA)
    )
    candidates = materialize(
        spans.join(_find_shared_keys(spans, "anchor"), "anchor", "semi")
    )
    with_origin = materialize(
        candidates.join(
            _find_shared_keys(candidates, "anchor", "name"), ["anchor", "name"], "left"
        )
    )

    originals = with_origin.where("origin IS NULL OR origin = doc_id")
    unresolved = originals.join(
        _find_shared_keys(originals, "anchor"), "anchor", "semi"
    )
    spans_per_text = unresolved.groupBy(*_ROW_KEYS).agg(
        *aliased_columns(stretches="collect_set(struct(start, end, anchor))")
    )
    texts_to_check = _join_to_texts(texts, spans_per_text, "inner").select(
        *_ROW_KEYS, "text", "stretches"
    )
    windows = texts_to_check.mapInArrow(
        partial(_split_spans_into_windows, window=window), _SPAN_SCHEMA
    )
    matched_windows = windows.join(
        _find_shared_keys(windows, "anchor", "name"), ["anchor", "name"]
    )
    return (
        with_origin.unionByName(matched_windows)
        .where("origin < doc_id")
        .select(*_ROW_KEYS, "start", "end")
    )


# Merge the sorted `ranges` where they overlap or touch. A merged span starts after a gap and ends before the next.
_MERGED_RANGES_EXPR = """zip_with(
    filter(ranges, (this, i) -> i = 0 OR ranges[i - 1].end < this.start),
    filter(ranges, (this, i) -> i = size(ranges) - 1 OR this.end < ranges[i + 1].start),
    (opening, closing) -> struct(opening.start AS start, closing.end AS end))"""

_REMAINING_TEXT_EXPR = """array_join(flatten(zip_with(
    array_prepend(spans.end, 0), array_append(spans.start, size(words)),
    (low, high) -> slice(words, low + 1, high - low))), '')"""


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. All windows are matched against the original input.
    Every row of `docs` is returned with these columns added, replacing any with the same names:

    - `kept_text`: the remaining words, each with its trailing whitespace. A text without duplicates is unchanged.
    - `n_words` and `n_removed`: the original and removed word counts.
    - `removed_spans`: the `start` and exclusive `end` of each removed passage, as zero-based word offsets.

    A null text stays null and has no words. Rows with a null id are excluded from matching. Rows with the same id
    are each evaluated on their own text and are not compared with each other. Texts are never truncated, and empty
    input gives empty output. `anchor_words` affects only performance: longer anchors match by chance less often,
    but each covers fewer windows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.drop(*_RESULT_COLUMNS)
    aliased_docs = alias_document_columns(docs)
    columns = aliased_docs.columns
    texts = aliased_docs.select("*", *aliased_columns(version="hash(text)"))

    ranges = _find_repeated_ranges(texts, window, anchor_words)
    ranges_per_text = ranges.groupBy(*_ROW_KEYS).agg(
        *aliased_columns(ranges="sort_array(collect_set(struct(start, end)))")
    )
    with_spans = _join_to_texts(
        texts,
        ranges_per_text.select(*_ROW_KEYS, *aliased_columns(spans=_MERGED_RANGES_EXPR)),
        "left",
    )
    words_expr = r"if(spans IS NULL, NULL, regexp_extract_all(text, r'\S+\s*', 0))"
    output_columns = aliased_columns(
        kept_text=f"if(spans IS NULL, text, {_REMAINING_TEXT_EXPR})",
        n_words=r"bigint(regexp_count(coalesce(text, ''), r'\S+'))",
        n_removed="coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0L)",
        removed_spans="coalesce(spans, array())",
    )
    with_words = select_with_pushdown_barrier(
        with_spans, [*columns, "spans"], words=words_expr
    )
    return with_words.select(*columns, *output_columns).toDF(
        *docs.columns, *_RESULT_COLUMNS
    )
