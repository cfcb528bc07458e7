"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

A rolling hash is computed for each n-gram of `ngram_size` words. Each sliding window of `window` hashes contributes
its minimum hash and that hash's position, taking the rightmost on ties. Texts that share `ngram_size + window - 1`
consecutive words are guaranteed to share a selected hash in that passage. Matches shorter than `ngram_size` words
are ignored.

All computation is row-local, so fingerprinting needs no shuffle and no Python worker.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_sort,
    array_union,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

GRAM_WORDS = 5
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def gram_hashes(text: Column, ngram_size: int = GRAM_WORDS) -> Column:
    """Hash each n-gram of `ngram_size` words, ignoring case and whitespace. A shorter text is padded to one n-gram.

    The rolling hash is H' = (H << 1) ^ incoming ^ (outgoing << ngram_size). An array function cannot access its
    previous result, so the recurrence is unrolled into its `ngram_size` terms.
    """
    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")

    def pad_hashes(hashes: Column) -> Column:
        padding = when(size(hashes) > 0, ngram_size - size(hashes)).otherwise(0)
        return when(
            padding > 0, concat(hashes, array_repeat(lit(0).cast("bigint"), padding))
        ).otherwise(hashes)

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_ngram(last_hash: Column, start: Column) -> Column:
            shifted = (
                shiftleft(hashes[start + (ngram_size - 1 - lag)], lag)
                for lag in range(1, ngram_size)
            )
            return reduce(Column.bitwiseXOR, shifted, last_hash)

        return transform(F.slice(hashes, ngram_size, size(hashes)), hash_ngram)

    return _let(
        _let(transform(words, lambda word: xxhash64(word)), pad_hashes),
        compute_rolling_hashes,
    )


def winnow(hashes: Column, window: int = WINDOW) -> Column:
    """Return the `position` and `hash` of each window's rightmost minimum, deduplicated by position.

    An array shorter than `window` is treated as one window. The minima for windows of 2, 4, 8... hashes are derived
    from two overlapping or adjacent smaller windows, so this takes log2(`window`) passes.
    """

    def select_minima(values: Column) -> Column:
        def widen_windows(min_positions: Column, step: int) -> Column:
            def merge_minima(candidates: Column) -> Column:
                offset = least(lit(step), size(candidates) - 1)
                count = size(candidates) - offset
                left = F.slice(candidates, 1, count)
                right = F.slice(candidates, offset + 1, count)
                return zip_with(
                    left,
                    right,
                    lambda a, b: when(values[b] <= values[a], b).otherwise(a),
                )

            return _let(min_positions, merge_minima)

        steps = [
            min(1 << level, window - (1 << level))
            for level in range((window - 1).bit_length())
        ]
        positions = array_distinct(
            reduce(widen_windows, steps, sequence(lit(0), size(values) - 1))
        )
        entries = transform(
            positions,
            lambda pos: struct(pos.alias("position"), values[pos].alias("hash")),
        )
        return when(size(values) > 0, entries).otherwise(array())

    return _let(hashes, select_minima)


def fingerprint(
    text: Column, ngram_size: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Return the full text's selected hashes in order, with their word offsets. Blank text gives an empty array."""
    if min(ngram_size, window) < 1 or ngram_size > 32:
        raise ValueError("the window must be positive, and a gram 1 to 32 words long")
    return winnow(gram_hashes(text, ngram_size), window)


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    intersection_size, union_size = (
        size(set_op(a["hash"], b["hash"])) for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matches(a: Column, b: Column) -> Column:
    """Return each `position` in `a` whose hash is also in `b`, with its first position in `b` as `other_position`."""
    sorted_entries = array_sort(
        arrays_zip(b["hash"].alias("hash"), b["position"].alias("position"))
    )

    def deduplicate_by_hash(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: (i == 0) | (get(entries, i - 1)["hash"] != entry["hash"]),
        )

    def match_positions(lookup: Column) -> Column:
        pairs = transform(
            a,
            lambda entry: struct(
                entry["position"], lookup[entry["hash"]].alias("other_position")
            ),
        )
        return F.filter(pairs, lambda pair: pair["other_position"].isNotNull())

    return _let(
        map_from_entries(_let(sorted_entries, deduplicate_by_hash)), match_positions
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated `position:HASH` pairs in hexadecimal."""
    return array_join(
        transform(
            entries,
            lambda entry: concat_ws(":", *map(F.hex, (entry.position, entry.hash))),
        ),
        " ",
    )


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full `text`.

    Null, empty and blank texts have an empty fingerprint. Rows are processed independently, so null ids and
    duplicates are preserved, and empty input gives empty output. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        fingerprint(docs["text"].cast("string"), ngram_size, window).alias(
            "fingerprint"
        ),
    )
