"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

`split_into_pieces` splits only documents that exceed the sequence capacity, `pack_pieces` assigns each piece to a
sequence, and `assemble_sequences` concatenates and pads them. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column, which a data loader can map directly into an array.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from smogline.algorithms.skew import min_task_count
from smogline.functions.expressions import identifier, aliased_columns
from smogline.llm.batches import (
    binary_array,
    expand_ranges,
    lengths_to_offsets,
    slice_batches,
)
from smogline.llm.bpe import ENCODING_SLICE_BYTES, TOKEN_DTYPE, TreeEncoder
from smogline.llm.columns import select_clean_texts
from smogline.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1

# Pools larger than this give a negligible further reduction in padding.
DOCUMENTS_PER_POOL = 16_384

_PLACEMENT_SCHEMA = StructType().add("sequence_id", "long").add("offset", "long")


class OpenSequences:
    """A segment tree of partially filled sequences, indexed by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and the piece's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._most_room[1] < length:
            sequence, remaining = self._opened, self._capacity
            self._opened += 1
        else:
            remaining = self._tightest(length)
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _tokenise_and_split_batches(
    batches: Iterator[pa.RecordBatch], sent: Broadcast, capacity: int, separator_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = TreeEncoder(Vocabulary(*sent.value))
    for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        doc_tokens = np.diff(offsets) + 1
        rows, piece_indices = expand_ranges(
            np.zeros_like(doc_tokens), -(-doc_tokens // capacity)
        )
        starts = piece_indices * capacity
        lengths = np.minimum(doc_tokens[rows] - starts, capacity)
        pieces = binary_array(
            ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        )
        columns = [
            batch["doc_id"].take(rows),
            starts,
            lengths,
            doc_tokens[rows],
            pieces,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise each `text` in full, append the separator, and split into pieces of `capacity` tokens plus a remainder.

    Each piece has `doc_id`, its `start` and `length` in tokens, the document's total `doc_tokens`, and its `ids`.
    Special-token strings are encoded as ordinary text. A null or empty text yields one piece with only the separator.
    Rows with null or duplicate ids are processed normally. Other columns are ignored; empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    split_batches = partial(
        _tokenise_and_split_batches,
        sent=vocabulary.broadcast(docs.sparkSession),
        capacity=capacity,
        separator_id=separator_id,
    )
    return select_clean_texts(docs).mapInArrow(
        split_batches,
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, pools: int
) -> Iterator[pa.RecordBatch]:
    current_pool, sequences = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        for row, (pool, length) in enumerate(
            zip(*(batch[name].to_numpy().tolist() for name in ("pool", "length")))
        ):
            if pool != current_pool:
                current_pool = pool
                sequences = OpenSequences(capacity)
            sequence, offset = sequences.place(length)
            placements[:, row] = sequence * pools + pool, offset
        yield pa.record_batch(
            [*batch.columns, *placements],
            names=[*batch.schema.names, *_PLACEMENT_SCHEMA.names],
        )


def pool_count(docs: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL) -> int:
    """Return the number of packing pools to use for `docs`."""
    return max(1, math.ceil(docs.count() / documents_per_pool))


def pack_pieces(
    pieces: DataFrame, pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's `pool`, `sequence_id` and `offset` in the sequence, replacing any columns with those names.

    Pieces are hash-partitioned into pools on the whole row, regardless of source or length. Each pool is sorted by
    descending `length`, with the row hash as tiebreaker, so the result does not depend on the input partitioning.
    Each task then streams its pieces, tracking only the remaining capacity of the pool's open sequences.
    """
    pieces = pieces.drop("pool", *_PLACEMENT_SCHEMA.names)
    row_hash = xxhash64(*map(identifier, pieces.columns))
    pooled = pieces.withColumn("pool", pmod(row_hash, lit(pools)))
    partitioned = pooled.repartitionById(
        min(pools, min_task_count(pieces)), col("pool").cast("int")
    )
    ordered = partitioned.sortWithinPartitions("pool", desc("length"), row_hash)
    return ordered.mapInArrow(
        partial(_pack_batches, capacity=capacity, pools=pools),
        StructType([*pooled.schema, *_PLACEMENT_SCHEMA]),
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, padded `ids`, and the start `offsets` of its pieces.

    A sequence whose length is a power of two is left unpadded so it can be batched with others of the same length.
    """
    grouped = packed_pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, ids)))",
        )
    )
    ids_expr = "aggregate(pieces, X'', (head, piece) -> concat(head, piece.ids))"
    size_expr = f"int({TOKEN_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {capacity:d}))"
    padding_hex = np.array(padding_id, TOKEN_DTYPE).tobytes().hex()
    output_columns = aliased_columns(
        ids=f"rpad({ids_expr}, {size_expr}, X'{padding_hex}')", offsets="pieces.offset"
    )
    return grouped.select("sequence_id", "n_tokens", *output_columns)
