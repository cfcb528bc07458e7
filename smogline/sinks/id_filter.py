"""A Bloom filter over stored message ids that rules out nearly all new ids without scanning the stored ones."""

from pyspark.sql import DataFrame, SparkSession

from smogline.functions.expressions import sql_list, aliased_columns
from smogline.sinks.versioned import VersionedTable


class StoredIdFilter:
    """A split-block Bloom filter over message ids, stored as a table with one row per block.

    An id sets one bit in each of the eight words of its block. At 32 ids per block, the filter uses 2.25 bytes
    per id and has a false positive rate of about 1 in 1,000. It is built by an aggregation and probed by a join,
    so it never has to fit on a single node.
    """

    IDS_PER_BLOCK = 32
    _WORDS = {
        f"word{index}": f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))"
        for index in range(8)
    }
    _ALL_SET = " AND ".join(f"({name} & {mask}) != 0" for name, mask in _WORDS.items())

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            sql_list(f"{name} BIGINT" for name in ("block", *self._WORDS)),
            grace=1,
        )

    @staticmethod
    def _hashed(df: DataFrame, num_blocks: int) -> DataFrame:
        return df.select(
            "*",
            *aliased_columns(
                block=f"pmod(xxhash64(message_id), {num_blocks})",
                _bits="xxhash64(1, message_id)",
            ),
        )

    def _bits(self, df: DataFrame, num_blocks: int) -> DataFrame:
        # In a large filter a task's ids rarely share a block, so shuffle one hash per id instead of eight words.
        hashes = (
            self._hashed(df.select("message_id"), num_blocks)
            .select("block", "_bits")
            .repartition("block")
        )
        return self._folded(hashes.select("block", *aliased_columns(**self._WORDS)))

    def _folded(self, bits_df: DataFrame) -> DataFrame:
        return bits_df.groupBy("block").agg(
            *aliased_columns(**{name: f"bit_or({name})" for name in self._WORDS})
        )

    def build(self, stored_df: DataFrame, growth: int = 1) -> None:
        """Build the filter from the ids in `stored_df`, replacing any existing one, sized for `growth` times as many ids."""
        num_ids = stored_df.count()
        num_blocks = growth * num_ids // self.IDS_PER_BLOCK + 1
        self.table.replace(
            self._bits(stored_df, num_blocks),
            blocks=num_blocks,
            room=num_blocks * self.IDS_PER_BLOCK - num_ids,
        )

    def extend(self, new_df: DataFrame, existing_df: DataFrame) -> None:
        """Add the ids in `new_df`. `existing_df` is read only if the filter is full or does not exist.

        In that case the filter is rebuilt for twice the total id count, so each id is read about twice, amortized.
        """
        metadata = self.table.notes()
        if (
            "room" in metadata
            and (remaining_capacity := metadata["room"] - new_df.count()) >= 0
        ):
            bits_df = self._folded(
                self.table.read().union(self._bits(new_df, metadata["blocks"]))
            )
            self.table.replace(
                bits_df, blocks=metadata["blocks"], room=remaining_capacity
            )
        else:
            self.build(
                existing_df.select("message_id").union(new_df.select("message_id")),
                growth=2,
            )

    def screen(self, messages: DataFrame) -> DataFrame:
        """Add a `maybe_stored` column, which has no false negatives for ids in the filter."""
        joined_df = self._hashed(messages, self.table.notes()["blocks"]).join(
            self.table.read(), "block", "left"
        )
        return joined_df.select(
            *messages.columns,
            *aliased_columns(maybe_stored=f"({self._ALL_SET}) IS TRUE"),
        )

    def suspects(self, messages: DataFrame) -> DataFrame:
        """Return the `message_id` of each message that may be stored, or all ids if the filter has not been built.

        Unlike `screen`, this lets Spark broadcast a small batch instead of shuffling the filter.
        """
        ids = messages.select("message_id")
        if not (num_blocks := self.table.notes().get("blocks")):
            return ids
        return (
            self.table.read()
            .join(self._hashed(ids, num_blocks), "block")
            .where(self._ALL_SET)
            .select("message_id")
        )
