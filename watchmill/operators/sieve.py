"""Bloom filter pre-filtering that keeps non-matching rows out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, getbit, shiftrightunsigned, xxhash64

from watchmill.functions.expressions import any_of, bitmask_agg, null_to_zero
from watchmill.operators.lookup import Lookup
from watchmill.workspace import materialize

_WORD_COLUMNS = ("_bits0", "_bits1", "_bits2", "_bits3")
_KEYS_PER_BLOCK = 16
_MAX_BLOCKS = 1 << 20


class KeyBloomFilter:
    """A split-block Bloom filter of a table's keys: each key sets a bit in every word of one block.

    The filter is broadcast and holds at most 32 MB of bits. The false positive rate is about 1 in
    300 for up to 16 million keys and rises beyond that. There are never false negatives.
    """

    def __init__(self, table: Lookup) -> None:
        self._key = table.key
        num_blocks = min(table.row_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        self._block = (
            shiftrightunsigned(xxhash64(self._key), 6 * len(_WORD_COLUMNS)) % num_blocks
        )
        bitmasks = [bitmask_agg(self._bit(word)).alias(word) for word in _WORD_COLUMNS]
        self._filter = materialize(
            table.rows.groupBy(self._block.alias("_block")).agg(*bitmasks)
        )

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches, without a shuffle.

        The key column must have the same name and type as in the table. Null keys never match.
        """
        probed = facts.join(
            broadcast(self._filter), self._block == col("_block"), "left"
        )
        unset_bits = (
            getbit(null_to_zero(word), self._bit(word)) == 0 for word in _WORD_COLUMNS
        )
        is_absent = col(self._key).isNull() | any_of(unset_bits)
        return (
            probed.filter(~is_absent)[facts.columns],
            probed.filter(is_absent)[facts.columns],
        )

    def _bit(self, word: str) -> Column:
        shifted_hash = shiftrightunsigned(
            xxhash64(self._key), 6 * _WORD_COLUMNS.index(word)
        )
        return shifted_hash.bitwiseAND(63).cast("int")
