"""Bloom filter pre-filtering, which reduces shuffle volume when the other side of a join is too large to broadcast.

The filter uses 1.5 bytes per join key, so it can be broadcast even for tables far above the broadcast limit.
It is built and probed with built-in functions, and each probe reads a single 64-bit word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from locusrank.plans.scratch import materialize

MAX_FILTER_BYTES = 64 << 20
_BITS_PER_KEY = 12
# Below this, the false positive rate would exceed 50%.
_MIN_BITS_PER_KEY = 2.2
_NUM_HASHES = 4
_BLOCK_WORDS = 64


class BloomFilter:
    """A Bloom filter over ``keys``, a single column of a materialized table. Null is treated as a regular key.

    :meth:`passed` and :meth:`stopped` split rows without a shuffle. There are no false negatives, but about 1% false
    positives, so an exact join must follow. The filter size is capped at ``max_bytes``; the default suits 45 million
    keys. More keys raise the false positive rate, and at about five times as many no filter is built and all rows pass.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> None:
        (key_field,), num_keys = keys.schema, keys.count()
        num_blocks = min(
            num_keys * _BITS_PER_KEY // (64 * _BLOCK_WORDS) + 1,
            max_bytes // (8 * _BLOCK_WORDS),
        )
        self._key_type = key_field.dataType
        self._words = num_blocks * _BLOCK_WORDS
        has_capacity = 64 * self._words > _MIN_BITS_PER_KEY * num_keys
        self._blocks = (
            materialize(self._filled(keys.toDF("key"))) if has_capacity else None
        )

    def passed(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter. Supports streaming DataFrames."""
        return rows if self._blocks is None else self._probed(rows, key, "semi")

    def stopped(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return (
            rows.filter(lit(False))
            if self._blocks is None
            else self._probed(rows, key, "anti")
        )

    def _filled(self, keys: DataFrame) -> DataFrame:
        """Build the filter as one row per non-empty block, each holding a dense array of its words."""
        locations = keys.select(*self._place("key")).toDF("_block", "word", "bits")
        words = locations.groupBy("_block", "word").agg(bit_or("bits").alias("bits"))
        blocks = words.groupBy("_block").agg(
            map_from_entries(collect_list(struct("word", "bits"))).alias("set")
        )
        word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
        dense_words = transform(
            word_indices, lambda index: coalesce(try_element_at("set", index), lit(0))
        )
        return blocks.select("_block", dense_words.alias("_words"))

    def _probed(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        blocks, (block_index, word_index, mask) = self._blocks, self._place(key)
        all_bits_set = blocks["_words"][word_index].bitwiseAND(mask) == mask
        return rows.join(
            broadcast(blocks), (block_index == blocks["_block"]) & all_bits_set, how
        )

    def _place(self, key: str) -> tuple[Column, Column, Column]:
        """Return a key's block index, its word index within the block, and its bit mask within the word."""
        key_hash = xxhash64(col(key).cast(self._key_type))
        one = lit(1).cast("long")
        positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_NUM_HASHES)
        )
        single_bits = (
            call_function("shiftleft", one, position) for position in positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
        word_index = shiftrightunsigned(key_hash, 6 * _NUM_HASHES) % self._words
        return (
            floor(word_index / _BLOCK_WORDS),
            (word_index % _BLOCK_WORDS).cast("int"),
            mask,
        )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches and definite non-matches on all columns of the materialized ``keys``."""
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys.schema)
    )
    bloom = BloomFilter(keys.select(key_hash))
    hashed = rows.withColumn("_digest", key_hash)
    return bloom.passed(hashed, "_digest").drop("_digest"), bloom.stopped(
        hashed, "_digest"
    ).drop("_digest")
