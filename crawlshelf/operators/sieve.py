"""Bloom filters for prefiltering a large table by join key without shuffling it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators.skew import will_be_broadcast
from crawlshelf.sources.scratch import materialize

BITS_PER_KEY = 5
BLOOM_FILTER_WORDS = 1 << 21


def bloom_probe(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bit mask. All its bits share a word, so a lookup is one equi-join."""
    bit_hash = F.xxhash64(F.lit("bits"), *keys)
    bit_positions = (
        F.shiftrightunsigned(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.pmod(F.xxhash64(*keys), F.lit(num_words)), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )


class BloomFilter:
    """A Bloom filter of `keys`. It has at most BLOOM_FILTER_WORDS rows regardless of key count, so it is broadcast.

    The false positive rate is below 1% for up to ten million keys and rises beyond that. An exact join must
    follow, but it only shuffles the rows that pass the filter.
    """

    def __init__(self, keys: DataFrame):
        word_index, mask = bloom_probe(keys.columns, BLOOM_FILTER_WORDS)
        self._words = F.broadcast(
            materialize(
                keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(mask).alias("_bits")
                )
            )
        )
        self._passes = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, self._passes, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows guaranteed not to match any key."""
        return df.join(self._words, self._passes, "left_anti")


def bloom_prefilter(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Prefilter `df` by the keys of the materialized table `lookup`, unless `lookup` is small enough to broadcast."""
    return (
        df
        if will_be_broadcast(lookup)
        else BloomFilter(lookup.select(join_key)).candidates(df)
    )
