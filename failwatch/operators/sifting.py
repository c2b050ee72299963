"""Bloom filter joins that shuffle only the rows that may have a match.

Often only a few rows of a wide table are duplicated, rejected or otherwise need a join. A Bloom filter on their keys
lets the remaining rows skip the shuffle, even when the key set itself is far too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is broadcast, so its size is capped at this many 64-bit words (about 80 MB in Spark's memory).
MAX_FILTER_WORDS = 2**21

# These settings give a false positive rate of about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


def bloom_split(
    rows: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match the stored table ``lookup_df`` on ``join_key`` and those that cannot.

    The query plan is the same at every data size. Once the filter reaches its maximum size, additional keys only raise
    the false positive rate.
    """
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(join_key)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bitmask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )

    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).select(rows.columns), probed_df.filter(
        ~might_match
    ).select(rows.columns)


def bloom_split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``bloom_split`` to a composite key, with null-safe matching."""
    # Cast both sides to the same types, since equal values of different types can hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    ).alias("_key")
    candidates_df, unmatched_df = bloom_split(
        rows.select("*", key_hash), lookup_df.select(key_hash), "_key"
    )
    return candidates_df.drop("_key"), unmatched_df.drop("_key")


def bloom_join(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a large DataFrame to a stored table that matches few of its rows, prefiltering with a Bloom filter."""
    return bloom_split(rows, lookup_df, join_key)[0].join(lookup_df, join_key)
