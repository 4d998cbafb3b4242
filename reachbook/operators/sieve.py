"""Pre-filter a large table before a join, using a Bloom filter built from DataFrame functions.

The filter is a table of at most ``_WORDS`` 64-bit words, so it can always be broadcast. It has no
false negatives. The false positive rate grows with the number of keys, so an exact join must
follow to remove false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

_INDEX_BITS = 21
_WORDS = 1 << _INDEX_BITS
_BITS_PER_KEY = 3


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_WORDS - 1)


def _bits(key_hash: Column) -> Column:
    """Return a 64-bit mask with the Bloom filter bits for ``key_hash`` set."""
    bit_positions = [
        shiftright(key_hash, _INDEX_BITS + 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    masks = [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def add_bloom_filter_flag(
    df: DataFrame, key_hash: Column, build_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if ``key_hash`` is definitely not in ``build_df``.

    Args:
        key_hash: a non-null 64-bit hash of each row's key.
        build_df: a single-column DataFrame of such hashes, used to build the filter.
    """
    build_hash = col(build_df.columns[0])
    bloom_filter = build_df.groupBy(_word(build_hash).alias("_word")).agg(
        bit_or(_bits(build_hash)).alias("_set")
    )
    joined_df = df.join(
        broadcast(bloom_filter), _word(key_hash) == col("_word"), "left"
    )
    might_contain = col("_set").bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
    return joined_df.withColumn(flag_col, might_contain).drop("_word", "_set")


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Keep rows whose ``join_keys`` are in ``build_df``, plus false positives, without shuffling ``df``."""
    key_hash = xxhash64(*join_keys)
    flagged_df = add_bloom_filter_flag(
        df, key_hash, build_df.select(key_hash.alias("key")), "_possible"
    )
    return flagged_df.filter("_possible").drop("_possible")
