"""Null-safe semi and anti joins for filtering rows by the keys of another table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many keys, Spark broadcasts the keys directly and a Bloom filter has no benefit.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
MAX_FILTER_WORDS = 2**22

_KEYS_PER_WORD = 6
_SATURATION_KEYS_PER_WORD = 32


def semi_join(
    df: DataFrame, other_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, which has ``key_count`` rows.

    A daily batch can be too large to broadcast but still much smaller than the table it is joined
    to. In that case, a Bloom filter drops most of the table before the shuffle.
    """
    candidates_df = (
        bloom_filter_by_keys(df, other_df, key, key_count)
        if key_count > MAX_BROADCAST_KEYS
        else df
    )
    return _null_safe_join(candidates_df, other_df, key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return _null_safe_join(df, other_df, key, "left_anti")


def bloom_filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Return all rows whose key exists in ``other_df``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter in which each key sets three bits in one word. If the keys would
    saturate even the largest filter, filtering is skipped and all rows are returned.
    """
    num_words = min(1 + key_count // _KEYS_PER_WORD, MAX_FILTER_WORDS)
    if key_count > num_words * _SATURATION_KEYS_PER_WORD:
        return df
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, key: str, how: str
) -> DataFrame:
    other_keys = other_df.select(F.col(key).alias("_other_key"))
    return df.join(other_keys, F.col(key).eqNullSafe(F.col("_other_key")), how)
