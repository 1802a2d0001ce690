"""Salted joins for skewed data, where one join key accounts for a large share of the rows.

A hot key has more rows than fit in one slice. Its rows are spread over a few salt values per slice, and its
lookup row is replicated for each salt. There are at most ``MAX_CUTS`` slices, which bounds both the
replication and the broadcast list of hot keys. If there are no hot keys, a regular join is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.operators.running import rows_per_slice
from ringledger.scratch import Scratch

# Several salts can hash to the same partition, so each covers less than a full slice.
_SALTS_PER_SLICE = 4


def skew_join_with_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    scratch: Scratch,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` (inner or left) to a uniquely keyed lookup table whose ``count_col`` counts ``df`` rows per key.

    The lookup table is materialized. The counts only affect load balancing, so they may be estimates.
    """
    lookup_df, metrics = scratch.save_and_measure(
        lookup_df, total=F.sum(count_col), most=F.max(count_col)
    )
    slice_rows = rows_per_slice(df.sparkSession, metrics["total"] or 0)
    if (metrics["most"] or 0) <= slice_rows:
        return df.join(lookup_df, list(keys), how)
    return _salted_join(
        df,
        lookup_df,
        _find_hot_keys(lookup_df, keys, F.col(count_col), slice_rows),
        list(keys),
        how,
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scratch: Scratch, how: str
) -> DataFrame:
    """Like ``skew_join_with_counts``, but count the keys (including nulls) first. Rereads ``df``, so pass a scan."""
    slice_rows = rows_per_slice(df.sparkSession, df.count())
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_uses"))
    hot_keys, metrics = scratch.save_and_measure(
        _find_hot_keys(counts_df, keys, F.col("_uses"), slice_rows), keys=F.count("*")
    )
    return (
        _salted_join(df, lookup_df, hot_keys, list(keys), how)
        if metrics["keys"]
        else df.join(lookup_df, list(keys), how)
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: Column, slice_rows: float
) -> DataFrame:
    return df.filter(row_count > slice_rows).select(
        *keys, F.ceil(_SALTS_PER_SLICE * row_count / slice_rows).alias("_salts")
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Struct equality is null-safe. Null keys never match in the final join, but would still skew one partition.
    hot_keys = F.broadcast(hot_keys.select(F.struct(*keys).alias("_hot_key"), "_salts"))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        marked_df = side_df.join(hot_keys, F.struct(*keys) == F.col("_hot_key"), "left")
        return marked_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    # Salts are deterministic across task retries. Hashing the partition ID spreads out identical rows.
    hash_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = with_salt(
        df,
        F.when(
            num_salts > 1,
            F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_salts),
        ).otherwise(0),
    )
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
