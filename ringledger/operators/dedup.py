"""Deduplication that tolerates heavily skewed keys. Nulls are grouped as a single key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.sorting import prepend_hash_key
from ringledger.scratch import Scratch
from ringledger.session import allows_broadcasts

# Each bitmap block covers 1,024 rows in about 200 bytes, so this limit covers 268 million rows in about 50 MB.
MAX_BROADCAST_BLOCKS = 2**18
_WORDS_PER_BLOCK = 16


def mark_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    eligible: Column | None = None,
    scratch: Scratch | None = None,
    reread: bool = False,
) -> DataFrame:
    """Add ``is_first``, true for the earliest eligible row of each key. All rows are kept.

    ``order`` must be unique within a key. The input is eagerly materialized once, with a row id. Only the key,
    order and row id of each task's earliest row per key are shuffled. The result is joined back as a bitmap
    with one bit per row. With ``reread``, the output can be read several times without repeating a shuffle.
    """
    scratch = scratch or Scratch(rows.sparkSession)
    is_eligible = F.lit(True) if eligible is None else eligible.eqNullSafe(True)
    indexed_df = scratch.save(
        rows.withColumns(
            {"_eligible": is_eligible, "_number": F.monotonically_increasing_id()}
        )
    )
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    rank = F.rank().over(
        Window.partitionBy(*prepend_hash_key(*keys)).orderBy(sort_key.asc_nulls_last())
    )
    firsts = (
        indexed_df.filter("_eligible")
        .select("_number", rank.alias("_rank"))
        .filter(F.col("_rank") == 1)
    )
    return _with_is_first(indexed_df, firsts, rows.columns, scratch, reread)


def _with_is_first(
    rows: DataFrame, firsts: DataFrame, kept: list[str], scratch: Scratch, reread: bool
) -> DataFrame:
    """Look up each ``_number`` in a bitmap of ``firsts``. Rows are shuffled only if the bitmap cannot be broadcast."""
    word_index = F.shiftright("_number", 6)
    offset = (word_index % _WORDS_PER_BLOCK).cast("int")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("_number") % 64).cast("int")
    )
    words = F.array(
        *[
            F.bit_or(F.when(offset == index, mask).otherwise(0))
            for index in range(_WORDS_PER_BLOCK)
        ]
    )
    blocks_df = firsts.groupBy((word_index - offset).alias("_start")).agg(
        words.alias("_words")
    )
    blocks_df, stats = scratch.save_and_measure(blocks_df, blocks=F.count("*"))
    is_first = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("is_first")

    if stats["blocks"] <= MAX_BROADCAST_BLOCKS and allows_broadcasts(rows.sparkSession):
        joined_df = rows.join(
            F.broadcast(blocks_df), word_index - offset == F.col("_start"), "left"
        )
        return joined_df.withColumn("_bits", F.get("_words", offset)).select(
            *kept, is_first
        )
    words_df = blocks_df.select(
        "_start", F.posexplode("_words").alias("_place", "_bits")
    )
    marked_df = rows.join(
        words_df, word_index == F.col("_start") + F.col("_place"), "left"
    ).select(*kept, is_first)
    return scratch.save(marked_df) if reread else marked_df


def deduplicate_by_priority(
    rows: DataFrame, keys: Sequence[str], priority: Column, *aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``priority`` per key, with optional aggregates over all the key's rows.

    Partial aggregation means each task shuffles only its highest-priority row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    deduped_df = rows.groupBy(*prepend_hash_key(*keys)).agg(
        F.max_by(F.struct(*value_cols), priority).alias("_best"), *aggregates
    )
    return deduped_df.select(
        *keys, "_best.*", *deduped_df.columns[deduped_df.columns.index("_best") + 1 :]
    )


def latest_record_priority(time: str, sequence_col: str) -> Column:
    """Return a priority expression that prefers the latest ``time``, breaking ties by lowest ``sequence_col``."""
    return F.struct(F.col(time), F.bitwise_not(sequence_col).alias("earliness"))
