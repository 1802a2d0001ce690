"""Partition a corpus into size-bounded shards with extendible hashing, using only DataFrame functions.

A shard is the set of documents that share a hash prefix. All documents start in one bucket, and a bucket
is split on its next bit only if it exceeds the size limit. As the corpus grows, a document therefore
stays in its shard or moves to one of that shard's descendants; other shards are unaffected.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.corpus import (
    Workspace,
    nest_input_columns,
    unnest_input_columns,
    encode_utf8,
)

SHARD_BYTES = 64 * 2**20

# A shard ID is a leading 1 bit followed by the hash prefix, and must fit in a signed 64-bit integer.
HASH_BITS = 62

# Directory pages with up to this many slots are broadcast. Larger pages use a shuffle join.
MAX_BROADCAST_SLOTS = 4_000_000


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard_id``, ``shard_prefix`` (a bit string), ``shard_bytes`` and ``is_oversized``.

    The hash covers both ``doc_id`` and ``text``, so a shared ID or text alone does not cause skew. Nulls
    are hashed like any other value, and null text counts as 0 bytes. A single document or a set of duplicate
    rows that exceeds the limit cannot be split, so it gets its own shard with ``is_oversized`` set.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    workspace = Workspace(documents.sparkSession)
    hash_code = F.shiftrightunsigned(
        F.xxhash64("doc_id", encode_utf8()), 64 - HASH_BITS
    )
    hashed = nest_input_columns(
        documents, code=hash_code, n_bytes=F.length(encode_utf8()).cast("bigint")
    )
    sizes, metrics = workspace.save_and_measure(
        hashed.drop("row"), overflow=F.sum("n_bytes")
    )

    # Build the directory one page at a time. Each page uses a longer prefix and covers the previous page's overflow.
    shard_columns, depth = [], 0
    while metrics["overflow"] or not shard_columns:
        extra_bits = ceil(
            (metrics["overflow"] or 0) / max_bytes
        ).bit_length() + 4 * len(shard_columns)
        depths = range(depth, (depth := min(depth + extra_bits, HASH_BITS)) + 1)
        page, metrics = workspace.save_and_measure(
            _build_directory_page(sizes, depths, max_bytes),
            slots=F.count("*"),
            overflow=F.max(F.when(F.isnull("shard"), F.col("bytes"))),
        )
        shard_columns.append(f"shard_{depth}")
        page = page.select("slot", F.col("shard").alias(shard_columns[-1]))
        if metrics["slots"] <= MAX_BROADCAST_SLOTS:
            page = F.broadcast(page)
        join_condition = _hash_prefix("code", HASH_BITS, depth) == F.col("slot")
        hashed = hashed.join(page, join_condition, "left").drop("slot")
        sizes = sizes.join(
            page, join_condition & F.isnull(shard_columns[-1]), "left_semi"
        )

    shard = F.coalesce(*shard_columns)
    return unnest_input_columns(
        hashed,
        n_bytes="n_bytes",
        shard_id=shard["bucket"],
        shard_prefix=F.substring(F.bin(shard["bucket"]), 2, HASH_BITS),
        shard_bytes=shard["bytes"],
        is_oversized=shard["bytes"] > max_bytes,
    )


def write_shards(documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one Parquet file per shard, under ``<path>/shard_id=<id>``. The path must not exist yet."""
    assign_shards(documents, max_bytes).repartition("shard_id").write.partitionBy(
        "shard_id"
    ).parquet(path)


def _build_directory_page(sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Map each ``slot`` at the maximum depth to its shallowest enclosing bucket that needs no further split, if any."""
    slots = sizes.groupBy(
        _hash_prefix("code", HASH_BITS, depths[-1]).alias("slot")
    ).agg(
        F.sum("n_bytes").alias("bytes"),
        F.min("code").alias("lowest"),
        F.max("code").alias("highest"),
    )
    buckets = [
        _hash_prefix("slot", depths[-1], depth) + (1 << depth) for depth in depths
    ]
    slot_buckets = slots.withColumn("bucket", F.explode(F.array(*buckets)))
    eligible_buckets = (
        slot_buckets.groupBy("bucket")
        .agg(
            F.sum("bytes").alias("bytes"),
            (F.min("lowest") == F.max("highest")).alias("is_one_hash"),
        )
        .filter((F.col("bytes") <= max_bytes) | F.col("is_one_hash"))
        .select("bucket", F.struct("bucket", "bytes").alias("shard"))
    )
    return (
        slot_buckets.join(eligible_buckets, "bucket", "left")
        .groupBy("slot", "bytes")
        .agg(F.min("shard").alias("shard"))
    )


def _hash_prefix(column: str, total_bits: int, depth: int) -> Column:
    return F.shiftright(column, total_bits - depth)
