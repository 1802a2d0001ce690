"""Corpus table I/O and transformations shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.scratch import Scratch
from ringledger.session import default_settings

_MIN_SPLIT_BYTES = 4 * 2**20

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(Scratch):
    """Scratch storage for corpus-sized tables, with zstd compression and shuffle file cleanup."""

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize ``rows`` once and return a DataFrame that reads the saved result."""
        with default_settings(rows.sparkSession, _LOW_DISK_USAGE_CONF):
            return super().save(rows)


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the table ``<corpus_dir>/<table_name>.parquet``."""
    return repartition_if_small(
        spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the table is too small to produce one input split per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        rows.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def encode_utf8(text: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return the SHA-256 hash of ``content``, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def select_id_and_content(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded text as ``content``."""
    return documents.select(
        F.col("doc_id").cast("bigint"), encode_utf8().alias("content")
    )


def deduplicate_contents(rows: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate by ``digest``, returning its ``content``, row count (``uses``) and any extra aggregates.

    Each task shuffles at most one row per digest. ``node`` is a compact surrogate key, which is
    nondeterministic until the result is materialized.
    """
    deduplicated_df = rows.groupBy("digest").agg(
        F.first("content").alias("content"), F.count("*").alias("uses"), *agg_exprs
    )
    return deduplicated_df.withColumn("node", F.monotonically_increasing_id())


def nest_input_columns(rows: DataFrame, **derived_cols: Column) -> DataFrame:
    """Add ``derived_cols`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in derived_cols.items()],
    )


def unnest_input_columns(rows: DataFrame, **added_cols: str | Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, dropping input columns with the same names."""
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    aliased_cols = [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in added_cols.items()
    ]
    return rows.select("row", *aliased_cols).select(*input_cols, *added_cols)
