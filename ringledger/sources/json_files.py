"""Raw JSON file I/O: JSON Lines, which is splittable, and JSON arrays, which take one task per file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.operators.aggregates import union_by_name
from ringledger.operators.json_values import explode_arrays
from ringledger.scratch import Scratch
from ringledger.sources.files import batched_listing, listed_files

# Spark limits a single value to 2 GB, and file contents expand during parsing.
_LARGEST_ARRAY_FILE = 2**30


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory as ``source_file``, ``split_start``, ``ingest_seq`` and ``payload``.

    Arrival order is defined by file name, then ``ingest_seq``, which is the split's byte offset plus
    the row index within the task. Every line takes at least one byte, so ``ingest_seq`` increases
    monotonically within a file without an extra pass to count lines. See ``with_line_numbers``.
    """
    with batched_listing(spark):
        lines = (
            spark.read.schema("payload string")
            .option("recursiveFileLookup", True)
            .text(path)
        )
    task_row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.col("_metadata.file_block_start") + task_row_index).alias("ingest_seq"),
        "payload",
    )


def with_line_numbers(lines: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Convert ``ingest_seq`` to a 1-based line number per file, regardless of file splitting and task packing.

    ``lines`` must be the full, materialized output of ``read_json_lines``. Split size bounds the rows per join key.
    The per-split offsets are materialized so that Spark knows their size and can avoid shuffling ``lines``.
    """
    scratch = scratch or Scratch(lines.sparkSession)
    keys = ["source_file", "split_start"]
    splits = lines.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.max("ingest_seq").alias("last")
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets = scratch.save(
        splits.select(*keys, (last_line - F.col("last")).alias("_shift"))
    )
    return (
        lines.join(offsets, keys)
        .withColumn("ingest_seq", F.col("ingest_seq") + F.col("_shift"))
        .drop("_shift")
    )


def write_json_lines(
    lines: DataFrame,
    path: str,
    order: str | None = None,
    compression: str | None = None,
) -> None:
    """Write ``payload`` to a new directory, optionally sorted by ``order``. ``read_json_lines`` restores that order.

    Each task writes one file. With ``gzip`` compression, files are not splittable and each is read by one task.
    """
    ordered = lines if order is None else lines.orderBy(order)
    ordered.select("payload").write.text(path, compression=compression)


def read_json_arrays(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a file or directory of JSON arrays and return the file listing and the array elements.

    Both include ``source_file``; see ``explode_arrays`` for the other element columns. Malformed, empty
    and oversized (``is_too_large``) files each produce a single element with index -1.
    """
    with batched_listing(spark):
        scan = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    within_limit = F.col("length") <= min(
        int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
        _LARGEST_ARRAY_FILE,
    )
    source_file = _file_name(F.col("_metadata.file_path"))
    contents = scan.filter(within_limit).select(
        source_file, F.col("content").cast("string")
    )

    # The scan skips zero-byte files, so they appear only in the file listing.
    files = listed_files(scan).select(_file_name(F.col("uri")))
    flagged_files = files.join(
        scan.select(source_file, (~within_limit).alias("is_too_large")),
        "source_file",
        "left",
    )
    skipped_files = flagged_files.filter(~F.col("is_too_large").eqNullSafe(False))
    return files, explode_arrays(
        union_by_name(contents, skipped_files).fillna(False, "is_too_large"), "content"
    )


def _file_name(uri: Column) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return F.regexp_replace(uri, r"\A(\w+):///", "$1:/").alias("source_file")
