"""Read and write CSV with a header, preserving commas, quotes, line breaks and surrounding whitespace.

Nulls and empty strings are both written as empty fields and read back as null.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.scratch import Scratch
from ringledger.sources.files import SUCCESS_MARKER, FileSystem

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PUBLISHED_PART = re.compile(r"log-\d{6}\.csv")


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame of any size to a new directory, one CSV file per task."""
    df.write.options(**_CSV_OPTIONS, emptyValue="").option(SUCCESS_MARKER, True).csv(
        output_dir
    )


def write_csv_file(report: DataFrame, path: str) -> DataFrame:
    """Write a small, sorted report to a single CSV file at ``path`` and return its materialized rows in order."""
    scratch = Scratch(report.sparkSession)
    fs = FileSystem(report.sparkSession)
    indexed_df = scratch.save(
        report.withColumn("_line", F.monotonically_increasing_id())
    )
    sorted_df = indexed_df.coalesce(1).orderBy("_line").drop("_line")
    staging_dir = scratch.path("csv")
    write_csv(sorted_df, staging_dir)
    (part_name,) = fs.names(staging_dir)
    fs.copy(f"{staging_dir}/{part_name}", path)
    return sorted_df


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def publish_csv(df: DataFrame, output_dir: str) -> None:
    """Publish a DataFrame of any size as ``<output_dir>/log-<number>.csv``, replacing the previous output.

    Afterwards, any CSV reader that loads the part files sees only the new rows. Parts are staged in a hidden
    directory, so a failed write leaves the previous output intact, and are then renamed one at a time. Leftover
    parts from the previous output are replaced with header-only files. Other files in the directory are untouched.
    """
    fs = FileSystem(df.sparkSession)
    output_dir = output_dir.rstrip("/")
    staging_dir = fs.new_folder_path(output_dir, ".draft-")
    try:
        write_csv(df, f"{staging_dir}/parts")
        parts = {
            f"log-{i:06d}.csv": f"{staging_dir}/parts/{p}"
            for i, p in enumerate(fs.names(f"{staging_dir}/parts"))
        }
        for name in filter(_PUBLISHED_PART.fullmatch, fs.names(output_dir)):
            if name not in parts:
                parts[name] = f"{staging_dir}/{name}"
                fs.create_text(parts[name], ",".join(df.columns) + "\n")
        for name, staged_path in parts.items():
            fs.put_in_place(staged_path, f"{output_dir}/{name}")
    finally:
        fs.remove_if_made_here(staging_dir)
