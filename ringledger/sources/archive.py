"""Extract files from an archive table that stores one file per row."""

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.sources.files import FileSystem

# Adding this offset makes every 64-bit ID 20 digits long, so file names sort lexicographically in ID order.
_NAME_BASE = "CAST(20000000000000000000 AS DECIMAL(20,0))"


def unpack_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to a file in a new shared directory, with paths that sort by ``file_id``.

    Null content produces a blank file.
    """
    files_df = archive_df.select(
        (F.col("file_id") + F.expr(_NAME_BASE)).cast("string").alias("file"), "content"
    )
    local_path = FileSystem(archive_df.sparkSession).mounted_path(output_dir)
    if local_path is None:
        files_df.write.partitionBy("file").text(output_dir)
    else:
        _write_to_mount(files_df, Path(local_path))


def unpacked_file_id(path: Column) -> Column:
    """Extract the ``file_id`` from a path written by ``unpack_files``."""
    encoded_id = F.regexp_extract(path, r"/file=(\d+)(/[^/]+)?\z", 1)
    return (encoded_id.cast("decimal(20,0)") - F.expr(_NAME_BASE)).cast("bigint")


def _write_to_mount(files_df: DataFrame, output_dir: Path) -> None:
    """Write files directly from tasks, since Hadoop may spawn three processes per file on a mounted volume."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = output_dir / f".draft-{uuid4().hex}"
        for batch in batches:
            for row in batch.to_pylist():
                temp_path.write_bytes((row["content"] or "").encode())
                temp_path.replace(output_dir / f"file={row['file']}")
            yield batch.select(["file"])

    output_dir.mkdir(parents=True)
    files_df.mapInArrow(write_batches, "file string").write.format("noop").mode(
        "append"
    ).save()
