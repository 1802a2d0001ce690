"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input rows, so batches are kept small.
BATCH_BYTES = 2**20

# Output columns, each a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Transform batches of at most ``batch_bytes`` (or one oversized row) into columns matching ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(transform, _split_batch(batch, batch_bytes))

    return _map_in_arrow(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch, list[slice]], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but pass ``transform`` a batch of complete groups and one slice per group.

    Unlike ``applyInArrow``, one call handles many small groups. Keys must be non-null integers, and
    the caller must bound the group size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for aligned_batch in _align_batches_to_groups(chunks, keys):
            boundaries = [
                0,
                *_find_group_boundaries(aligned_batch, keys),
                len(aligned_batch),
            ]
            yield transform(
                aligned_batch,
                [slice(start, end) for start, end in pairwise(boundaries)],
            )

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys), process_batches, schema
    )


def arrow_column_udf(
    df: DataFrame, return_type: str
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF for ``df``. Columns not passed to the UDF stay in the JVM.

    The UDF is marked nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    """
    _ship_library_to_workers(df)
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()


def concat_columns(
    parts: Sequence[Sequence[np.ndarray]], num_columns: int
) -> list[np.ndarray]:
    """Concatenate partial results column by column. Each part has ``num_columns`` integer columns."""
    return [
        np.concatenate([np.empty(0, np.int64), *(part[column] for part in parts)])
        for column in range(num_columns)
    ]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _map_in_arrow(
    df: DataFrame,
    process_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in process_batches(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    _ship_library_to_workers(df)
    return df.mapInArrow(map_partition, spark_schema)


def _ship_library_to_workers(df: DataFrame) -> None:
    """Add the source checkout to the workers' ``PYTHONPATH``. On a cluster, install the library or pass ``--py-files``."""
    environment = df.sparkSession.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    values = np.stack([batch[key].to_numpy() for key in keys])
    return (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups, buffering each batch's last group because it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = _find_group_boundaries(batch, keys)
        if boundaries or (
            buffered and any(batch[key][0] != buffered[-1][key][0] for key in keys)
        ):
            split_index = boundaries[-1] if boundaries else 0
            yield pa.concat_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
