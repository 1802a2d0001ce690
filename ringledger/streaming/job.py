"""Base class and helpers for streaming jobs that read a file source and commit once per micro-batch.

Each commit records the batch ID. Batches that Spark replays after a restart are detected and
skipped, so every input row is applied exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.jobs.upkeep import compact
from ringledger.schema import ddl
from ringledger.scratch import Scratch, scratch_scope
from ringledger.session import default_settings, is_local
from ringledger.sources.store import Partitions, Snapshot, Store, Table, Transaction
from ringledger.sources.tables import SOURCE_COLUMNS

# By default, Spark ignores files over a week older than the newest one, which could drop late deliveries.
_INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Bucket count for tables that streams look up by call ID. Must not change for the lifetime of a store.
KEY_BUCKETS = 32


class StreamJob(ABC):
    """Streams Parquet files with the ``source`` table's schema from an input directory and maintains ``tables``.

    Each job has a dedicated store that also holds its checkpoint, so the two cannot get out of sync.
    Tables are compacted every ``compact_every`` micro-batches to limit the number of data folders.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    tables: ClassVar[Sequence[Table]]
    compact_every: ClassVar[int] = 100

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations. Any state belongs in the job's tables."""
        return stream

    @abstractmethod
    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        """Apply a micro-batch to the store."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the job's output as of a snapshot."""

    def start(
        self,
        store: Store,
        input_dir: str,
        *,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger at the interval ``every`` (e.g. ``"1 minute"``), or use ``availableNow``."""
        reader = store.spark.readStream.schema(
            ddl(SOURCE_COLUMNS[self.source])
        ).options(**_INBOX_OPTIONS)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.prepare(reader.parquet(input_dir))
            .writeStream.option("checkpointLocation", self.checkpoint_path(store))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(partial(self._commit_batch, store))
        )
        with default_settings(store.spark, _stream_settings(store.spark)):
            return writer.start()

    def catch_up(
        self, store: Store, input_dir: str, max_files_per_batch: int | None = None
    ) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(
            store, input_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()

    def checkpoint_path(self, store: Store) -> str:
        """Return the checkpoint location for the stream's offsets and state."""
        return f"{store.path}/_streams/{self.name}"

    def _commit_batch(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        txn = Store(batch.sparkSession, store.path, store.latest_version()).begin()
        if batch_id <= txn.marks.get(self.name, -1):
            return
        with scratch_scope():
            self.write(txn, batch, Scratch(batch.sparkSession))
        txn.marks[self.name] = batch_id
        txn.commit()
        if (batch_id + 1) % self.compact_every == 0:
            compact(txn.store, self.tables)


def add_counts(
    txn: Transaction,
    table: Table,
    keys: Sequence[str],
    counts: DataFrame,
    scratch: Scratch,
) -> Partitions:
    """Add ``counts`` to a table's per-key totals, rewriting only the affected date partitions. Return those dates."""
    counts, metrics = scratch.save_and_measure(
        counts.select(*table.columns), dates=table.distinct_partitions()
    )
    dates = set(metrics["dates"])
    sums = [
        F.sum(name).alias(name)
        for name in table.columns
        if name not in (*keys, table.partition)
    ]
    totals = (
        txn.read(table, dates)
        .unionByName(counts)
        .groupBy(table.partition, *keys)
        .agg(*sums)
    )
    txn.replace(table, totals, dates)
    return dates


def _stream_settings(spark: SparkSession) -> dict[str, object]:
    """Return a stream's shuffle partition setting, which is fixed at first start, possibly before a cluster scales up."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": cores if is_local(spark) else max(cores, 200)
    }
