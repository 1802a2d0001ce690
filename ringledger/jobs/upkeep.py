"""Store maintenance: compact small files and vacuum unreferenced data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.sources.store import Snapshot, Store, Table, partition_of

# A partition is compacted when it averages fewer rows per file than this, excluding one file from the count.
SMALL_FILE_ROWS = 100_000


def compact_and_vacuum(
    spark: SparkSession,
    store_path: str,
    tables: Iterable[Table],
    keep_versions: int = 1,
) -> list[str]:
    """Compact the tables, commit, then delete folders not referenced by the last ``keep_versions`` commits.

    Only data written by the current application is deleted. Stale folders from earlier applications
    are returned for a retention job to remove. The job is safe to rerun after a failure at any point.
    """
    store = Store(spark, store_path)
    compact(store, tables)
    return [
        folder
        for folder in list_stale_folders(store, keep_versions)
        if not store.files.remove_if_made_here(folder)
    ]


def compact(store: Store, tables: Iterable[Table]) -> None:
    """Rewrite partitions that contain superseded rows or small files, leaving table contents unchanged."""
    txn = store.begin()
    original_folders = dict(txn.folders)
    for table in tables:
        if table.partition and not txn.is_empty(table):
            if partitions := _find_partitions_to_compact(txn, table):
                txn.replace(table, txn.read(table, partitions), partitions)
        elif len(txn.folders.get(table.name, [])) > 1:
            txn.replace(table, txn.read(table).hint("rebalance"))
    if txn.folders != original_folders:
        txn.commit()


def get_storage_usage(store: Store, table: Table) -> DataFrame:
    """Return a table's ``rows_on_disk`` and ``data_files`` per partition, including unreferenced data."""
    schema = f"{table.partition} {table.columns[table.partition]}"
    return _count_rows_and_files(
        table, store.spark.read.schema(schema).parquet(f"{store.path}/{table.name}")
    )


def list_stale_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """List data folders not referenced by the last ``keep_versions`` commits, for a retention job to remove.

    Call this only when no job is writing, because folders of uncommitted runs also appear stale.
    """
    latest = store.latest_version()
    snapshots = [
        store.snapshot(version)
        for version in range(max(1, latest - keep_versions + 1), latest + 1)
    ]
    if not snapshots:
        raise ValueError("Without a commit to keep, every folder would be listed.")
    referenced = {
        f"{name}/{folder}"
        for snapshot in snapshots
        for name, folders in snapshot.folders.items()
        for folder in folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    candidates = []
    for name in snapshots[-1].folders:
        for write_dir in (
            f"{name}/{entry}" for entry in store.files.names(f"{store.path}/{name}")
        ):
            if write_dir in referenced_parents:
                candidates += [
                    f"{write_dir}/{entry}"
                    for entry in store.files.names(f"{store.path}/{write_dir}")
                ]
            else:
                candidates.append(write_dir)
    return [
        f"{store.path}/{folder}" for folder in candidates if folder not in referenced
    ]


def _find_partitions_to_compact(snapshot: Snapshot, table: Table) -> set[str]:
    is_fragmented = F.col("data_files") > 1 + F.col("rows_on_disk") / SMALL_FILE_ROWS
    fragmented = (
        _count_rows_and_files(table, snapshot.read_files(table))
        .filter(is_fragmented)
        .select(table.partition_text())
    )
    return {
        *map(partition_of, snapshot.thinned.get(table.name, ())),
        *(name for (name,) in fragmented.collect()),
    }


def _count_rows_and_files(table: Table, scan: DataFrame) -> DataFrame:
    files = (
        scan.withColumn("file", F.input_file_name())
        .groupBy(table.partition, "file")
        .count()
    )
    return files.groupBy(table.partition).agg(
        F.sum("count").alias("rows_on_disk"), F.count("*").alias("data_files")
    )
