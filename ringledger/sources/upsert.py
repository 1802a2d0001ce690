"""Upserts into a partitioned table that write only the incoming rows, without rewriting existing data."""

from pyspark.sql import DataFrame

from ringledger.operators.keys import semi_join
from ringledger.session import run_concurrently
from ringledger.sources.store import Snapshot, Table, Transaction


def lookup_stored_rows(
    snapshot: Snapshot, table: Table, keys_df: DataFrame
) -> DataFrame:
    """Return the table's current rows matching ``keys_df``, including ``write``. Key matching is null-safe.

    ``keys_df`` is evaluated several times, so materialize it first.
    """
    if snapshot.is_empty(table):
        return snapshot.read_files(table)
    bucket_counts = (
        table.rows_per_partition(table.with_bucket(keys_df)) if table.buckets else None
    )
    key_count = (
        keys_df.count() if bucket_counts is None else sum(bucket_counts.values())
    )
    candidates = snapshot.read_files(table, bucket_counts)
    return snapshot.without_superseded(
        table, semi_join(candidates, keys_df, table.key, key_count)
    )


def upsert(
    txn: Transaction,
    table: Table,
    updates: DataFrame,
    replaced: DataFrame | None = None,
) -> None:
    """Insert rows, fully replacing any stored row with the same key, regardless of its partition.

    ``updates`` must be materialized and have unique keys. Pass ``replaced`` if the matching rows from
    ``lookup_stored_rows`` are already available; otherwise the table's key column is scanned for them.
    """
    steps = [
        lambda: txn.append(
            table, table.with_bucket(updates) if table.buckets else updates
        )
    ]
    if not txn.is_empty(table):
        superseded = (
            lookup_stored_rows(txn, table, updates) if replaced is None else replaced
        )
        steps.append(lambda: txn.supersede(table, superseded))
    run_concurrently(txn.store.spark, *steps)
