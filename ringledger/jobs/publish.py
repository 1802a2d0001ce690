"""Publish business reports, reject logs and exports from a store, and run ad hoc SQL against it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics.reports import build_reports
from ringledger.functions.json_text import json_object
from ringledger.jobs.tables import (
    AUDIT,
    BROKEN_FILES,
    CALLS,
    QUARANTINE,
    QUARANTINE_ORDER,
)
from ringledger.operators.records import format_time_fields
from ringledger.operators.validation import sort_for_review
from ringledger.schema import FIELDS
from ringledger.session import run_concurrently
from ringledger.sources.csv_files import publish_csv, write_csv_file
from ringledger.sources.json_files import write_json_lines
from ringledger.sources.store import Snapshot, Store


def publish_reports(
    spark: SparkSession, store_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Write the five reports to ``<output_path>/<name>.csv``, overwriting existing files.

    All reports read the same snapshot, regardless of concurrent loads. Returns the DataFrames by report name.
    """
    reports = build_reports(require_snapshot(spark, store_path).read(CALLS))
    write_tasks = [
        partial(write_csv_file, df, report_path(output_path, name))
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *write_tasks), strict=True))


def report_path(output_path: str, name: str) -> str:
    """Return the path to which ``publish_reports`` writes a report."""
    return f"{output_path}/{name}.csv"


def publish_reject_log(snapshot: Snapshot, output_path: str) -> None:
    """Publish a load's rejected records as CSV, replacing the previous log even if there are no rejects."""
    rejects = snapshot.added(QUARANTINE).drop("defect", "payload")
    publish_csv(sort_for_review(rejects, QUARANTINE_ORDER).drop("version"), output_path)


def export_records(calls: DataFrame, output_path: str) -> None:
    """Export typed calls with UTC timestamps to a new directory as JSON Lines that the ingest job accepts."""
    write_json_lines(
        format_time_fields(calls).select(json_object(FIELDS).alias("payload")),
        output_path,
    )


def run_sql(spark: SparkSession, store_path: str, statement: str) -> DataFrame:
    """Run SQL on the views ``calls``, ``ingestion_log``, ``quarantine`` and ``broken_files``."""
    snapshot = require_snapshot(spark, store_path)
    for table in (CALLS, AUDIT, QUARANTINE, BROKEN_FILES):
        snapshot.read(table).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def require_snapshot(spark: SparkSession, store_path: str) -> Snapshot:
    """Return the latest snapshot. Raise if it has no calls table, so a wrong path is not read as an empty store."""
    snapshot = Store(spark, store_path).snapshot()
    if not snapshot.has(CALLS):
        raise FileNotFoundError(f"There is no calls table in {store_path}.")
    return snapshot
