"""Run the call-log jobs from a shell or a scheduler."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics.feed import rejection_breakdown
from ringledger.analytics.reports import headlines
from ringledger.functions.arithmetic import sum_or_zero
from ringledger.functions.chance import DEFAULT_SEED
from ringledger.jobs import drill, publish, upkeep
from ringledger.jobs.ingest import IngestOptions, ingest_files, ingest_lines
from ringledger.jobs.replay import replay_quarantine
from ringledger.jobs.tables import AUDIT, BROKEN_FILES, CALLS, QUARANTINE, RUN_COUNTS
from ringledger.operators.enrichment import revert_enrichment, format_for_export
from ringledger.operators.time_formats import CANDIDATE_FORMATS
from ringledger.schema import RECORD_COLUMNS, ddl
from ringledger.session import build_session
from ringledger.sources.csv_files import write_csv
from ringledger.sources.store import Store
from ringledger.streaming.corrections import CorrectedAgentTotals
from ringledger.streaming.events import CallDurations, EventTable
from ringledger.streaming.feed import CallIngest, FaultMonitor
from ringledger.streaming.sessions import RedialSessions
from ringledger.streaming.windows import DropAlerts, LiveConnectRate

BROKEN_FILES_STATUS = 3

STREAM_JOBS = {
    job.name: job
    for job in (
        CallIngest,
        FaultMonitor,
        EventTable,
        CallDurations,
        LiveConnectRate,
        DropAlerts,
        RedialSessions,
        CorrectedAgentTotals,
    )
}


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> int | None:
    """Validate raw JSON records, quarantine the bad ones and upsert the rest."""
    load = ingest_lines if arguments.format == "lines" else ingest_files
    formats = (
        CANDIDATE_FORMATS
        if arguments.time_format == ["guess"]
        else arguments.time_format
    )
    options = IngestOptions(dedup_last=arguments.dedup_last, time_formats=formats)
    loaded = load(spark, arguments.input, arguments.store, options)
    totals = [sum_or_zero(F.col(name)).alias(name) for name in RUN_COUNTS]
    _show(loaded.added(AUDIT).agg(F.count("*").alias("runs"), *totals), arguments)
    _show(rejection_breakdown(loaded.added(QUARANTINE)), arguments)
    if arguments.reject_log:
        publish.publish_reject_log(loaded, arguments.reject_log)
    broken = loaded.added(BROKEN_FILES).select(
        F.col("source_file").alias("broken_file"), "reason"
    )
    if broken.isEmpty():
        return None
    _show(broken, arguments)
    return BROKEN_FILES_STATUS


def replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Repair spelling faults in the quarantine and load the records that then pass."""
    outcomes = replay_quarantine(publish.require_snapshot(spark, arguments.store).store)
    _show(outcomes.groupBy("status").count().orderBy("status"), arguments)


def report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the five business reports as CSV files, and show them with their headlines."""
    reports = publish.publish_reports(spark, arguments.store, arguments.output)
    for name, rows in {**reports, "headlines": headlines(reports)}.items():
        print(name)
        _show(rows, arguments)


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a statement on the views calls, ingestion_log, quarantine and broken_files."""
    _show(publish.run_sql(spark, arguments.store, arguments.statement), arguments)


def export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the stored calls as raw JSON Lines, or enriched as CSV."""
    calls = publish.require_snapshot(spark, arguments.store).read(CALLS)
    if arguments.format == "csv":
        write_csv(format_for_export(calls), arguments.output)
    else:
        publish.export_records(revert_enrichment(calls), arguments.output)


def corrupt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the stored calls as a feed with known faults, and show how the rules judge it."""
    calls = revert_enrichment(
        publish.require_snapshot(spark, arguments.store).read(CALLS)
    )
    feed = drill.write_corrupt_feed(calls, arguments.output, arguments.seed)
    _show(drill.build_confusion_matrix(feed).orderBy("injected", "verdict"), arguments)


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run or resume a streaming job on an inbox of Parquet files."""
    job = STREAM_JOBS[arguments.job]()
    store = Store(spark, arguments.store)
    if arguments.history:
        if not isinstance(job, CorrectedAgentTotals):
            raise SystemExit(f"--history applies only to {CorrectedAgentTotals.name}")
        job.seed(
            store, spark.read.schema(ddl(RECORD_COLUMNS)).parquet(arguments.history)
        )
    job.start(store, arguments.inbox, every=arguments.every).awaitTermination()
    _show(job.result(store.snapshot()), arguments)


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the small files, and drop the superseded rows, that loads and micro-batches have left."""
    tables = {table.name: table for job in STREAM_JOBS.values() for table in job.tables}
    upkeep.compact(Store(spark, arguments.store), [BROKEN_FILES, *tables.values()])


def stale(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the data folders that the last commits no longer use. Nothing is deleted."""
    for folder in upkeep.list_stale_folders(
        Store(spark, arguments.store), arguments.keep
    ):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="ringledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.add_argument("--store", required=True, help="folder of the tables")
        command.add_argument(
            "--show", type=int, default=100, help="most rows to print of any table"
        )
        command.set_defaults(run=run)
        return command

    command = add(ingest)
    command.add_argument("--input", required=True, help="file or folder of raw records")
    command.add_argument("--format", choices=["arrays", "lines"], default="arrays")
    command.add_argument(
        "--reject-log", help="folder in which to publish the rejects as CSV"
    )
    command.add_argument(
        "--dedup-last",
        action="store_true",
        help="let the first good copy of a call win",
    )
    command.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a format such as 'yyyy-MM-dd HH:mm:ss'; repeat it to guess among several, or say 'guess'",
    )

    add(replay)
    add(report).add_argument(
        "--output", required=True, help="folder for the report files"
    )
    add(sql).add_argument("statement")

    command = add(export)
    command.add_argument("--output", required=True, help="new folder for the files")
    command.add_argument("--format", choices=["lines", "csv"], default="lines")

    command = add(corrupt)
    command.add_argument(
        "--output", required=True, help="new folder for the feed and its answer key"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add(stream)
    command.add_argument("job", choices=list(STREAM_JOBS))
    command.add_argument("--inbox", required=True, help="folder to watch")
    command.add_argument(
        "--history",
        help="Parquet table of typed calls from which the agent totals start",
    )
    command.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )

    add(compact)
    add(stale).add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the last commits must stay readable",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    return arguments.run(build_session(), arguments) or 0


def _show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    rows.show(arguments.show, truncate=False)
