"""Ingestion job: validate raw records, quarantine invalid ones, and upsert the rest by call id.

Each delivery is one *run* with its own audit row. Deduplication keeps a call's first record within a run
and its latest across runs, so a delivery can be reloaded or can correct an earlier one. Multiple runs
are processed in one pass and committed together, with the same result as loading them sequentially.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.jobs.tables import (
    AUDIT,
    BROKEN_FILES,
    CALLS,
    QUARANTINE,
    QUARANTINE_ORDER,
)
from ringledger.operators.aggregates import union_by_name
from ringledger.operators.dedup import deduplicate_by_priority
from ringledger.operators.enrichment import enrich
from ringledger.operators.keys import anti_join
from ringledger.operators.records import parse_records, sent_name
from ringledger.operators.rules import Rule, split
from ringledger.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from ringledger.operators.time_formats import (
    parse_with_format,
    parse_with_inferred_format,
)
from ringledger.operators.validation import validate_records, reject_log
from ringledger.schema import FIELDS, TIME_FIELDS, UTC_OFFSET
from ringledger.scratch import Scratch
from ringledger.session import run_concurrently
from ringledger.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    with_line_numbers,
)
from ringledger.sources.store import Snapshot, Store, Transaction
from ringledger.sources.upsert import lookup_stored_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestOptions:
    """Ingestion settings. ``run_time`` defaults to the current time and is treated as UTC if naive.

    Timestamps must use the standard format unless ``time_formats`` is set. A single format is used as is.
    With several, each timestamp column of each delivery uses the format that matches the most values,
    with ties resolved in list order.
    """

    run_time: datetime | None = None
    extra_rules: Sequence[Rule] = ()
    dedup_last: bool = False
    utc_offset: timedelta = UTC_OFFSET
    time_formats: Sequence[str] = ()

    def run_timestamp(self) -> str:
        """The run time on the local clock, like ``2024-05-15 05:30:00 UTC+05:30``."""
        run_time = self.run_time or datetime.now(UTC)
        run_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
        return run_time.astimezone(timezone(self.utc_offset)).strftime(
            "%Y-%m-%d %H:%M:%S %Z"
        )


DEFAULT_OPTIONS = IngestOptions()


def ingest_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Load JSON array files in path order, one run per file.

    Files that contain no JSON array or are too large to read whole do not produce a run. They are
    logged and recorded in ``broken_files``, and the remaining files are still loaded.
    """
    files, elements = read_json_arrays(spark, input_path)
    txn = Store(spark, store_path).begin()
    is_broken = F.col("record_index") < 0
    with Scratch(spark) as scratch:
        # Materializing the elements makes them splittable, so one large file can be validated in parallel.
        elements, metrics = scratch.save_and_measure(
            elements, broken=F.count_if(is_broken)
        )
        broken_files = elements.filter(is_broken)
        if metrics["broken"]:
            logger.warning(
                "%d files in %s hold no JSON array or are too large.",
                metrics["broken"],
                input_path,
            )
            reason = F.when(F.col("is_too_large"), "too_large").otherwise(
                "no_json_array"
            )
            txn.append(
                BROKEN_FILES,
                broken_files.withColumns(
                    {"version": F.lit(txn.version), "reason": reason}
                ),
            )
        delivery = F.col("source_file").alias("delivery")
        lines = elements.filter(~is_broken).select(
            delivery, F.col("record_index").alias("ingest_seq"), "payload"
        )
        readable_files = files.join(broken_files, "source_file", "left_anti").select(
            delivery
        )
        write_runs(txn, lines, options, expected=readable_files)
    txn.commit()
    return txn


def ingest_lines(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Load a JSON Lines file or directory as one run."""
    return ingest_run(
        Store(spark, store_path),
        read_json_lines(spark, input_path),
        input_path,
        options,
    )


def ingest_run(
    store: Store, lines: DataFrame, name: str, options: IngestOptions = DEFAULT_OPTIONS
) -> Snapshot:
    """Load lines (``ingest_seq``, ``payload``) as one run. An audit row is written even for empty input."""
    txn = store.begin()
    delivery = F.lit(name).alias("delivery")
    with Scratch(store.spark) as scratch:
        validated = _validate_lines(
            lines.withColumn("delivery", F.lit(0)), options, scratch
        ).withColumn("delivery", delivery)
        accepted, _ = split(validated)
        _write_tables(
            txn,
            validated,
            accepted,
            store.spark.range(1).select(delivery),
            options,
            scratch,
        )
    txn.commit()
    return txn


def ingest_deliveries(
    store: Store, lines: DataFrame, options: IngestOptions = DEFAULT_OPTIONS
) -> Snapshot:
    """Load each ``delivery`` as one run. Previously loaded deliveries are reloaded and get a new audit row."""
    txn = store.begin()
    write_runs(txn, lines, options)
    txn.commit()
    return txn


def resume_deliveries(
    store: Store, lines: DataFrame, options: IngestOptions = DEFAULT_OPTIONS
) -> Snapshot:
    """Resume a failed load of the same input, skipping and logging deliveries that already have an audit row."""
    return ingest_deliveries(
        store, filter_pending_deliveries(store.snapshot(), lines), options
    )


def filter_pending_deliveries(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return the lines of uncommitted deliveries. Committed deliveries are logged and dropped before parsing."""
    committed = snapshot.read(AUDIT).select(F.col("delivery").alias("committed"))
    is_committed = F.col("delivery").cast("string") == F.col("committed")
    skipped = (
        lines.groupBy("delivery").count().join(committed, is_committed, "left_semi")
    )
    summary = skipped.agg(
        F.count("*"), F.sum("count"), F.min("delivery"), F.max("delivery")
    ).first()
    if summary[0]:
        logger.warning(
            "Skipping %d committed deliveries with %d lines, from %s to %s.", *summary
        )
    return lines.join(committed, is_committed, "left_anti")


def write_runs(
    txn: Transaction,
    lines: DataFrame,
    options: IngestOptions = DEFAULT_OPTIONS,
    expected: DataFrame | None = None,
) -> None:
    """Write the rejected records, calls and audit rows for a set of runs. The caller must commit.

    ``lines`` has the columns ``delivery`` (which identifies and orders the runs), ``ingest_seq``, ``payload``
    and optionally ``source_file``. Deliveries listed in ``expected`` get an audit row even if they are empty.
    """
    with Scratch(txn.store.spark) as scratch:
        validated = _validate_lines(lines, options, scratch)
        accepted, _ = split(validated)
        _write_tables(
            txn,
            validated,
            scratch.save(_get_latest_calls(accepted)),
            expected,
            options,
            scratch,
        )


def _validate_lines(
    lines: DataFrame, options: IngestOptions, scratch: Scratch
) -> DataFrame:
    """Validate the lines of each ``delivery``. Reusing the result rescans the materialized records."""
    order_cols = [
        name for name in ("source_file", "ingest_seq") if name in lines.columns
    ]
    lineage_cols = [
        name
        for name in ("delivery", "split_start", *order_cols)
        if name in lines.columns
    ]
    validated = validate_records(
        _reparse_timestamps(
            parse_records(lines.select(*lineage_cols, "payload")),
            options.time_formats,
            scratch,
        ),
        order=order_cols,
        within=["delivery"],
        extra_rules=options.extra_rules,
        dedup_last=options.dedup_last,
        scratch=scratch,
        reread=True,
    )
    return (
        validated
        if "source_file" in order_cols
        else validated.withColumn("source_file", F.lit(None).cast("string"))
    )


def _reparse_timestamps(
    records: DataFrame, formats: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Reparse the timestamp fields from their raw values if custom formats are given."""
    if not formats:
        return records
    raw_records = records.withColumns(
        {field: F.col(sent_name(field)) for field in TIME_FIELDS}
    )
    if len(formats) == 1:
        return parse_with_format(raw_records, TIME_FIELDS, formats[0])
    materialized = scratch.save(raw_records)
    return parse_with_inferred_format(
        materialized,
        TIME_FIELDS,
        delivery="delivery",
        order="ingest_seq",
        formats=formats,
        scratch=scratch,
    )


def _get_latest_calls(accepted: DataFrame) -> DataFrame:
    """Return each call's fields from its latest run, with the ``delivery`` in which it first appeared."""
    first_delivery = F.min("delivery").alias("first_delivery")
    latest = deduplicate_by_priority(
        accepted.select(*FIELDS, "delivery"),
        ["call_id"],
        F.col("delivery"),
        first_delivery,
    )
    return latest.select(*FIELDS, F.col("first_delivery").alias("delivery"))


def _write_tables(
    txn: Transaction,
    validated: DataFrame,
    updates: DataFrame,
    expected: DataFrame | None,
    options: IngestOptions,
    scratch: Scratch,
) -> None:
    """Write the calls, quarantine and audit tables concurrently. ``updates`` has one record per call id."""
    previous_call_count = txn.count(CALLS)
    # Materialized ids have size statistics, so Spark can broadcast a small set and avoid shuffling the stored keys.
    outdated = (
        None
        if txn.is_empty(CALLS)
        else lookup_stored_rows(txn, CALLS, scratch.save(updates.select("call_id")))
    )

    def write_calls() -> None:
        txn.append(CALLS, enrich(updates.select(*FIELDS), options.utc_offset))

    def write_quarantine() -> None:
        numbered = (
            with_line_numbers(validated, scratch)
            if "split_start" in validated.columns
            else validated
        )
        versioned = numbered.withColumn("version", F.lit(txn.version))
        txn.append(
            QUARANTINE, reject_log(versioned, (*QUARANTINE_ORDER, "defect", "payload"))
        )

    def supersede_and_audit() -> None:
        new_calls = (
            updates
            if outdated is None
            else anti_join(updates, txn.supersede(CALLS, outdated), "call_id")
        )
        run_counts = scratch.save(_compute_run_counts(validated, new_calls, expected))
        audit_rows = _build_audit_rows(run_counts, txn.read(AUDIT), previous_call_count)
        txn.append(
            AUDIT,
            audit_rows.withColumn("run_timestamp", F.lit(options.run_timestamp())),
        )

    run_concurrently(
        txn.store.spark, write_calls, write_quarantine, supersede_and_audit
    )


def _compute_run_counts(
    validated: DataFrame, new_calls: DataFrame, expected: DataFrame | None
) -> DataFrame:
    count_inputs = [
        validated.select(
            "delivery", F.isnotnull("rejection_reason").alias("is_rejected")
        ),
        new_calls.select("delivery", F.lit(True).alias("is_new")),
        *([] if expected is None else [expected]),
    ]
    return (
        union_by_name(*count_inputs)
        .groupBy("delivery")
        .agg(
            F.count("is_rejected").alias("records_processed"),
            F.count_if("is_rejected").alias("records_rejected"),
            F.count_if(~F.col("is_rejected")).alias("records_loaded"),
            F.count("is_new").alias("new_calls"),
        )
    )


def _build_audit_rows(
    run_counts: DataFrame, previous_runs: DataFrame, previous_call_count: Column
) -> DataFrame:
    """Assign sequential run ids after the current maximum, and compute the calls table's row count after each run."""
    running_totals = {
        "runs": running_count(),
        "added_calls": running_sum(F.col("new_calls")),
    }
    return with_running_aggregates(
        run_counts, [], ["delivery"], running_totals
    ).withColumns(
        {
            "id": F.coalesce(previous_runs.agg(F.max("id")).scalar(), F.lit(0))
            + F.col("runs"),
            "stored_calls": previous_call_count + F.col("added_calls"),
        }
    )
