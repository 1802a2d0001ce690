"""End-to-end load jobs. Each runs against a new store and returns the resulting data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics import reports
from ringledger.functions.arithmetic import sum_or_zero
from ringledger.jobs import backfill, ingest, publish, upkeep
from ringledger.jobs.replay import replay_quarantine
from ringledger.jobs.tables import AUDIT, CALLS, RUN_COUNTS, TYPED_CALLS
from ringledger.operators.aggregates import merge_single_rows, union_by_name
from ringledger.operators.records import extract_raw_fields
from ringledger.operators.time_formats import PARTNER_FORMATS
from ringledger.plans.inputs import create_history_store, create_temp_store
from ringledger.scratch import Scratch, scratch_path
from ringledger.sources.archive import unpack_files, unpacked_file_id
from ringledger.sources.json_files import read_json_arrays, write_json_lines
from ringledger.sources.store import Store
from ringledger.sources.tables import read_feed, read_table

FIRST_RUN_TIME = datetime(2024, 5, 15, 0, 0)
RERUN_TIME = datetime(2024, 5, 15, 1, 0)


def read_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpack and read ``call_files``, returning one row per array element and one per malformed file."""
    _, elements = read_json_arrays(
        spark, _unpack_call_files(spark, sf_dir, Scratch(spark))
    )
    status = F.when(F.col("record_index") < 0, "broken_file").when(
        F.col("is_object"), "object"
    )
    return extract_raw_fields(elements).select(
        unpacked_file_id(F.col("source_file")).alias("file_id"),
        "record_index",
        status.otherwise("not_object").alias("status"),
        "call_id",
        F.array_size(F.array_distinct(F.json_object_keys("payload"))).alias(
            "key_count"
        ),
        F.col("payload").alias("record_json"),
    )


def ingest_call_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpack ``call_files``, ingest each file as a separate run, and return the calls table."""
    with Scratch(spark) as scratch:
        input_dir = _unpack_call_files(spark, sf_dir, scratch)
        return ingest.ingest_files(spark, input_dir, scratch_path(spark, "store")).read(
            CALLS
        )


def ingest_call_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``raw_calls`` as gzipped JSON Lines, ingest the files in one run, and return the calls table."""
    with Scratch(spark) as scratch:
        input_dir = scratch.path("lines")
        write_json_lines(
            read_table(spark, sf_dir, "raw_calls"),
            input_dir,
            order="ingest_seq",
            compression="gzip",
        )
        return ingest.ingest_lines(spark, input_dir, scratch_path(spark, "store")).read(
            CALLS
        )


def ingest_daily_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the daily batches of ``raw_calls`` into the stored history and return the calls table."""
    return ingest.ingest_deliveries(
        create_history_store(spark, sf_dir), _read_daily_deliveries(spark, sf_dir)
    ).read(CALLS)


def ingest_guessed_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest ``partner_calls``, inferring timestamp formats per daily batch, and return the calls table."""
    lines = read_feed(spark, sf_dir, "partner_calls").withColumnRenamed(
        "batch_date", "delivery"
    )
    options = ingest.IngestOptions(time_formats=PARTNER_FORMATS)
    return ingest.ingest_deliveries(create_temp_store(spark), lines, options).read(
        CALLS
    )


def ingestion_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the daily batches and return the audit log, with the new runs appended to ``ingestion_log``."""
    store = _create_audited_store(spark, sf_dir)
    options = ingest.IngestOptions(run_time=FIRST_RUN_TIME)
    return ingest.ingest_deliveries(
        store, _read_daily_deliveries(spark, sf_dir), options
    ).read(AUDIT)


def ingest_rerun_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest ``raw_calls`` twice and return the audit log. Both runs are logged, but the rerun adds no calls."""
    store = _create_audited_store(spark, sf_dir)
    lines = read_feed(spark, sf_dir)
    for run_time in (FIRST_RUN_TIME, RERUN_TIME):
        ingest.ingest_run(
            store, lines, "raw_calls", ingest.IngestOptions(run_time=run_time)
        )
    return store.read(AUDIT).drop("delivery")


def ingest_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure just before the last daily batch commits, resume ingestion, and return the audit log."""
    store = create_temp_store(spark)
    lines = _read_daily_deliveries(spark, sf_dir)
    (last_batch_date,) = (
        read_table(spark, sf_dir, "raw_calls").agg(F.max("batch_date")).first()
    )
    ingest.ingest_deliveries(store, lines.filter(F.col("delivery") < last_batch_date))

    uncommitted_txn = store.begin()
    ingest.write_runs(
        uncommitted_txn, lines.filter(F.col("delivery") == last_batch_date)
    )

    audit = ingest.resume_deliveries(store, lines).read(AUDIT)
    batch_date = F.col("delivery").cast("date").alias("batch_date")
    return audit.select(
        batch_date, F.col("id").alias("run_id"), *RUN_COUNTS, "stored_calls"
    )


def raw_feed_to_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest ``raw_calls``, publish the reports, and return the run's record counts and key metrics in one row."""
    store = _create_loaded_store(spark, sf_dir)
    published = publish.publish_reports(
        spark, store.path, scratch_path(spark, "reports")
    )
    return merge_single_rows(
        store.read(AUDIT).select(
            "records_processed", "records_loaded", "records_rejected"
        ),
        published["connect_rate_by_language"]
        .limit(1)
        .selectExpr("language AS best_language", "connect_rate_pct"),
        reports.peak_callback_hour(published["top_callback_hours"]).toDF(
            "peak_callback_hour", "callback_rate_pct"
        ),
        reports.long_call_share(published["duration_profile"]).selectExpr(
            "pct_of_total AS long_call_pct"
        ),
        published["top_agents"].limit(1).selectExpr("agent_id AS top_agent"),
        reports.peak_day(published["daily_volume_trend"]).toDF(
            "peak_day", "peak_day_calls"
        ),
    )


def replay_repaired_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest ``raw_calls``, repair and replay the quarantined records, and return the status of each."""
    return replay_quarantine(_create_loaded_store(spark, sf_dir)).select(
        "ingest_seq", "call_id", "status"
    )


def store_calls_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the enriched history partitioned by local date and return summary statistics per partition."""
    calls = create_history_store(spark, sf_dir).read(CALLS)
    return calls.groupBy("call_date").agg(
        F.count("*").alias("total_calls"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count_if("is_amount_imputed").alias("imputed_amounts"),
        F.sum("amount_promised").alias("total_amount"),
    )


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed history, upsert ``call_backfills`` into it, and return the table."""
    store = create_temp_store(spark)
    backfill.write_typed_calls(store, read_table(spark, sf_dir, "call_history"))
    backfill.merge_backfills(store, read_table(spark, sf_dir, "call_backfills"))
    return store.read(TYPED_CALLS)


def compact_calls_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge ``call_backfills`` batch by batch, compact and vacuum, and return row and file counts per date."""
    store = create_temp_store(spark)
    backfills = read_table(spark, sf_dir, "call_backfills")
    backfill.write_typed_calls(store, read_table(spark, sf_dir, "call_history"))
    for (batch_date,) in sorted(backfills.select("batch_date").distinct().collect()):
        backfill.merge_backfills(
            store, backfills.filter(F.col("batch_date") == batch_date)
        )
    upkeep.compact_and_vacuum(spark, store.path, [TYPED_CALLS])

    counts = [
        F.count("*").alias("total_calls"),
        F.count("backfill_seq").alias("backfilled_calls"),
    ]
    metrics = union_by_name(
        store.read(TYPED_CALLS).groupBy("call_date").agg(*counts),
        upkeep.get_storage_usage(store, TYPED_CALLS),
    )
    return metrics.groupBy("call_date").agg(
        *[sum_or_zero(F.col(name)).alias(name) for name in metrics.columns[1:]]
    )


def backfill_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview merging ``call_backfills`` into the history, returning the change for each backfilled call."""
    return backfill.preview_merge(
        read_table(spark, sf_dir, "call_history"),
        read_table(spark, sf_dir, "call_backfills"),
    )


def refresh_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history's daily trend, refresh it from ``call_backfills``, and return the affected dates."""
    store = create_temp_store(spark)
    history = read_table(spark, sf_dir, "call_history")
    backfill.write_daily_trend(store, history)
    txn = store.begin()
    backfills = read_table(spark, sf_dir, "call_backfills")
    affected_dates = backfill.refresh_daily_trend(
        txn, history, backfills, Scratch(spark)
    )
    txn.commit()
    return affected_dates.drop("is_weekend")


def _unpack_call_files(spark: SparkSession, sf_dir: str, scratch: Scratch) -> str:
    output_dir = scratch.path("files")
    unpack_files(read_table(spark, sf_dir, "call_files"), output_dir)
    return output_dir


def _read_daily_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_feed(spark, sf_dir).withColumnRenamed("batch_date", "delivery")


def _create_loaded_store(spark: SparkSession, sf_dir: str) -> Store:
    store = create_temp_store(spark)
    ingest.ingest_run(store, read_feed(spark, sf_dir), "raw_calls")
    return store


def _create_audited_store(spark: SparkSession, sf_dir: str) -> Store:
    store = create_temp_store(spark)
    previous_runs = read_table(spark, sf_dir, "ingestion_log")
    store.write(
        AUDIT,
        previous_runs.withColumns(
            {"stored_calls": F.lit(None), "delivery": F.lit(None)}
        ),
    )
    return store
