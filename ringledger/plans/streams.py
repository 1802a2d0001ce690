"""Run the streaming jobs against the source tables.

Each table is written to the job's input directory in two batches, in arrival order. The job stops after
the first batch and resumes from its checkpoint for the second, simulating consecutive scheduled runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.plans.inputs import create_temp_store
from ringledger.scratch import Scratch
from ringledger.sources.store import Store
from ringledger.sources.tables import read_feed, read_table
from ringledger.streaming.corrections import CorrectedAgentTotals
from ringledger.streaming.events import CallDurations, EventTable
from ringledger.streaming.feed import CallIngest, FaultMonitor
from ringledger.streaming.job import StreamJob
from ringledger.streaming.sessions import RedialSessions
from ringledger.streaming.windows import DropAlerts, LiveConnectRate

# Numeric arrival-order expression for each source table. Raw calls arrive in whole daily batches.
_ARRIVAL_ORDER = {
    "raw_calls": "unix_date(batch_date)",
    "call_events": "event_id",
    "call_backfills": "backfill_seq",
}


def stream_ingest_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the daily batches of ``raw_calls`` and return the resulting calls table."""
    return _run_stream_job(
        CallIngest(), create_temp_store(spark), read_feed(spark, sf_dir)
    )


def stream_fault_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records and validation errors in ``raw_calls`` per emitter and arrival hour."""
    return _run_stream_job(
        FaultMonitor(), create_temp_store(spark), read_feed(spark, sf_dir)
    )


def stream_dedup_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the events in ``call_events``."""
    return _run_stream_job(
        EventTable(), create_temp_store(spark), read_table(spark, sf_dir, "call_events")
    )


def stream_call_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calls in ``call_events`` with their durations, including calls missing a start or end event."""
    return _run_stream_job(
        CallDurations(),
        create_temp_store(spark),
        read_table(spark, sf_dir, "call_events"),
    )


def stream_live_connect_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connect rate per language and 15-minute window, with a count of excluded late events."""
    return _run_stream_job(
        LiveConnectRate(),
        create_temp_store(spark),
        read_table(spark, sf_dir, "call_events"),
    )


def stream_agent_drop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 30-minute sliding windows in which an agent ended at least five calls with a drop rate above 50%."""
    return _run_stream_job(
        DropAlerts(), create_temp_store(spark), read_table(spark, sf_dir, "call_events")
    )


def stream_redial_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize repeated calls to the same phone number, allowing gaps of up to 30 minutes."""
    return _run_stream_job(
        RedialSessions(),
        create_temp_store(spark),
        read_table(spark, sf_dir, "call_events"),
    )


def stream_corrected_agent_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-agent totals for ``call_history`` after streaming upserts from ``call_backfills``."""
    job = CorrectedAgentTotals()
    store = create_temp_store(spark)
    job.seed(store, read_table(spark, sf_dir, "call_history"))
    return _run_stream_job(job, store, read_table(spark, sf_dir, "call_backfills"))


def _run_stream_job(job: StreamJob, store: Store, source_df: DataFrame) -> DataFrame:
    arrival_order = F.expr(_ARRIVAL_ORDER[job.source])
    (split_point,) = source_df.agg(F.avg(arrival_order).cast("bigint")).first()
    with Scratch(store.spark) as scratch:
        input_dir = scratch.path("inbox")
        for batch_filter in (arrival_order <= split_point, arrival_order > split_point):
            source_df.filter(batch_filter).write.mode("append").parquet(input_dir)
            job.catch_up(store, input_dir)
    return job.result(store.snapshot())
