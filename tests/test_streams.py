"""Streaming results match batch results regardless of batching, input order, restarts or replays."""

import os
import random
from datetime import timedelta
from itertools import groupby, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringledger.jobs.tables import AUDIT, QUARANTINE
from ringledger.plans import streams_sql
from ringledger.sources.store import Snapshot, Transaction, partition_of
from ringledger.sources.tables import read_table
from ringledger.streaming.corrections import CorrectedAgentTotals
from ringledger.streaming.events import CallDurations, EventTable
from ringledger.streaming.feed import CallIngest, FaultMonitor
from ringledger.streaming.sessions import RedialSessions
from ringledger.streaming.windows import DropAlerts, LiveConnectRate
from tests.awkward import build_edge_case_tables
from tests.builders import DAY, build_arrow_table, at, call, event
from tests.comparison import assert_matches_sql, collect_column, collect_rows


@pytest.fixture
def deliver(store, tmp_path):
    """Write rows to a job's input directory, process all available input, and return the result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(job, rows):
        if rows:
            pq.write_table(
                build_arrow_table(job.source, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.catch_up(store, str(input_dir))
        return job.result(store.snapshot())

    return process_batch


@pytest.fixture
def deliver_with_crashes(deliver, monkeypatch):
    """Process three batches, crashing and restarting just after the second commit and just before the third."""
    original_commit = Transaction.commit

    def crash_before_commit(transaction):
        raise ConnectionError("made-up crash")

    def crash_after_commit(transaction):
        original_commit(transaction)
        crash_before_commit(transaction)

    def process_batches(job, first_batch, second_batch, third_batch):
        deliver(job, first_batch)
        for rows, failing_commit in (
            (second_batch, crash_after_commit),
            (third_batch, crash_before_commit),
        ):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Transaction, "commit", failing_commit)
                deliver(job, rows)
            result = deliver(job, [])
        return result

    return process_batches


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (FaultMonitor(), streams_sql.STREAM_FAULT_MONITOR),
        (EventTable(), streams_sql.STREAM_DEDUP_EVENTS),
        (CallDurations(), streams_sql.STREAM_CALL_DURATIONS),
        (LiveConnectRate(), streams_sql.STREAM_LIVE_CONNECT_RATE),
        (DropAlerts(), streams_sql.STREAM_AGENT_DROP_ALERTS),
        (RedialSessions(), streams_sql.STREAM_REDIAL_SESSIONS),
        (CorrectedAgentTotals(), streams_sql.STREAM_CORRECTED_AGENT_TOTALS),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_shuffled_input_with_crashes(
    spark, store, awkward, deliver_with_crashes, job, statement
):
    rows = build_edge_case_tables()[job.source]
    random.Random(9).shuffle(rows)
    if isinstance(job, CorrectedAgentTotals):
        job.seed(store, read_table(spark, awkward, "call_history"))
    result = deliver_with_crashes(job, rows[0::3], rows[1::3], rows[2::3])
    assert not result.isEmpty()
    assert_matches_sql(result, awkward, statement)


def test_batches_are_loaded_audited_and_quarantined_exactly_once(
    store, awkward, deliver_with_crashes
):
    raw_rows = sorted(
        build_edge_case_tables()["raw_calls"], key=lambda row: row["batch_date"]
    )
    batches = [
        list(rows) for _, rows in groupby(raw_rows, key=lambda row: row["batch_date"])
    ]
    assert_matches_sql(
        deliver_with_crashes(CallIngest(), *batches),
        awkward,
        streams_sql.STREAM_INGEST_CALLS,
    )

    audit_df = store.read(AUDIT).orderBy("id")
    assert collect_column(audit_df, "records_processed") == [
        len(rows) for rows in batches
    ]
    quarantined = collect_column(store.read(QUARANTINE), "ingest_seq")
    assert (
        len(quarantined)
        == len(set(quarantined))
        == sum(collect_column(audit_df, "records_rejected"))
    )


def test_call_completes_as_soon_as_second_event_arrives(deliver):
    job = CallDurations()
    assert collect_rows(deliver(job, [event(2, "ended", 90)]), "status") == [
        ("no_start",)
    ]
    assert collect_rows(
        deliver(job, [event(1, "started")]), "status", "call_duration_seconds"
    ) == [("complete", 90.0)]


def test_stream_compacts_tables_periodically(store, deliver, monkeypatch):
    monkeypatch.setattr(CallDurations, "compact_every", 2)
    for event_id, event_type in enumerate(["started", "ended"]):
        calls_df = deliver(CallDurations(), [event(event_id, event_type)])
    assert (
        collect_column(calls_df, "status") == ["complete"]
        and len(calls_df.inputFiles()) == 1
    )


def test_ingests_late_file_with_old_modification_time(deliver, tmp_path):
    job = EventTable()
    delayed_path = tmp_path / "delayed.parquet"
    deliver(job, [event(2)])
    pq.write_table(build_arrow_table(job.source, [event(1)]), delayed_path)
    os.utime(delayed_path, (0, at(0).timestamp()))
    delayed_path.rename(tmp_path / "inbox" / delayed_path.name)
    assert sorted(collect_column(deliver(job, []), "event_id")) == [1, 2]


def test_later_events_retract_alert(deliver):
    job = DropAlerts()
    alerts_df = deliver(
        job, [event(event_id, call_outcome="dropped") for event_id in range(5)]
    )
    assert sorted(collect_column(alerts_df, "window_start")) == [
        at(-1200),
        at(-600),
        at(0),
    ]
    assert deliver(job, [event(event_id) for event_id in range(5, 10)]).isEmpty()


def test_late_dial_merges_sessions_across_midnight(deliver):
    job, midnight = RedialSessions(), 12 * 3600
    dials = [
        event(n, "started", midnight + offset)
        for n, offset in enumerate((-1900, -1800, 1800, 1900, 0))
    ]
    assert collect_column(deliver(job, dials[:4]), "dials") == [2, 2]
    merged_sessions = collect_rows(
        deliver(job, dials[3:]), "first_start", "last_start", "dials"
    )
    assert merged_sessions == [(at(midnight - 1900), at(midnight + 1900), 5)]


def test_totals_handle_extreme_amount_and_are_exact_after_correction(deliver):
    job = CorrectedAgentTotals()
    initial_metadata = {"batch_date": DAY, "backfill_seq": 1}
    calls = [
        call("C1", **initial_metadata),
        call("C2", amount_promised=1e36, **initial_metadata),
    ]
    assert collect_column(deliver(job, calls), "total_amount") == [1e36]
    correction = call(
        "C2", amount_promised=0.01, batch_date=DAY + timedelta(1), backfill_seq=2
    )
    assert collect_column(deliver(job, [correction]), "total_amount") == [10.51]


@pytest.mark.parametrize(
    "job",
    [
        CallDurations(),
        LiveConnectRate(),
        DropAlerts(),
        RedialSessions(),
        CorrectedAgentTotals(),
    ],
    ids=lambda job: job.name,
)
def test_small_batch_scans_only_affected_partitions_without_state_store(
    store, deliver, monkeypatch, job
):
    def build_events(first_id, days):
        return [
            event(
                event_id,
                event_type,
                86_400 * day,
                call_id=f"C{day}",
                batch_date=DAY,
                backfill_seq=-event_id,
            )
            for event_id, (day, event_type) in enumerate(
                product(days, ("started", "ended")), first_id
            )
        ]

    def scan_spy(snapshot, table, directories):
        scanned_partitions.setdefault(table.name, set()).update(
            map(partition_of, directories)
        )
        return original_scan(snapshot, table, directories)

    deliver(job, build_events(0, range(20)))
    original_scan = Snapshot._scan
    monkeypatch.setattr(Snapshot, "_scan", scan_spy)
    monkeypatch.setattr(
        type(job),
        "result",
        lambda job, snapshot: [snapshot.added(table) for table in job.tables],
    )
    for batch_number in (1, 2):
        scanned_partitions = {}
        deliver(job, build_events(100 * batch_number, [batch_number, 19]))
        assert all(len(scanned_partitions[table.name]) <= 2 for table in job.tables)
    assert not Path(job.checkpoint_path(store), "state").exists()
