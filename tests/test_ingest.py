"""Tests for the ingest and quarantine replay jobs. Invalid records are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ringledger.jobs import ingest
from ringledger.jobs.replay import replay_quarantine
from ringledger.jobs.tables import AUDIT, BROKEN_FILES, CALLS, QUARANTINE, RUN_COUNTS
from ringledger.jobs.upkeep import get_storage_usage
from ringledger.plans.inputs import create_history_store
from ringledger.plans.loads import ingest_call_lines
from ringledger.schema import CALL_COLUMNS
from ringledger.sources.store import Store, Transaction
from ringledger.sources.tables import read_table
from tests.awkward import build_edge_case_tables
from tests.builders import ABSENT, at, feed, build_source_df, line, record, write_tables
from tests.comparison import (
    collect_column,
    in_any_order,
    collect_rows,
    settings,
    traffic,
)

MIDNIGHT_RUN_OPTIONS = ingest.IngestOptions(run_time=datetime(2024, 5, 15))


def read_audit_rows(store):
    return collect_rows(
        store.read(AUDIT).orderBy("id"), "id", *RUN_COUNTS, "stored_calls"
    )


def read_store_contents(store):
    return [
        in_any_order(collect_rows(store.read(table).drop("version")))
        for table in (CALLS, QUARANTINE, AUDIT)
    ]


def test_deduplication_keeps_first_record_within_file_and_last_across_files(
    spark, store, tmp_path, caplog
):
    records_by_file = {
        "1.json": [
            record("C1", agent_id="first"),
            record("C1", agent_id="second"),
            record("C2", agent_id="early"),
        ],
        "2.json": [
            record("C2", agent_id="late", start=at(10**6)),
            record("C1", seconds=-1),
            json.dumps(record("C3")),
        ],
        "3.json": [],
    }
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for filename, records in records_by_file.items():
        (inbox_dir / filename).write_text(f"[{','.join(records)}]")
    (inbox_dir / "2b.json").write_text(f"[{record('C4')},")

    ingest.ingest_files(spark, str(inbox_dir), store.path)
    assert sorted(collect_rows(store.read(CALLS), "call_id", "agent_id")) == [
        ("C1", "first"),
        ("C2", "late"),
    ]
    assert read_audit_rows(store) == [(1, 3, 1, 2, 2), (2, 3, 2, 1, 2), (3, 0, 0, 0, 2)]
    assert collect_column(
        store.read(BROKEN_FILES), F.substring_index("source_file", "/", -1)
    ) == ["2b.json"]
    assert "hold no JSON array" in caplog.text
    filename = F.substring_index("delivery", "/", -1)
    assert sorted(
        collect_rows(store.read(QUARANTINE), filename, "ingest_seq", "rejection_reason")
    ) == [
        ("1.json", 1, "duplicate: call_id C1 already seen"),
        ("2.json", 1, "negative_duration"),
        ("2.json", 2, "malformed_json"),
    ]


def test_rerun_leaves_calls_unchanged_and_appends_audit_row(spark, store):
    lines_df = feed(spark, [record("C1"), record(None), record("C1"), "{"])
    first_run_rows = in_any_order(
        collect_rows(ingest.ingest_run(store, lines_df, "day").read(CALLS))
    )
    assert (
        in_any_order(
            collect_rows(ingest.ingest_run(store, lines_df, "day").read(CALLS))
        )
        == first_run_rows
    )
    assert read_audit_rows(store) == [(1, 4, 2, 2, 2), (2, 4, 2, 2, 2)]


def test_load_and_rerun_avoid_redundant_shuffles_and_writes(spark, store):
    # Incompressible synthetic agent IDs dominate row size, so byte counts show how many times records are copied.
    rng = random.Random(5)
    call_count = 500
    id_length = 8000
    payloads = [
        record(f"C{number}", agent_id=rng.randbytes(id_length // 2).hex())
        for number in range(call_count)
    ]
    lines_df = feed(spark, [*payloads, record("C1")])
    for _ in range(2):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), traffic(
            spark
        ) as io_bytes:
            ingest.ingest_run(store, lines_df, "day")
        assert {
            metric: round(size / (call_count * id_length))
            for metric, size in io_bytes.items()
        } == {"shuffled": 1, "written": 2}
    assert read_audit_rows(store) == [
        (run_id, call_count + 1, 1, call_count, call_count) for run_id in (1, 2)
    ]


def test_small_load_does_not_shuffle_existing_ids(spark, store):
    rng = random.Random(7)
    call_count = 500
    id_length = 2000
    ingest.ingest_run(
        store,
        feed(
            spark,
            [record(rng.randbytes(id_length // 2).hex()) for _ in range(call_count)],
        ),
        "all",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}), traffic(
        spark
    ) as io_bytes:
        ingest.ingest_run(store, feed(spark, [record("C1")]), "one")
    assert 0 < io_bytes["shuffled"] < call_count * id_length / 10


@pytest.mark.parametrize("content", ["", "\n{\n"])
def test_empty_or_fully_rejected_delivery_is_audited(spark, store, tmp_path, content):
    (tmp_path / "calls.jsonl").write_text(content)
    loaded = ingest.ingest_lines(spark, str(tmp_path / "calls.jsonl"), store.path)
    assert loaded.has(CALLS) and loaded.read(CALLS).dtypes == list(CALL_COLUMNS.items())
    assert read_audit_rows(store) == [
        (1, content.count("\n"), content.count("\n"), 0, 0)
    ]


def test_calls_with_extreme_dates_can_be_upserted(spark, store):
    start_times = {
        "C1": datetime(1, 1, 1),
        "C2": datetime(1582, 10, 10),
        "C3": datetime(9999, 12, 31, 23),
    }
    ingest.ingest_run(
        store,
        feed(
            spark,
            [record(call_id, start=start) for call_id, start in start_times.items()],
        ),
        "odd",
    )
    dates = collect_column(
        store.read(CALLS).orderBy("call_id"), F.col("call_date").cast("string")
    )
    assert dates == ["0001-01-01", "1582-10-10", "+10000-01-01"]
    ingest.ingest_run(
        store, feed(spark, [record(call_id) for call_id in start_times]), "corrected"
    )
    assert collect_column(store.read(CALLS), "call_date") == [date(2024, 1, 3)] * 3


def test_incremental_load_resumed_after_commit_failure_matches_bulk_load(
    spark, store, tmp_path, monkeypatch
):
    lines_df = build_source_df(
        spark, "raw_calls", build_edge_case_tables()["raw_calls"]
    ).withColumnRenamed("batch_date", "delivery")
    bulk_store = Store(spark, str(tmp_path / "at_once"))
    ingest.ingest_deliveries(bulk_store, lines_df, MIDNIGHT_RUN_OPTIONS)

    for batch_date in (date(2024, 5, 1), date(2024, 5, 2)):
        ingest.resume_deliveries(
            store,
            lines_df.filter(F.col("delivery") <= batch_date),
            MIDNIGHT_RUN_OPTIONS,
        )
    contents_before_failure = read_store_contents(store)

    def fail_commit(transaction):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "commit", fail_commit)
        ingest.resume_deliveries(store, lines_df, MIDNIGHT_RUN_OPTIONS)
    assert read_store_contents(store) == contents_before_failure

    for _ in range(2):
        ingest.resume_deliveries(store, lines_df, MIDNIGHT_RUN_OPTIONS)
        assert read_store_contents(store) == read_store_contents(bulk_store)


def test_redelivery_is_loaded_and_audited_unless_resuming(spark, store, caplog):
    original_df, redelivered_df = (
        feed(spark, payloads).withColumnRenamed("batch_date", "delivery")
        for payloads in (
            [record("C1")],
            [record("C1", agent_id="corrected"), record("C2")],
        )
    )
    ingest.ingest_deliveries(store, original_df)
    ingest.resume_deliveries(store, redelivered_df)
    assert (
        "Skipping 1 committed deliveries with 2 lines, from 2024-05-01" in caplog.text
    )
    assert read_audit_rows(store) == [(1, 1, 0, 1, 1)]

    ingest.ingest_deliveries(store, redelivered_df)
    assert sorted(collect_rows(store.read(CALLS), "call_id", "agent_id")) == [
        ("C1", "corrected"),
        ("C2", "A1"),
    ]
    assert read_audit_rows(store) == [(1, 1, 0, 1, 1), (2, 2, 0, 2, 2)]


def test_upsert_into_history_writes_only_incoming_calls(spark, sample_tables):
    store = create_history_store(spark, sample_tables)
    lines_df = read_table(spark, sample_tables, "raw_calls")
    initial_count = store.read(CALLS).count()
    loaded = ingest.ingest_run(
        store, lines_df.filter("batch_date = '2024-05-03'"), "day"
    )
    ((_, _, _, loaded_count, final_count),) = read_audit_rows(store)
    assert (
        sum(collect_column(get_storage_usage(store, CALLS), "rows_on_disk"))
        == initial_count + loaded_count
    )
    assert (
        initial_count + loaded_count - loaded.read(CALLS.superseded).count()
        == final_count
        == loaded.read(CALLS).count()
        < initial_count + loaded_count
    )


@pytest.mark.parametrize("split_bytes", [2000, 10**8])
def test_quarantine_preserves_line_numbers_regardless_of_split_size(
    spark, store, tmp_path, split_bytes
):
    (tmp_path / "inbox").mkdir()
    for filename in "abc":
        lines = [
            "{" if line_number in (1, 25, 40) else record(f"{filename}{line_number}")
            for line_number in range(1, 41)
        ]
        (tmp_path / "inbox" / filename).write_text("\n".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        rejects_df = ingest.ingest_lines(
            spark, str(tmp_path / "inbox"), store.path
        ).read(QUARANTINE)
    source_locations = collect_rows(
        rejects_df, F.substring_index("source_file", "/", -1), "ingest_seq"
    )
    assert sorted(source_locations) == [
        (filename, line_number) for filename in "abc" for line_number in (1, 25, 40)
    ]


def test_assigns_line_numbers_without_shuffling_rejected_payloads(
    spark, store, tmp_path
):
    rng = random.Random(8)
    line_count = 500
    line_length = 2000
    (tmp_path / "noise.jsonl").write_text(
        "\n".join(rng.randbytes(line_length // 2).hex() for _ in range(line_count))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}), traffic(
        spark
    ) as io_bytes:
        loaded = ingest.ingest_lines(spark, str(tmp_path / "noise.jsonl"), store.path)
    assert sorted(collect_column(loaded.read(QUARANTINE), "ingest_seq")) == list(
        range(1, line_count + 1)
    )
    assert 0 < io_bytes["shuffled"] < line_count * line_length / 10


def test_json_lines_ingest_writes_less_than_half_of_raw_payload_size(spark, tmp_path):
    payloads = [
        record(f"C{number % 9000}", agent_id=f"A{number // 9000}")
        for number in range(10_000)
    ]
    tables_dir = write_tables(
        tmp_path,
        raw_calls=[line(*indexed_payload) for indexed_payload in enumerate(payloads)][
            ::-1
        ],
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), traffic(spark) as io_bytes:
        calls_df = ingest_call_lines(spark, tables_dir)
    assert sorted(collect_rows(calls_df, "call_id", "agent_id")) == sorted(
        (f"C{number}", "A0") for number in range(9000)
    )
    assert 0 < io_bytes["written"] < sum(map(len, payloads)) / 2


def test_oversized_file_is_reported_and_valid_files_still_load(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for filename, content in {
        "large": f"[{record('C1')}{' ' * 1000}]",
        "small": f"[{record('C2')}]",
        "zero": "",
    }.items():
        (tmp_path / "inbox" / filename).write_text(content)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        loaded = ingest.ingest_files(spark, str(tmp_path / "inbox"), store.path)
    assert collect_column(loaded.read(CALLS), "call_id") == ["C2"]
    broken_files = collect_rows(
        loaded.read(BROKEN_FILES), F.substring_index("source_file", "/", -1), "reason"
    )
    assert sorted(broken_files) == [("large", "too_large"), ("zero", "no_json_array")]


def test_run_timestamp_is_formatted_in_local_time():
    assert MIDNIGHT_RUN_OPTIONS.run_timestamp() == "2024-05-15 05:30:00 UTC+05:30"
    tz_aware_time = datetime(2024, 5, 15, tzinfo=timezone(timedelta(hours=2)))
    assert (
        ingest.IngestOptions(run_time=tz_aware_time).run_timestamp()
        == "2024-05-15 03:30:00 UTC+05:30"
    )


def test_replay_recovers_each_call_once_without_overwriting_existing_calls(
    spark, store
):
    repairable_fields = {
        "language": " hindi",
        "retry_flag": 1,
        "start_time": "2024-01-03 12:00:00Z",
    }
    payloads = [
        record("C1", agent_id="loaded"),
        record("C1", agent_id="repeat"),
        record("C1", agent_id="late", **repairable_fields),
        record("C2", agent_id="repaired", **repairable_fields),
        record("C2", agent_id="second", **repairable_fields),
        record("C3", agent_id=ABSENT),
    ]
    ingest.ingest_run(store, feed(spark, payloads), "day")

    statuses = collect_column(replay_quarantine(store).orderBy("ingest_seq"), "status")
    assert statuses == ["duplicate", "recovered", "duplicate", "still_bad"]
    assert sorted(
        collect_rows(
            store.read(CALLS),
            "call_id",
            "agent_id",
            "language",
            "retry_flag",
            "call_hour",
        )
    ) == [
        ("C1", "loaded", "Hindi", False, 17),
        ("C2", "repaired", "Hindi", True, 17),
    ]
    assert sorted(collect_column(store.read(QUARANTINE), "ingest_seq")) == [1, 2, 4, 5]

    contents_after_first_replay = read_store_contents(store)
    assert "recovered" not in collect_column(replay_quarantine(store), "status")
    assert read_store_contents(store) == contents_after_first_replay
