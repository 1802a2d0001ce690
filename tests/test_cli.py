"""End-to-end CLI tests, from raw file ingestion to reports and exports. Invalid records are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringledger.cli import BROKEN_FILES_STATUS, main
from ringledger.jobs.tables import CALLS
from ringledger.sources.store import Store
from ringledger.streaming.corrections import CorrectedAgentTotals
from tests.builders import ABSENT, DAY, build_arrow_table, call, event, record
from tests.comparison import in_any_order, collect_rows

REPORTS = {
    "connect_rate_by_language",
    "top_callback_hours",
    "duration_profile",
    "top_agents",
    "daily_volume_trend",
}


@pytest.fixture
def run(spark, store):
    return lambda command, *args: main(
        [command, "--store", store.path, *map(str, args)]
    )


def write_json_array(directory, filename, *records):
    (directory / filename).write_text(f"[{','.join(records)}]")
    return directory / filename


def read_csv_rows(directory):
    return [
        row
        for part_file in sorted(Path(directory).glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_reruns_overwrite_reject_log_and_report_files(run, tmp_path, capsys):
    log_dir = tmp_path / "log"
    reports_dir = tmp_path / "reports"
    first_file = write_json_array(
        tmp_path,
        "1.json",
        record("C1", seconds=-5),
        record("C2", language=ABSENT),
        record("C3"),
    )
    assert run("ingest", "--input", first_file, "--reject-log", log_dir) == 0
    assert "negative_duration" in capsys.readouterr().out
    rejects = read_csv_rows(log_dir)
    assert [
        (row["rejection_reason"], row["call_duration_seconds"]) for row in rejects
    ] == [
        ("missing_field: language", ""),
        ("negative_duration", "-5.0"),
    ]
    run("report", "--output", reports_dir)
    (reports_dir / "notes.txt").write_text("mine")

    run(
        "ingest",
        "--input",
        write_json_array(tmp_path, "2.json", record("C4", call_outcome="dropped")),
        "--reject-log",
        log_dir,
    )
    run("report", "--output", reports_dir)
    assert read_csv_rows(log_dir) == []
    assert {path.stem for path in reports_dir.glob("*.csv")} == REPORTS
    assert (reports_dir / "notes.txt").read_text() == "mine"
    assert (reports_dir / "connect_rate_by_language.csv").read_text().splitlines() == [
        "language,total_calls,connected_calls,connect_rate_pct",
        "Hindi,2,1,50.0",
    ]


def test_malformed_file_sets_exit_status_and_empty_reports_have_headers(run, tmp_path):
    assert (
        run("ingest", "--input", write_json_array(tmp_path, "cut.json", "{"))
        == BROKEN_FILES_STATUS
    )
    run("report", "--output", tmp_path / "reports")
    assert [
        len(path.read_text().splitlines())
        for path in (tmp_path / "reports").glob("*.csv")
    ] == [1] * 5


def test_reports_handle_very_large_amount(run, tmp_path):
    calls = [record("C1", amount_promised=10), record("C2", amount_promised=1e36)]
    run("ingest", "--input", write_json_array(tmp_path, "calls.json", *calls))
    run("report", "--output", tmp_path / "reports")
    assert {path.stem for path in (tmp_path / "reports").glob("*.csv")} == REPORTS
    assert (tmp_path / "reports" / "duration_profile.csv").read_text().split()[
        1
    ] == "medium,2,100.0,5.0E35"


@pytest.mark.parametrize(
    ("options", "hours"),
    [
        ([], []),
        (["--time-format", "yyyy-MM-dd HH:mm:ss"], [(17,)]),
        (["--time-format", "guess"], [(17,)]),
    ],
)
def test_non_default_timestamp_format_loads_only_when_specified_or_inferred(
    store, run, tmp_path, options, hours
):
    payload = record(start_time="2024-01-03 12:00:00", end_time="2024-01-03 12:01:00")
    run(
        "ingest", "--input", write_json_array(tmp_path, "calls.json", payload), *options
    )
    assert collect_rows(store.read(CALLS), "call_hour") == hours


def test_missing_store_raises_file_not_found(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("report", "--output", tmp_path / "reports")


def test_export_and_ingest_round_trip_preserves_calls(
    spark, store, run, tmp_path, capsys
):
    edge_case_records = [
        record(None, amount_promised=None),
        record('"é\\\n', agent_id=""),
        record("C3", language="HINDI"),
    ]
    run(
        "ingest",
        "--input",
        write_json_array(tmp_path, "calls.json", *edge_case_records),
    )
    run("replay")
    run("export", "--output", tmp_path / "lines")
    target_store = Store(spark, str(tmp_path / "copy"))
    main(
        [
            "ingest",
            "--format",
            "lines",
            "--input",
            str(tmp_path / "lines"),
            "--store",
            target_store.path,
        ]
    )
    assert in_any_order(collect_rows(target_store.read(CALLS))) == in_any_order(
        collect_rows(store.read(CALLS))
    )

    capsys.readouterr()
    run("sql", "SELECT concat(count(*), ' calls') FROM calls")
    assert "3 calls" in capsys.readouterr().out


def test_exports_calls_as_csv_and_as_corrupt_feed(run, tmp_path, capsys):
    run(
        "ingest",
        "--input",
        write_json_array(
            tmp_path, "calls.json", *(record(f"C{n}") for n in range(100))
        ),
    )
    run("export", "--format", "csv", "--output", tmp_path / "csv")
    assert {row["start_time"] for row in read_csv_rows(tmp_path / "csv")} == {
        "2024-01-03 17:30:00+05:30"
    }
    run("corrupt", "--output", tmp_path / "drill")
    assert "missing_key" in capsys.readouterr().out


def test_stream_stops_after_processing_available_input(run, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table("call_events", [event(1, "started"), event(2, "ended", 42)]),
        tmp_path / "inbox" / "1",
    )
    run("stream", "call_durations", "--inbox", tmp_path / "inbox")
    assert "complete" in capsys.readouterr().out


def test_seeded_totals_resume_after_compaction(store, run, tmp_path, capsys):
    inbox_dir = tmp_path / "inbox"
    history_path = tmp_path / "history.parquet"
    inbox_dir.mkdir()
    pq.write_table(
        build_arrow_table("call_history", [call("C1"), call("C2")]), history_path
    )
    for seq, call_id in enumerate(["C1", "C3"]):
        correction = call(call_id, agent_id="A2", backfill_seq=seq, batch_date=DAY)
        pq.write_table(
            build_arrow_table("call_backfills", [correction]), inbox_dir / str(seq)
        )
        run(
            "stream",
            "corrected_agent_totals",
            "--inbox",
            inbox_dir,
            "--history",
            history_path,
        )
        run("compact")
    assert sorted(collect_rows(CorrectedAgentTotals().result(store.snapshot()))) == [
        ("A1", 1, 1, 10.5),
        ("A2", 2, 2, 21.0),
    ]

    capsys.readouterr()
    run("stale", "--keep", 1)
    assert "call_versions/write=v1-" in capsys.readouterr().out
