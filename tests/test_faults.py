"""Tests for seeded fault injection and sampling: expected rates, no unintended changes and partition independence."""

import json
import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from ringledger.analytics.feed import sample_rejects
from ringledger.jobs import drill
from ringledger.jobs.ingest import ingest_lines
from ringledger.jobs.tables import CALLS
from ringledger.operators.faults import INVALID_TIMESTAMPS, with_random_order
from ringledger.plans import faults
from ringledger.plans.feed import sample_rejects_for_review
from ringledger.plans.inputs_sql import ONE_RUN, validation_ctes
from ringledger.schema import REQUIRED_FIELDS, TIME_FIELDS
from ringledger.sources.tables import read_table
from tests.comparison import collect_dicts, in_any_order, collect_rows, run_duckdb


@pytest.fixture(scope="module")
def history(spark, sample_tables):
    return {
        row["call_id"]: row
        for row in collect_dicts(read_table(spark, sample_tables, "call_history"))
    }


def to_raw_record(call, excluded_field=None):
    return {
        name: v.isoformat() if isinstance(v, datetime) else v
        for name, v in call.items()
        if name != excluded_field
    }


def assert_near(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected)


def assert_evenly_spread(samples, categories, expected_total):
    counts = Counter(samples)
    assert set(counts) == set(categories)
    assert_near(counts.total(), expected_total)
    for count in counts.values():
        assert_near(count, expected_total / len(categories))


def test_injects_missing_fields(spark, sample_tables, history):
    rows = collect_rows(faults.inject_missing_fields(spark, sample_tables))
    assert sorted(call_id for call_id, _, _ in rows) == sorted(history)
    assert all(
        json.loads(payload) == to_raw_record(history[call_id], field)
        for call_id, field, payload in rows
    )
    assert_evenly_spread(
        [field for _, field, _ in rows if field], REQUIRED_FIELDS, 0.15 * len(history)
    )


def test_injects_duplicates(spark, sample_tables, history):
    rows = collect_dicts(faults.inject_duplicates(spark, sample_tables))
    counts = Counter((row["call_id"], row.pop("is_copy")) for row in rows)
    assert set(counts.values()) == {1}
    assert {call_id for call_id, is_copy in counts if not is_copy} == set(history)
    assert all(row == history[row["call_id"]] for row in rows)
    assert_near(len(rows) - len(history), 0.05 * len(history))


def test_injects_invalid_timestamps(spark, sample_tables, history):
    rows = collect_dicts(faults.inject_bad_values(spark, sample_tables))
    assert len(rows) == len(history)
    for row in rows:
        original = to_raw_record(history[row["call_id"]])
        assert all(
            row[field] == original[field]
            for field in TIME_FIELDS
            if field != row["bad_field"]
        )
    corrupted_rows = [row for row in rows if row["bad_field"]]
    assert_evenly_spread(
        [row["bad_field"] for row in corrupted_rows], TIME_FIELDS, 0.03 * len(rows)
    )
    assert_evenly_spread(
        [row[row["bad_field"]] for row in corrupted_rows],
        INVALID_TIMESTAMPS,
        0.03 * len(rows),
    )


def test_random_order_is_permutation_determined_only_by_seed(spark, sample_tables):
    def collect_ranks(reordered_df):
        sort_keys = [
            new_seq
            for _, new_seq in sorted(
                collect_rows(reordered_df, "backfill_seq", "new_seq")
            )
        ]
        assert len(set(sort_keys)) == len(sort_keys)
        return np.argsort(np.argsort(sort_keys))

    backfills_df = read_table(spark, sample_tables, "call_backfills").repartition(5)
    baseline_ranks = collect_ranks(faults.seeded_reorder(spark, sample_tables))
    same_seed_ranks, other_seed_ranks = (
        collect_ranks(
            with_random_order(backfills_df, ["backfill_seq"], "new_seq", seed)
        )
        for seed in (42, 43)
    )
    assert (baseline_ranks == same_seed_ranks).all()
    for independent_ranks in (np.arange(len(baseline_ranks)), other_seed_ranks):
        assert abs(
            np.corrcoef(baseline_ranks, independent_ranks)[0, 1]
        ) < 5 / math.sqrt(len(baseline_ranks))


def test_corrupt_feed_differs_from_source_only_by_recorded_faults(
    spark, sample_tables, history
):
    rows = collect_rows(faults.corrupt_call_feed(spark, sample_tables))
    missing_field_by_id = {
        call_id: missing_field
        for call_id, is_copy, _, missing_field, _, _ in rows
        if not is_copy
    }
    assert set(missing_field_by_id) == set(history)
    assert len({seq for _, _, seq, *_ in rows}) == len(rows)
    for call_id, _, _, missing_field, bad_field, payload in rows:
        actual = json.loads(payload)
        expected = to_raw_record(history[call_id], missing_field)
        if bad_field:
            assert actual[bad_field] in INVALID_TIMESTAMPS
            expected[bad_field] = actual[bad_field]
        assert actual == expected and missing_field == missing_field_by_id[call_id]

    repartitioned_df = read_table(spark, sample_tables, "call_history").repartition(7)
    assert in_any_order(
        collect_rows(drill.inject_faults(repartitioned_df))
    ) == in_any_order(rows)


def test_validation_detects_all_injected_faults_in_dataframes_and_files(
    spark, sample_tables, history, store, tmp_path
):
    expected_rates = {
        ("missing_key", "missing_field"): 0.15 * 1.05,
        ("bad_time", "malformed_timestamp"): 0.85 * 0.03,
        ("bad_time", "duplicate"): 0.85 * 0.05 * 0.03,
        ("none", "loaded"): 0.85 * 0.97,
        ("none", "duplicate"): 0.85 * 0.05 * 0.97,
    }
    counts = {
        (fault, outcome): n
        for fault, outcome, n in collect_rows(
            faults.fault_detection_check(spark, sample_tables)
        )
    }
    assert set(counts) == set(expected_rates)
    for key, rate in expected_rates.items():
        assert_near(counts[key], rate * len(history))

    drill.write_corrupt_feed(
        read_table(spark, sample_tables, "call_history"), str(tmp_path / "drill")
    )
    loaded = ingest_lines(spark, str(tmp_path / "drill" / "feed"), store.path)
    assert loaded.read(CALLS).count() == counts["none", "loaded"]


def test_review_sample_is_uniform_and_deterministic(spark, sample_tables):
    query = f"""
        WITH {validation_ctes(ONE_RUN)}
        SELECT ingest_seq, emitter, payload, count(*) OVER (PARTITION BY emitter) AS faulty_lines,
               (row_number() OVER (PARTITION BY emitter ORDER BY ingest_seq) - 0.5) / faulty_lines AS place
        FROM records WHERE defect IS NOT NULL
    """
    rejects_by_seq = {
        row["ingest_seq"]: row for row in run_duckdb(sample_tables, query).to_pylist()
    }
    percentile_ranks = {seq: row.pop("place") for seq, row in rejects_by_seq.items()}
    sampled_rows = collect_dicts(sample_rejects_for_review(spark, sample_tables))

    assert all(row == rejects_by_seq[row["ingest_seq"]] for row in sampled_rows)
    expected_counts = {
        row["emitter"]: min(20, row["faulty_lines"]) for row in rejects_by_seq.values()
    }
    assert Counter(row["emitter"] for row in sampled_rows) == expected_counts
    assert abs(
        np.mean([percentile_ranks[row["ingest_seq"]] for row in sampled_rows]) - 0.5
    ) < 1.5 / math.sqrt(len(sampled_rows))
    resampled_df = sample_rejects(
        read_table(spark, sample_tables, "raw_calls").repartition(3)
    )
    assert sorted(collect_rows(resampled_df, "ingest_seq")) == sorted(
        (row["ingest_seq"],) for row in sampled_rows
    )
