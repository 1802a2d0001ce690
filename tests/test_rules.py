"""Test validation rule precedence and deduplication. The invalid records are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ringledger.operators import dedup
from ringledger.operators.dedup import mark_first
from ringledger.operators.faults import INVALID_TIMESTAMPS
from ringledger.operators.rules import Rule, apply_rules, split
from ringledger.operators.validation import validate_lines, validate_typed_calls
from tests.builders import ABSENT, call, columns, feed, build_source_df, record
from tests.comparison import collect_column, collect_rows, settings, traffic

DUPLICATE_REASON = "duplicate: call_id C1 already seen"


def reasons(spark, payloads, **options):
    return collect_column(
        validate_lines(feed(spark, payloads), **options).orderBy("ingest_seq"),
        "rejection_reason",
    )


def test_first_failed_rule_sets_rejection_reason_regardless_of_ansi_mode(spark):
    cases = [
        (
            {"agent_id": ABSENT, "language": ABSENT, "retry_flag": 1},
            "missing_field: agent_id, language",
        ),
        *[
            (
                {"retry_flag": flag, "language": ""},
                "bad_type: retry_flag must be boolean",
            )
            for flag in (1, "true", None)
        ],
        (
            {"call_outcome": None, "language": ""},
            "bad_type: invalid call_outcome 'None'",
        ),
        (
            {"language": "hindi", "disposition_code": ""},
            "bad_type: invalid language 'hindi'",
        ),
        (
            {"disposition_code": "100%s", "start_time": ""},
            "bad_type: invalid disposition_code '100%s'",
        ),
        *[
            ({field: value}, "malformed_timestamp")
            for field in ("start_time", "end_time")
            for value in (*INVALID_TIMESTAMPS, None)
        ],
        ({"seconds": -1}, "negative_duration"),
        ({"seconds": 0}, None),
        ({"agent_id": None, "customer_phone": None, "amount_promised": ABSENT}, None),
        ({"amount_promised": -5}, None),
    ]
    payloads = [record(f"C{i}", **overrides) for i, (overrides, _) in enumerate(cases)]
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert reasons(spark, payloads) == [reason for _, reason in cases]


def test_malformed_record_is_excluded_from_deduplication(spark):
    assert reasons(spark, [record(language=ABSENT), record(), record()]) == [
        "missing_field: language",
        None,
        DUPLICATE_REASON,
    ]


def test_record_with_invalid_timestamp_counts_for_deduplication_unless_dedup_last(
    spark,
):
    payloads = [record(start_time=""), record(), record(seconds=-1), record()]
    assert reasons(spark, payloads) == [
        "malformed_timestamp",
        DUPLICATE_REASON,
        DUPLICATE_REASON,
        DUPLICATE_REASON,
    ]
    assert reasons(spark, payloads, dedup_last=True) == [
        "malformed_timestamp",
        None,
        "negative_duration",
        DUPLICATE_REASON,
    ]


def test_null_ids_deduplicate_separately_from_empty_and_none_strings(spark):
    payloads = [record(None), record(""), record("None"), record(None)]
    assert reasons(spark, payloads) == [
        None,
        None,
        None,
        "duplicate: call_id None already seen",
    ]


def test_extra_rules_run_after_standard_rules(spark):
    max_amount_rule = Rule(
        F.col("amount_promised") > 100, F.concat(F.lit("too_large: "), "agent_id")
    )
    payloads = [
        record("C1", amount_promised=500),
        record("C2", amount_promised=500, seconds=-1),
        record("C3", amount_promised=None),
    ]
    assert reasons(spark, payloads, extra_rules=[max_amount_rule]) == [
        "too_large: A1",
        "negative_duration",
        None,
    ]


def test_typed_validation_treats_null_as_missing_but_accepts_empty_string(spark):
    calls_df = build_source_df(
        spark,
        "call_history",
        [call("C1", retry_flag=None, agent_id=None), call("C2", agent_id="")],
    )
    valid_df, rejected_df = split(validate_typed_calls(calls_df, order=["call_id"]))
    assert collect_column(valid_df, "call_id") == ["C2"]
    assert collect_rows(rejected_df, "call_id", "rejection_reason") == [
        ("C1", "missing_field: agent_id, retry_flag")
    ]


def test_apply_rules_deduplicates_arbitrary_table_without_rules(spark):
    validated_df = apply_rules(
        columns(spark, sku=[7, 7], n=[2, 1]), [], key="sku", order=["n"]
    )
    assert collect_column(validated_df.orderBy("n"), "rejection_reason") == [
        None,
        "duplicate: sku 7 already seen",
    ]


def test_mark_first_matches_brute_force_on_skewed_keys(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(9000)}"])
        for _ in range(200_000)
    ]
    eligible = [rng.choice([True, False, None]) for _ in keys]
    first_index_by_key = {}
    for i, key in enumerate(keys):
        if eligible[i]:
            first_index_by_key.setdefault(key, i)
    df = columns(spark, key=keys, eligible=eligible, number=range(len(keys)))
    marked_df = mark_first(df, ["key"], ["number"], F.col("eligible"))
    assert sorted(collect_column(marked_df.filter("is_first"), "number")) == sorted(
        first_index_by_key.values()
    )
    assert marked_df.filter(~F.col("is_first")).count() == len(keys) - len(
        first_index_by_key
    )


@pytest.mark.parametrize(
    ("blocks", "reread"), [(dedup.MAX_BROADCAST_BLOCKS, False), (0, False), (0, True)]
)
def test_mark_first_gives_same_result_with_or_without_bitmap_broadcast(
    spark, monkeypatch, blocks, reread
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_BLOCKS", blocks)
    df = spark.range(0, 9000, 1, 3).selectExpr(
        "id", "-id AS position", "nullif(id % 2500, 7) AS key"
    )
    marked_df = mark_first(df, ["key"], ["position"], reread=reread)
    assert marked_df.columns == [*df.columns, "is_first"]
    assert sorted(collect_rows(marked_df, "id", "is_first")) == [
        (i, i >= 6500) for i in range(9000)
    ]


def test_hot_key_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(0, 200_000, 1, 4).withColumn("key", F.lit("hot"))
    with traffic(spark) as metrics:
        assert collect_column(
            mark_first(df, ["key"], ["id"]).filter("is_first"), "id"
        ) == [0]
    assert 0 < metrics["shuffled"] < 10_000
