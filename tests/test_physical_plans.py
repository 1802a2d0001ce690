"""Test the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from ringledger.functions.json_text import SENTINEL
from ringledger.operators.validation import flag_defects, validate_lines
from ringledger.plans import feed, operations, quality, reports
from ringledger.sources.tables import read_feed
from tests.comparison import get_physical_plan, settings


@pytest.fixture
def plan(spark, small_tables):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield lambda query: get_physical_plan(query(spark, small_tables))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.connect_rate_by_language, {"language", "call_outcome"}),
        (reports.top_callback_hours, {"start_time", "call_outcome"}),
        (reports.duration_profile, {"start_time", "end_time", "amount_promised"}),
        (reports.top_agents, {"agent_id", "call_outcome"}),
        (reports.daily_volume_trend, {"start_time", "call_outcome"}),
    ],
)
def test_report_prunes_columns_and_aggregates_before_shuffle(plan, query, columns):
    plan_text = plan(query)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert "partial_count" in plan_text.rpartition("Exchange")[2]


def defective_lines(spark, folder):
    return flag_defects(read_feed(spark, folder)).filter("defect IS NOT NULL")


@pytest.mark.parametrize(
    "query", [defective_lines, quality.dedup_keep_latest, feed.late_arrival_profile]
)
def test_filtered_queries_parse_json_once_without_python_udfs(plan, query):
    plan_text = plan(query)
    assert plan_text.count(f'{{"{SENTINEL}":[') == 1
    assert (
        len(re.findall(r"json_?object_?keys\W+payload", plan_text, re.IGNORECASE)) == 1
    )
    assert plan_text.count("concat_ws(|") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("10m", 0), ("-1", 2)])
def test_validation_shuffles_parsed_rows_and_duplicate_ids_at_most_once(
    spark, plan, broadcast_bytes, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        plan_text = plan(lambda *args: validate_lines(read_feed(*args)))
    assert (
        plan_text.count("Exchange hashpartitioning") == shuffles
        and "from_json" not in plan_text
    )


def test_shift_attribution_does_not_shuffle_calls(plan):
    plan_text = plan(operations.shift_attribution)
    assert (
        "BroadcastHashJoin" in plan_text
        and plan_text.count("Exchange hashpartitioning") == 1
    )


def test_review_sample_is_limited_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(feed.sample_rejects_for_review)
    )


@pytest.mark.parametrize(
    "query",
    [operations.callback_sla, reports.report_headlines, reports.rolling_connect_rate],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan, query):
    assert not re.search("Cartesian|NestedLoop", plan(query))
