"""Boundary-value tests for the derived columns."""

from datetime import date, datetime, timedelta

from ringledger.operators.enrichment import revert_enrichment, enrich, format_for_export
from ringledger.schema import CALL_COLUMNS
from tests.builders import call, build_enriched_calls, build_source_df
from tests.comparison import collect_column, collect_dicts, collect_rows


def test_column_order_and_types_match_schema(spark):
    assert build_enriched_calls(spark, []).dtypes == list(CALL_COLUMNS.items())


def test_medium_duration_bucket_bounds_are_inclusive(spark):
    calls_df = build_enriched_calls(
        spark,
        [call(seconds=seconds) for seconds in (0, 59.999999, 60, 300, 300.000001)],
    )
    assert collect_column(calls_df, "duration_bucket") == [
        "short",
        "short",
        "medium",
        "medium",
        "long",
    ]


def test_local_date_rolls_over_at_1830_utc(spark):
    expected = {
        datetime(2024, 1, 5, 18, 29, 59): (date(2024, 1, 5), 23, False),
        datetime(2024, 1, 5, 18, 30): (date(2024, 1, 6), 0, True),
        datetime(2024, 1, 7, 18, 30): (date(2024, 1, 8), 0, False),
        datetime(2024, 2, 29, 20): (date(2024, 3, 1), 1, False),
    }
    calls_df = build_enriched_calls(spark, [call(start=start) for start in expected])
    assert collect_rows(calls_df, "call_date", "call_hour", "is_weekend") == list(
        expected.values()
    )


def test_only_null_amounts_are_flagged_as_imputed(spark):
    calls_df = build_enriched_calls(
        spark, [call(amount_promised=amount) for amount in (None, 0.0, -1.0)]
    )
    assert collect_rows(calls_df, "amount_promised", "is_amount_imputed") == [
        (0.0, True),
        (0.0, False),
        (-1.0, False),
    ]


def test_revert_enrichment_restores_original_records(spark):
    originals = [call(amount_promised=None), call(amount_promised=0.0, seconds=0.25)]
    assert (
        collect_dicts(revert_enrichment(build_enriched_calls(spark, originals)))
        == originals
    )


def test_export_format_includes_configured_utc_offset(spark):
    offset = timedelta(hours=-3)
    export_df = format_for_export(
        enrich(build_source_df(spark, "call_history", [call(seconds=0.9)]), offset),
        offset,
    )
    assert collect_rows(export_df, "end_time", "call_date", "retry_flag") == [
        ("2024-01-03 09:00:00-03:00", "2024-01-03", 0)
    ]
