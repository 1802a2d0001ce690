"""Test business report metrics and sort order using calls with known counts."""

from datetime import date, datetime

from ringledger.analytics import reports
from tests.builders import call, build_enriched_calls
from tests.comparison import collect_rows


def share(outcome_count, total, outcome="connected", **fields):
    return [
        call(call_outcome=outcome if i < outcome_count else "dropped", **fields)
        for i in range(total)
    ]


def test_languages_are_ranked_by_connect_rate(spark):
    calls = (
        share(33, 132, language="Marathi")
        + share(33, 121, language="English")
        + share(38, 134)
    )
    assert collect_rows(
        reports.connect_rate_by_language(build_enriched_calls(spark, calls))
    ) == [
        ("Hindi", 134, 38, 28.36),
        ("English", 121, 33, 27.27),
        ("Marathi", 132, 33, 25.0),
    ]


def test_top_callback_hours_breaks_ties_by_latest_hour(spark):
    start_times = (datetime(2024, 1, 3, 0, 30), datetime(2024, 1, 3, 16, 30))
    calls = [
        row
        for start in start_times
        for row in share(5, 11, "callback_requested", start=start)
    ]
    hours_df = reports.top_callback_hours(build_enriched_calls(spark, calls))
    assert collect_rows(hours_df) == [(22, 11, 5, 45.45), (6, 11, 5, 45.45)]
    assert collect_rows(reports.peak_callback_hour(hours_df)) == [("22:00", 45.45)]


def test_duration_buckets_sort_ascending_and_means_include_imputed_zeros(spark):
    long_calls = [
        call(seconds=301, amount_promised=amount) for amount in (100.0, None)
    ] * 130
    profile_df = reports.duration_profile(
        build_enriched_calls(
            spark, long_calls + [call()] * 113 + [call(seconds=1)] * 14
        )
    )
    assert collect_rows(profile_df) == [
        ("short", 14, 3.62, 10.5),
        ("medium", 113, 29.2, 10.5),
        ("long", 260, 67.18, 50.0),
    ]
    assert collect_rows(reports.long_call_share(profile_df)) == [(67.18, 50.0)]


def test_top_agents_breaks_ties_with_null_agent_first(spark):
    counts = {"A1": (13, 27), "A2": (3, 26), "A0": (0, 23), None: (8, 23)}
    calls = [
        row
        for agent, (connected, total) in counts.items()
        for row in share(connected, total, agent_id=agent)
    ]
    assert collect_rows(reports.top_agents(build_enriched_calls(spark, calls))) == [
        ("A1", 27, 13, 0, 14, 0, 48.1),
        ("A2", 26, 3, 0, 23, 0, 11.5),
        (None, 23, 8, 0, 15, 0, 34.8),
    ]


def test_daily_trend_omits_dates_without_calls_and_breaks_peak_ties_by_earliest_date(
    spark,
):
    calls_df = build_enriched_calls(
        spark,
        share(0, 7, start=datetime(2024, 1, 8))
        + share(4, 7, start=datetime(2024, 1, 6)),
    )
    saturday = date(2024, 1, 6)
    monday = date(2024, 1, 8)
    assert collect_rows(reports.daily_volume_trend(calls_df)) == [
        (saturday, 7, 4, 0, 57.1, "1"),
        (monday, 7, 0, 0, 0.0, "0"),
    ]
    headlines_df = reports.headlines(reports.build_reports(calls_df))
    assert collect_rows(headlines_df) == [
        ("05:00", 0.0, None, None, saturday, monday, saturday, 7)
    ]
