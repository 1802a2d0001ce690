"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from ringledger.plans import operations
from ringledger.plans.inputs import enriched_history
from tests.comparison import collect_rows


@pytest.fixture(params=["large_tables", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_is_within_five_percent(spark, folder):
    phones_by_day = defaultdict(list)
    for day, phone in collect_rows(
        enriched_history(spark, folder), "call_date", "customer_phone"
    ):
        phones_by_day[day].append(phone)
    estimates = collect_rows(operations.approx_customer_reach(spark, folder))
    assert sorted(day for day, *_ in estimates) == sorted(phones_by_day)
    for day, call_count, *approx_counts in estimates:
        assert call_count == len(phones_by_day[day])
        for approx_count, days in zip(approx_counts, (1, 7, 10_000), strict=True):
            window = (
                phones
                for call_date, phones in phones_by_day.items()
                if day - timedelta(days) < call_date <= day
            )
            exact_count = len(set().union(*window) - {None})
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    durations = defaultdict(list)
    for agent, seconds in collect_rows(
        enriched_history(spark, folder), "agent_id", "call_duration_seconds"
    ):
        durations[agent].append(seconds)
    estimates = collect_rows(operations.approx_duration_quantiles(spark, folder))
    assert len(estimates) == len(durations)
    for agent, call_count, *quantiles in estimates:
        sorted_durations = sorted(durations[agent])
        assert call_count == len(sorted_durations) and quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert any(
                abs(rank - probability * call_count) <= 0.005 * call_count + 1
                for rank in ranks
            )
