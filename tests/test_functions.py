"""Tests that compare column expressions with pure Python reference results."""

from datetime import datetime, timedelta
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from ringledger.functions import clock
from ringledger.functions.arithmetic import (
    mean_amount,
    money_sums,
    percent,
    total_amount,
)
from ringledger.functions.queueing import lines_needed
from tests.builders import columns
from tests.comparison import collect_rows, settings


def test_percent_rounds_half_up(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 16, 4000) for part in range(whole + 1)
    ] + [(23 * 10**9, 4 * 10**12)]
    counts_df = columns(
        spark, part=[part for part, _ in pairs], whole=[whole for _, whole in pairs]
    )
    for decimal_places in (1, 2):
        scale = 10**decimal_places
        expected = [
            (floor(Fraction(100 * scale * part, whole) + Fraction(1, 2)) / scale,)
            for part, whole in pairs
        ]
        assert (
            collect_rows(
                counts_df, percent(F.col("part"), F.col("whole"), decimal_places)
            )
            == expected
        )


def aggregate_money_sums(data):
    return data.agg(
        *[
            sum_expr.alias(name)
            for name, sum_expr in money_sums(F.col("amount")).items()
        ]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        *[
            ([0.01, 0.0], 0.01),
            ([-0.01, 0.0], -0.01),
            ([1.15, 0.0, 0.0], 0.38),
            ([1e20, -1e20, 0.29], 0.1),
        ],
        *[
            ([10.0, 1e36], 5e35),
            ([-1e300, 0.5], -5e299),
            ([1e36, -1e36, 0.3], 0.1),
            ([1.7e308, 1.7e308], 1.7e308),
        ],
    ],
)
def test_mean_amount_is_exact_and_rounds_half_away_from_zero(
    spark, amounts, mean, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_rows(
            aggregate_money_sums(columns(spark, amount=amounts)),
            mean_amount(F.lit(len(amounts))),
        ) == [(mean,)]


def test_amounts_round_trip_through_money_sums(spark):
    amounts = [
        -1e300,
        *(hundredths / 100 for hundredths in range(-3000, 3000)),
        99_999_999_999.99,
        1e21,
    ]
    sums_df = aggregate_money_sums(
        columns(spark, amount=[None, *amounts]).groupBy("amount")
    ).orderBy("amount")
    assert collect_rows(sums_df, total_amount()) == [
        (amount,) for amount in [0.0, *amounts]
    ]


@pytest.mark.parametrize("max_blocking", [0.001, 0.01, 0.3])
def test_lines_needed_matches_full_erlang_b_recurrence(spark, max_blocking):
    def compute_expected_lines(load):
        line_count, blocking_probability = 0, 1.0
        while blocking_probability > max_blocking:
            line_count += 1
            blocking_probability = (
                load * blocking_probability / (line_count + load * blocking_probability)
            )
        return line_count

    loads = [1e-9, 0.01, 0.5, 1.0, 7.3, 100.0, 4_321.5, 60_000.25, 2_000_000.0]
    actual = collect_rows(
        columns(spark, load=loads), lines_needed(F.col("load"), max_blocking)
    )
    assert actual == [(compute_expected_lines(load),) for load in loads]


def test_dst_gap_and_historical_timestamps_are_not_shifted(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 15, 999_999),
        datetime(1582, 10, 10, 23, 59, 59, 5),
        datetime(1, 1, 1),
    ]
    time_col = F.col("time")
    actual = collect_rows(
        columns(spark, time=timestamps),
        clock.format_iso_timestamp(time_col),
        clock.parse_timestamp(clock.format_iso_timestamp(time_col)),
        clock.floor_time(time_col, timedelta(hours=1)),
    )
    truncated_timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    assert actual == [
        (ts.isoformat(), ts, ts.replace(minute=0, second=0))
        for ts in truncated_timestamps
    ]


def test_parse_timestamp_returns_null_for_invalid_format_or_value(spark):
    # Synthetic timestamps, deliberately malformed.
    texts = [
        *(
            None,
            "",
            "2024-01-01",
            "2024-01-01 10:00:00",
            "2024-01-01T10:00",
            "2024-1-1T10:00:00",
        ),
        *(
            f"2024-01-01T10:00:00{suffix}"
            for suffix in ("Z", "+05:30", ".5", " ", "\n")
        ),
        *(
            "2023-02-29T10:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "0000-01-01T00:00:00",
        ),
        "२०२४-01-01T10:00:00",
    ]
    assert set(
        collect_rows(columns(spark, text=texts), clock.parse_timestamp(F.col("text")))
    ) == {(None,)}


def test_format_utc_offset_includes_sign():
    assert [clock.format_utc_offset(timedelta(minutes=m)) for m in (330, 0, -210)] == [
        "+05:30",
        "+00:00",
        "-03:30",
    ]
