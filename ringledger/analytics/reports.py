"""The five business reports and their headline metrics.

Each report takes either enriched calls, scanning only two or three columns, or the output of
``aggregate_calls``, so that several reports can share one scan. Rankings sort by rounded rates with
explicit tie-breakers, so results are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import MONEY_SUMS, mean_amount, money_sums, percent
from ringledger.functions.clock import is_weekend
from ringledger.functions.text import hour_label
from ringledger.operators.aggregates import count_value, merge_single_rows
from ringledger.schema import DURATION_BUCKETS, OUTCOMES
from ringledger.scratch import materialize

DAILY_COUNTS = ("total_calls", "connected", "callbacks")

# Aggregating by these columns yields a few hundred rows per date and supports every report except top_agents.
SHARED_GROUP_KEYS = ("call_date", "call_hour", "language", "duration_bucket")


def aggregate_calls(calls: DataFrame, *by: str) -> DataFrame:
    """Compute ``total_calls``, a count for each outcome, and the ``MONEY_SUMS`` per group.

    Also accepts a finer-grained aggregate and rolls it up. Catalyst prunes unused measures.
    """
    measures = {
        "total_calls": F.count("*"),
        **{outcome: count_value("call_outcome", outcome) for outcome in OUTCOMES},
        **money_sums(F.col("amount_promised")),
    }
    if "total_calls" in calls.columns:
        measures = {name: F.sum(name) for name in measures}
    return calls.groupBy(*by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def outcome_rate(
    calls: DataFrame, by: str, outcome: str, count_name: str, rate_name: str
) -> DataFrame:
    """Return each group's total calls, and the count and percentage (two decimal places) with ``outcome``."""
    rate = percent(F.col(outcome), F.col("total_calls"))
    return aggregate_calls(calls, by).select(
        by, "total_calls", F.col(outcome).alias(count_name), rate.alias(rate_name)
    )


def outcome_counts(calls: DataFrame, by: str) -> DataFrame:
    """Return total and per-outcome call counts for each value of ``by``."""
    return aggregate_calls(calls, by).drop(*MONEY_SUMS)


def daily_counts(calls: DataFrame) -> DataFrame:
    """Return the ``DAILY_COUNTS`` for each date that has calls."""
    callbacks = F.col("callback_requested").alias("callbacks")
    return aggregate_calls(calls, "call_date").select(
        "call_date", "total_calls", "connected", callbacks
    )


def with_daily_rates(counts: DataFrame) -> DataFrame:
    """Add the connect rate and a weekend flag (the string ``1`` or ``0``) to ``daily_counts`` output."""
    return counts.withColumns(
        {
            "daily_connect_rate_pct": percent(
                F.col("connected"), F.col("total_calls"), places=1
            ),
            "is_weekend": is_weekend(F.col("call_date")).cast("int").cast("string"),
        }
    )


def connect_rate_by_language(calls: DataFrame) -> DataFrame:
    """Return the connect rate for each language, highest first."""
    rates = outcome_rate(
        calls, "language", "connected", "connected_calls", "connect_rate_pct"
    )
    return rates.orderBy(F.desc("connect_rate_pct"), "language")


def top_callback_hours(calls: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the local hours with the highest callback request rate, breaking ties by latest hour."""
    rates = outcome_rate(
        calls, "call_hour", "callback_requested", "callback_calls", "callback_rate_pct"
    )
    return rates.orderBy(F.desc("callback_rate_pct"), F.desc("call_hour")).limit(top_n)


def duration_profile(calls: DataFrame) -> DataFrame:
    """Return the share of calls and mean promised amount, including imputed zeros, per duration bucket."""
    # The unpartitioned window is safe because there are at most three rows: short, medium and long.
    call_count = F.col("total_calls")
    global_window = Window.partitionBy()
    return (
        aggregate_calls(calls, "duration_bucket")
        .withColumn("all_calls", F.sum(call_count).over(global_window))
        .select(
            "duration_bucket",
            call_count,
            percent(call_count, F.col("all_calls")).alias("pct_of_total"),
            mean_amount(call_count).alias("avg_amount_promised"),
        )
        .orderBy(
            F.array_position(F.lit(list(DURATION_BUCKETS)), F.col("duration_bucket"))
        )
    )


def top_agents(calls: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top agents by call volume, with their outcome counts and connect rate."""
    return (
        outcome_counts(calls, "agent_id")
        .withColumn(
            "connect_rate_pct",
            percent(F.col("connected"), F.col("total_calls"), places=1),
        )
        .orderBy(F.desc("total_calls"), "agent_id")
        .limit(top_n)
    )


def daily_volume_trend(calls: DataFrame) -> DataFrame:
    """Return call, connect and callback counts per local date. Dates without calls are omitted."""
    return with_daily_rates(daily_counts(calls)).orderBy("call_date")


def build_reports(calls: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name. Four of them share one eagerly materialized aggregate."""
    # Coalesce the small aggregate to one partition so that regrouping and sorting need no further shuffle.
    shared_agg = materialize(aggregate_calls(calls, *SHARED_GROUP_KEYS)).coalesce(1)
    return {
        "connect_rate_by_language": connect_rate_by_language(shared_agg),
        "top_callback_hours": top_callback_hours(shared_agg),
        "duration_profile": duration_profile(shared_agg),
        "top_agents": top_agents(calls),
        "daily_volume_trend": daily_volume_trend(shared_agg),
    }


def peak_callback_hour(top_hours: DataFrame) -> DataFrame:
    """Return the hour with the highest callback rate from ``top_callback_hours``."""
    return top_hours.limit(1).select(
        hour_label(F.col("call_hour")).alias("hour_label"), "callback_rate_pct"
    )


def long_call_share(profile: DataFrame) -> DataFrame:
    """Return the share and mean amount of long calls from ``duration_profile``. Empty if there are none."""
    return profile.filter(F.col("duration_bucket") == "long").select(
        "pct_of_total", "avg_amount_promised"
    )


def date_range(trend: DataFrame) -> DataFrame:
    """Return the first and last call dates from ``daily_volume_trend``."""
    return trend.agg(
        F.min("call_date").alias("first_date"), F.max("call_date").alias("last_date")
    )


def peak_day(trend: DataFrame) -> DataFrame:
    """Return the date with the most calls from ``daily_volume_trend``, breaking ties by earliest date."""
    return (
        trend.orderBy(F.desc("total_calls"), "call_date")
        .limit(1)
        .select("call_date", "total_calls")
    )


def headlines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the headline metrics from ``build_reports`` output as exactly one row."""
    return merge_single_rows(
        peak_callback_hour(reports["top_callback_hours"]),
        long_call_share(reports["duration_profile"]).toDF(
            "long_pct_of_total", "long_avg_amount_promised"
        ),
        date_range(reports["daily_volume_trend"]),
        peak_day(reports["daily_volume_trend"]).toDF("peak_date", "peak_calls"),
    )
