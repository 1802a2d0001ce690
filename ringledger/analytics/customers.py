"""Customer call history analytics. Customers are identified by an exact match on phone number.

Placeholder numbers can cause heavy skew, so these functions avoid collecting all of a number's calls in
one task. Unless noted, they take typed calls with timestamps in any single time zone.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import seconds_between
from ringledger.functions.sorting import prepend_hash_key
from ringledger.operators.aggregates import (
    count_value,
    union_by_name,
    trailing_days_window,
)
from ringledger.operators.running import (
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ringledger.scratch import Scratch


def contact_summary(calls: DataFrame) -> DataFrame:
    """Return call counts, the latest call outcome and the latest promise to pay for each customer."""
    is_promise = F.col("disposition_code") == "PROMISE_TO_PAY"
    customer_stats = (
        _filter_non_null_phone(calls)
        .groupBy(*prepend_hash_key("customer_phone"))
        .agg(
            F.count("*").alias("total_calls"),
            count_value("call_outcome", "connected").alias("connected_calls"),
            F.count_distinct("agent_id").alias("agents"),
            F.min("start_time").alias("first_start"),
            F.max(F.struct("start_time", "call_id", "call_outcome")).alias("latest"),
            F.max(
                F.when(is_promise, F.struct("start_time", "call_id", "amount_promised"))
            ).alias("promise"),
        )
    )
    return customer_stats.select(
        "customer_phone",
        "total_calls",
        "connected_calls",
        "agents",
        "first_start",
        F.col("latest.start_time").alias("last_start"),
        F.col("latest.call_outcome").alias("last_outcome"),
        F.col("promise.call_id").alias("last_promise_call_id"),
        F.col("promise.amount_promised").alias("last_promise_amount"),
    )


def callback_sla(
    calls: DataFrame, deadline: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each callback request to the next call to that number and compute its SLA status.

    The status is ``met`` or ``late``. Without a next call it is ``missed``, or ``open`` if the data
    ends before the deadline. Requests and calls are unioned into one timeline per number and
    scanned in reverse, so each request matches at most one call.
    """
    calls_with_phone = _filter_non_null_phone(calls)
    requests = calls_with_phone.filter(F.col("call_outcome") == "callback_requested")
    timeline = union_by_name(
        *[
            df.select(
                "customer_phone",
                F.col(time_col).alias("at"),
                F.lit(is_request).alias("is_request"),
                "call_id",
            )
            for df, time_col, is_request in (
                (calls_with_phone, "start_time", False),
                (requests, "end_time", True),
            )
        ]
    )
    # Requests sort after calls with the same timestamp, so those calls do not count as the callback.
    next_call_agg = {
        "next": running_min(F.when(~F.col("is_request"), F.struct("at", "call_id")))
    }
    with_next_call = with_running_aggregates(
        timeline,
        ["customer_phone"],
        ["at", "is_request", "call_id"],
        next_call_agg,
        backward=True,
    )

    wait_seconds = seconds_between(F.col("at"), F.col("next.at"))
    sla_seconds = deadline.total_seconds()
    elapsed_seconds = seconds_between(
        F.col("at"), calls.agg(F.max("start_time")).scalar()
    )
    status = (
        F.when(wait_seconds <= sla_seconds, "met")
        .when(wait_seconds > sla_seconds, "late")
        .when(elapsed_seconds > sla_seconds, "missed")
    )
    return with_next_call.filter("is_request").select(
        "call_id",
        "customer_phone",
        F.col("next.call_id").alias("next_call_id"),
        wait_seconds.alias("wait_seconds"),
        status.otherwise("open").alias("sla_status"),
    )


def retry_chains(calls: DataFrame) -> DataFrame:
    """Return one row per retry chain (an initial call and its retries), with the first attempt that connected."""
    running_aggs = {
        "position": running_count(),
        "chain": running_sum(F.when(F.col("retry_flag"), 0).otherwise(1)),
    }
    numbered_calls = with_running_aggregates(
        _filter_non_null_phone(calls),
        ["customer_phone"],
        ["start_time", "call_id"],
        running_aggs,
    )
    position = F.col("position")
    first_connect_position = F.min(
        F.when(F.col("call_outcome") == "connected", position)
    )
    chains = numbered_calls.groupBy(*prepend_hash_key("customer_phone", "chain")).agg(
        F.min_by("call_id", position).alias("first_call_id"),
        F.count("*").alias("attempts"),
        (first_connect_position - F.min(position) + 1).alias("connected_at_attempt"),
        F.max_by("call_outcome", position).alias("last_outcome"),
        seconds_between(F.min("start_time"), F.max("end_time")).alias("span_seconds"),
    )
    return chains.select(
        "first_call_id",
        "customer_phone",
        "attempts",
        "connected_at_attempt",
        "last_outcome",
        "span_seconds",
    )


def customer_reach(calls: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct phone number counts from enriched calls.

    Daily HyperLogLog sketches are merged over each window, which avoids shuffling phone numbers. The
    default sketch size gives a standard error of 0.8%.
    """
    # Add a prefix because the sketch ignores empty strings, which must count as a distinct value here.
    prefixed_phone = F.concat(F.lit("#"), "customer_phone")
    daily_sketches = calls.groupBy("call_date").agg(
        F.count("*").alias("total_calls"),
        F.hll_sketch_agg(prefixed_phone, log2_registers).alias("sketch"),
    )
    window_days = {"customers_day": 1, "customers_7d": 7, "customers_to_date": None}
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_days_window(days))
        )
        for name, days in window_days.items()
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def find_heavy_hitter_numbers(calls: DataFrame, share: float = 0.002) -> DataFrame:
    """Return call counts for numbers that account for more than ``share`` of calls with a non-null phone.

    The first pass counts calls per hash bucket. Only buckets above the threshold can contain a heavy
    hitter, and there are fewer than 1 / ``share`` of them. The second pass counts numbers in those
    buckets only. The result is exact and avoids shuffling the long tail of infrequent numbers.
    """
    bucket = F.pmod(F.xxhash64("customer_phone"), F.lit(round(32 / share)))
    bucketed_calls = _filter_non_null_phone(calls).select(
        "customer_phone", bucket.alias("bucket")
    )
    bucket_counts, metrics = Scratch(calls.sparkSession).save_and_measure(
        bucketed_calls.groupBy("bucket").count(), calls=F.sum("count")
    )
    threshold = share * (metrics["calls"] or 0)
    heavy_buckets = bucket_counts.filter(F.col("count") > threshold)
    candidates = bucketed_calls.join(F.broadcast(heavy_buckets), "bucket", "left_semi")
    return (
        candidates.groupBy("customer_phone")
        .agg(F.count("*").alias("calls"))
        .filter(F.col("calls") > threshold)
    )


def _filter_non_null_phone(calls: DataFrame) -> DataFrame:
    return calls.filter(F.isnotnull("customer_phone"))
