"""Exact and approximate duration percentiles for enriched calls. Values are never interpolated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.running import running_sum, with_running_aggregates
from ringledger.scratch import materialize


def exact_percentiles(
    calls: DataFrame, by: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each group's maximum duration and nearest-rank percentiles, at rank ceil(p * n / 100).

    Percentiles come from the cumulative counts of a duration histogram. Unlike Spark's
    ``percentile``, this does not hold all of a group's durations in one task.
    """
    duration = F.col("call_duration_seconds")
    histogram = materialize(
        calls.groupBy(*by, duration).agg(F.count("*").alias("calls"))
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        by,
        ["call_duration_seconds"],
        {"reached": running_sum(F.col("calls"))},
    )
    group_sizes = histogram.groupBy(F.struct(*by).alias("group")).agg(
        F.sum("calls").alias("total_calls")
    )
    percentile_aggs = [
        F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total_calls"), duration)
        ).alias(f"p{percent}_seconds")
        for percent in percentiles
    ]
    return (
        cumulative_counts.join(
            materialize(group_sizes), F.struct(*by) == F.col("group")
        )
        .groupBy(*by, "total_calls")
        .agg(*percentile_aggs, F.max(duration).alias("max_seconds"))
    )


def approximate_percentiles(
    calls: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``exact_percentiles`` in a single pass, with a rank error of at most ``rank_error`` * n."""
    fractions = [percent / 100 for percent in percentiles]
    estimates = F.percentile_approx(
        "call_duration_seconds", fractions, round(1 / rank_error)
    )
    group_stats = calls.groupBy(*by).agg(
        F.count("*").alias("total_calls"), estimates.alias("estimates")
    )
    percentile_cols = {
        f"p{percent}_seconds": F.get("estimates", index)
        for index, percent in enumerate(percentiles)
    }
    return group_stats.withColumns(percentile_cols).drop("estimates")
