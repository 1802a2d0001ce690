"""Detect days on which an agent deviates from their own baseline.

Each metric is converted to a z-score that compares the day with the agent's other days, scaled by the
sampling noise expected at that call volume. Scores for agents with consistently higher variance are rescaled
by their own dispersion, estimated with a median so that outliers do not inflate it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.functions.text import concat_matching_names
from ringledger.operators.aggregates import count_value, fill_missing_dates

_NORMAL_MAD = 0.6745
_MIN_DISPERSION_SAMPLES = 20


def score_agent_day_anomalies(calls: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score every date from an agent's first call to their last, including dates with no calls.

    ``anomaly_score`` is the largest absolute z-score, and ``reasons`` lists the metrics that exceed the
    threshold. Expected volume scales with the other agents' activity, so a fleet-wide quiet day is not flagged.
    """
    agent_window = Window.partitionBy("agent_id")
    date_window = Window.partitionBy("call_date")
    total_calls = F.col("total_calls")
    baseline_ratio = F.try_divide(
        _leave_one_out_sum("total_calls", agent_window),
        _leave_one_out_sum("fleet_activity", agent_window),
    )
    daily_stats = (
        fill_missing_dates(_aggregate_daily_stats(calls), ["agent_id"])
        .withColumn(
            "fleet_activity", F.sum(total_calls).over(date_window) - total_calls + 1
        )
        .withColumn("expected_calls", F.col("fleet_activity") * baseline_ratio)
    )

    raw_scores = {
        "volume": _count_score(total_calls, F.col("expected_calls")),
        **{
            metric: _rate_score(metric, agent_window)
            for metric in ("connects", "drops", "promises")
        },
        **{
            metric: _mean_score(metric, agent_window)
            for metric in ("duration", "amount")
        },
    }
    scaled_scores = {
        f"{metric}_z": _scale_by_agent_dispersion(F.col(f"{metric}_z"), agent_window)
        for metric in raw_scores
    }
    abs_scores = {metric: F.abs(f"{metric}_z") for metric in raw_scores}
    return (
        daily_stats.withColumns(
            {f"{metric}_z": score for metric, score in raw_scores.items()}
        )
        .withColumns(scaled_scores)
        .select(
            "agent_id",
            "call_date",
            total_calls,
            F.round("expected_calls", 2).alias("expected_calls"),
            *scaled_scores,
            F.greatest(F.lit(0.0), *abs_scores.values()).alias("anomaly_score"),
            concat_matching_names(
                {metric: score > threshold for metric, score in abs_scores.items()}
            ).alias("reasons"),
        )
        .withColumn("is_unusual", F.isnotnull("reasons"))
    )


def _aggregate_daily_stats(calls: DataFrame) -> DataFrame:
    """Aggregate counts and log-scale moments of durations and positive amounts per agent and date."""
    log_values = {
        "duration": F.log1p("call_duration_seconds"),
        "amount": F.log("amount_promised"),
    }
    moments = [
        sum_or_zero(value**power).alias(f"{metric}_{power}")
        for metric, value in log_values.items()
        for power in (0, 1, 2)
    ]
    return (
        calls.filter(F.isnotnull("agent_id"))
        .groupBy("agent_id", "call_date")
        .agg(
            F.count("*").alias("total_calls"),
            count_value("call_outcome", "connected").alias("connects"),
            count_value("call_outcome", "dropped").alias("drops"),
            count_value("disposition_code", "PROMISE_TO_PAY").alias("promises"),
            *moments,
        )
    )


def _leave_one_out_sum(column: str, agent_window: WindowSpec) -> Column:
    return F.sum(column).over(agent_window) - F.col(column)


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    return 2 * (
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        - observed
        + expected
    )


def _count_score(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts."""
    return F.signum(observed - expected) * F.sqrt(
        F.abs(_poisson_deviance(observed, expected))
    )


def _rate_score(metric: str, agent_window: WindowSpec) -> Column:
    """Return the binomial deviance residual for ``metric`` as a proportion of the day's calls."""
    observed = F.col(metric)
    total = F.col("total_calls")
    expected = (
        total
        * (_leave_one_out_sum(metric, agent_window) + 1)
        / (_leave_one_out_sum("total_calls", agent_window) + 2)
    )
    deviance = _poisson_deviance(observed, expected) + _poisson_deviance(
        total - observed, total - expected
    )
    return F.when(total > 0, F.signum(observed - expected) * F.sqrt(F.abs(deviance)))


def _mean_score(metric: str, agent_window: WindowSpec) -> Column:
    """Return the difference between the day's mean and the mean over the agent's other days, in standard errors."""
    count = F.col(f"{metric}_0")
    total = F.col(f"{metric}_1")
    baseline_count, baseline_sum, baseline_sum_squares = (
        _leave_one_out_sum(f"{metric}_{power}", agent_window) for power in (0, 1, 2)
    )
    baseline_mean = baseline_sum / baseline_count
    variance = F.greatest(
        baseline_sum_squares / baseline_count - baseline_mean**2, F.lit(0.01)
    )
    score = (total / count - baseline_mean) / F.sqrt(
        variance * (1 / count + 1 / baseline_count)
    )
    return F.when((count > 0) & (baseline_count >= _MIN_DISPERSION_SAMPLES), score)


def _scale_by_agent_dispersion(score: Column, agent_window: WindowSpec) -> Column:
    dispersion = F.percentile(F.abs(score), 0.5).over(agent_window) / _NORMAL_MAD
    return F.round(score / F.greatest(dispersion, F.lit(1.0)), 3)
