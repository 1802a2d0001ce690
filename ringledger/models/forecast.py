"""Two-week forecasts of call volume and promised revenue, backtested against actuals.

A forecast is the product of a series' level, a weekday index and a linear trend. Calls are first
aggregated to one row per series and date, so the size of each series is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.operators.aggregates import fill_missing_dates, global_date_bounds


def call_volume_forecast(calls: DataFrame, days: int = 14) -> DataFrame:
    """Forecast call volume per local hour for the last ``days`` dates, using all earlier dates."""
    hourly_df = (
        calls.groupBy("call_date", "call_hour")
        .count()
        .groupBy("call_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("call_hour", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn("call_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "call_date",
            "call_hour",
            F.coalesce(F.expr("by_hour[call_hour]"), F.lit(0)).alias("actual"),
        )
    )
    # Individual hours are too sparse to estimate their own weekday seasonality and trend.
    return backtest(hourly_df, ["call_hour"], days, pattern_by=[]).select(
        "call_date",
        "call_hour",
        F.col("actual").alias("actual_calls"),
        F.round("forecast", 4).alias("forecast_calls"),
    )


def promised_revenue_forecast(calls: DataFrame, days: int = 14) -> DataFrame:
    """Forecast promised revenue per language for each of the last ``days`` dates."""
    promised_amount = F.when(
        F.col("disposition_code") == "PROMISE_TO_PAY", F.col("amount_promised")
    )
    daily_df = calls.groupBy("language", "call_date").agg(
        sum_or_zero(promised_amount).alias("actual")
    )
    return backtest(daily_df, ["language"], days, pattern_by=["language"]).select(
        "language",
        "call_date",
        F.col("actual").alias("actual_amount"),
        F.round("forecast", 2).alias("forecast_amount"),
    )


def backtest(
    daily_df: DataFrame,
    series_keys: Sequence[str],
    days: int,
    pattern_by: Sequence[str],
) -> DataFrame:
    """Hold out the last ``days`` dates of ``actual``, and return them with a ``forecast``.

    Missing dates count as 0. Series with the same ``pattern_by`` values share a weekday index and trend.
    The trend is shrunk according to its uncertainty to avoid extrapolating noise or a single outlier.
    """
    day = F.unix_date("call_date")
    weekday = F.weekday("call_date")
    known = F.col("known")
    base = F.col("base")
    leverage = F.col("leverage")
    pattern_window = Window.partitionBy(*pattern_by)
    weekday_window = Window.partitionBy(*pattern_by, weekday)

    level = F.avg(known).over(Window.partitionBy(*series_keys))
    weekday_index = F.try_divide(
        F.avg(F.abs(known)).over(weekday_window),
        F.avg(F.abs(known)).over(pattern_window),
    )
    centered_day = day - F.avg(F.when(known.isNotNull(), day)).over(weekday_window)

    weighted_residual = leverage * (known - base)
    slope = F.try_divide(
        F.sum(weighted_residual).over(pattern_window),
        F.sum(F.when(known.isNotNull(), leverage**2)).over(pattern_window),
    )
    noise_ratio = F.try_divide(
        F.sum(weighted_residual**2).over(pattern_window),
        F.sum(weighted_residual).over(pattern_window) ** 2,
    )
    shrunk_slope = _fill_null(slope * F.greatest(1 - noise_ratio, F.lit(0.0)), 0.0)

    min_date, max_date = global_date_bounds()
    holdout_start = F.date_sub(max_date, days - 1)
    return (
        fill_missing_dates(
            daily_df, series_keys, F.least(min_date, holdout_start), max_date
        )
        .withColumn(
            "known", F.when(F.col("call_date") < holdout_start, F.col("actual"))
        )
        .withColumn("base", _fill_null(level, 0.0) * _fill_null(weekday_index, 1.0))
        .withColumn("days_on", _fill_null(centered_day, 0.0))
        .withColumn("leverage", base * F.col("days_on"))
        .withColumn(
            "forecast",
            base * F.greatest(1 + shrunk_slope * F.col("days_on"), F.lit(0.0)),
        )
        .filter(known.isNull())
        .select(*series_keys, "call_date", "actual", "forecast")
    )


def _fill_null(value: Column, fallback: float) -> Column:
    return F.coalesce(value, F.lit(fallback))
