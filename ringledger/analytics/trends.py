"""Time series of call volume, connect rate and promised amounts for enriched calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.operators.aggregates import (
    count_value,
    fill_missing_dates,
    global_date_bounds,
    trailing_days_window,
)
from ringledger.operators.enrichment import revert_imputed_amounts


def rolling_connect_rate(
    calls: DataFrame, by: str = "language", days: int = 7
) -> DataFrame:
    """Return a gap-filled daily series for each value of ``by``, with rolling call volume and connect rate."""
    daily_counts = calls.groupBy(by, "call_date").agg(
        F.count("*").alias("total_calls"),
        count_value("call_outcome", "connected").alias("connected"),
    )
    rolling_calls = F.sum("total_calls").over(trailing_days_window(days, by))
    rolling_connected = F.sum("connected").over(trailing_days_window(days, by))
    return fill_missing_dates(daily_counts, [by], *global_date_bounds()).select(
        by,
        "call_date",
        "total_calls",
        rolling_calls.alias(f"calls_{days}d"),
        rolling_connected.alias(f"connected_{days}d"),
        F.try_divide(rolling_connected, rolling_calls).alias(f"connect_rate_{days}d"),
    )


def promised_amounts_cube(calls: DataFrame) -> DataFrame:
    """Build a cube of promised amounts by month, language and disposition, with all subtotals.

    The mean is reported with and without imputed zeros. Calls are pre-aggregated at the finest grain
    so that the cube does not expand every call into eight grouping sets.
    """
    amount = F.col("amount_promised")
    measures = {
        "total_calls": F.count("*"),
        "missing_amounts": F.count_if(amount.isNull()),
        "zero_amounts": F.count_if(amount == 0),
        "total_amount": sum_or_zero(amount),
    }
    total_amount = F.col("total_amount")
    call_count = F.col("total_calls")
    return (
        revert_imputed_amounts(calls)
        .groupBy(
            F.trunc("call_date", "month").alias("month"), "language", "disposition_code"
        )
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn(
            "call_month", F.substring_index(F.col("month").cast("string"), "-", 2)
        )
        .cube("call_month", "language", "disposition_code")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("avg_with_imputed", total_amount / call_count)
        .withColumn(
            "avg_without_imputed",
            F.try_divide(total_amount, call_count - F.col("missing_amounts")),
        )
    )
