"""Aggregation helpers for reports. The DataFrame transformations expect pre-aggregated input."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import percent


def count_value(column: str, value: str) -> Column:
    """Return an aggregate that counts the rows where ``column`` equals ``value``."""
    return F.count_if(F.col(column) == value)


def count_each_value(column: str, values: Sequence[str]) -> list[Column]:
    """Return one count aggregate per value, aliased to that value. Absent values count as 0."""
    return [count_value(column, value).alias(value) for value in values]


def with_share_of_total(df: DataFrame, count_col: str, decimals: int = 2) -> DataFrame:
    """Add ``pct_of_total``. The total is a scalar subquery, so the data stays distributed for any number of groups."""
    total = df.agg(F.sum(count_col)).scalar()
    return (
        df.withColumn("_total", total)
        .withColumn(
            "pct_of_total", percent(F.col(count_col), F.col("_total"), decimals)
        )
        .drop("_total")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row. Empty inputs contribute nulls."""
    combined_df = union_by_name(*dfs)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def trailing_days_window(days: int | None, *keys: str) -> WindowSpec:
    """Return a trailing window of ``days`` calendar days on ``call_date``, or a cumulative window if None."""
    range_start = Window.unboundedPreceding if days is None else 1 - days
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(range_start, 0)
    )


def fill_missing_dates(
    daily_df: DataFrame,
    keys: Sequence[str],
    start_date: Column | None = None,
    end_date: Column | None = None,
) -> DataFrame:
    """Add a row for each missing ``call_date`` in each series, with all measure columns set to 0.

    The range is ``start_date`` through ``end_date``, defaulting to each series' own first and last dates.
    """
    window = Window.partitionBy(*keys).orderBy("call_date")
    date = F.col("call_date")
    fill_start = F.when(
        F.row_number().over(window) == 1, date if start_date is None else start_date
    ).otherwise(date)
    fill_end = F.coalesce(
        F.date_sub(F.lead(date).over(window), 1), date if end_date is None else end_date
    )
    measure_cols = [
        name for name in daily_df.columns if name not in (*keys, "call_date")
    ]
    is_observed = F.col("_day") == F.unix_date(date)
    return (
        daily_df.withColumns(
            {"_begin": F.unix_date(fill_start), "_end": F.unix_date(fill_end)}
        )
        .withColumn("_day", F.explode(F.sequence("_begin", "_end")))
        .select(
            *keys,
            F.date_from_unix_date("_day").alias("call_date"),
            *[
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ],
        )
    )


def global_date_bounds() -> tuple[Column, Column]:
    """Return the global min and max ``call_date``. Runs in a single task, so use it on only a few daily series."""
    return F.min("call_date").over(Window.partitionBy()), F.max("call_date").over(
        Window.partitionBy()
    )
