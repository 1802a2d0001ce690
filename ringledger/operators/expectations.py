"""Declarative data quality checks. Unlike rules, they reject no rows, and each runs against the whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.operators.aggregates import union_by_name


@dataclass(frozen=True)
class RowExpectation:
    """An expectation evaluated independently for each row."""

    name: str
    column: str
    failed: Column


@dataclass(frozen=True)
class ValueExpectation:
    """An expectation on the distinct non-null values of a column.

    ``failing`` takes a DataFrame of ``value`` and ``occurrences`` and returns the rows that fail.
    """

    name: str
    column: str
    failing: Callable[[DataFrame], DataFrame]


def not_null(column: str) -> RowExpectation:
    """Expect the column to contain no nulls."""
    return RowExpectation("not_null", column, F.isnull(column))


def accepted_values(column: str, values: Sequence[str]) -> RowExpectation:
    """Expect every non-null value in the column to be one of ``values``."""
    return RowExpectation("accepted_values", column, ~F.col(column).isin(*values))


def unique(column: str) -> ValueExpectation:
    """Expect non-null values to be unique. Every row with a duplicated value fails."""
    return ValueExpectation(
        "unique", column, lambda counts_df: counts_df.filter(F.col("occurrences") > 1)
    )


def relationship(
    column: str, parent_df: DataFrame, parent_column: str
) -> ValueExpectation:
    """Expect referential integrity: every non-null value must exist in the parent column."""
    parent_keys = parent_df.select(F.col(parent_column).alias("value")).distinct()
    return ValueExpectation(
        "relationship",
        column,
        lambda counts_df: counts_df.join(parent_keys, "value", "left_anti"),
    )


def run_expectations(
    df: DataFrame, checks: Sequence[RowExpectation | ValueExpectation]
) -> DataFrame:
    """Count the failing rows for each expectation. All row expectations share one scan."""
    results = [
        check.failing(_value_counts(df, check.column)).agg(
            F.array(_result_struct(check, sum_or_zero("occurrences")))
        )
        for check in checks
        if isinstance(check, ValueExpectation)
    ]
    row_results = [
        _result_struct(check, F.count_if(check.failed))
        for check in checks
        if isinstance(check, RowExpectation)
    ]
    if row_results:
        results.append(df.agg(F.array(*row_results)))
    summary_df = union_by_name(*[result.toDF("results") for result in results]).select(
        F.inline("results")
    )
    return summary_df.withColumn("passed", F.col("failing_rows") == 0)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(F.isnotnull(column))
    return non_null_df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("occurrences")
    )


def _result_struct(
    check: RowExpectation | ValueExpectation, failing_rows: Column
) -> Column:
    return F.struct(
        F.lit(check.name).alias("test_name"),
        F.lit(check.column).alias("column_name"),
        failing_rows.alias("failing_rows"),
    )
