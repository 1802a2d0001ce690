"""Derived columns for typed call records. Every transformation is a projection, with no shuffle."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import (
    is_weekend,
    format_utc_offset,
    format_timestamp,
    seconds_between,
    to_local,
)
from ringledger.schema import (
    CALL_COLUMNS,
    DURATION_BUCKETS,
    FIELDS,
    MEDIUM_SECONDS,
    TIME_FIELDS,
    UTC_OFFSET,
)


def with_duration(calls: DataFrame) -> DataFrame:
    """Add ``call_duration_seconds``, computed as ``end_time`` minus ``start_time``."""
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    return calls.withColumn("call_duration_seconds", duration)


def with_local_times(calls: DataFrame, utc_offset: timedelta = UTC_OFFSET) -> DataFrame:
    """Convert the start and end timestamps from UTC to local time."""
    return calls.withColumns(
        {field: to_local(F.col(field), utc_offset) for field in TIME_FIELDS}
    )


def with_calendar(calls: DataFrame) -> DataFrame:
    """Derive ``call_hour``, ``call_date`` and ``is_weekend`` from ``start_time``."""
    date = F.col("start_time").cast("date")
    return calls.withColumns(
        {
            "call_hour": F.hour("start_time"),
            "call_date": date,
            "is_weekend": is_weekend(date),
        }
    )


def with_duration_bucket(
    calls: DataFrame, medium_seconds: tuple[float, float] = MEDIUM_SECONDS
) -> DataFrame:
    """Add ``duration_bucket``. ``medium_seconds`` gives the inclusive bounds of the medium bucket."""
    short, medium, long = DURATION_BUCKETS
    medium_min, medium_max = medium_seconds
    seconds = F.col("call_duration_seconds")
    bucket = (
        F.when(seconds < medium_min, short)
        .when(seconds <= medium_max, medium)
        .when(seconds > medium_max, long)
    )
    return calls.withColumn("duration_bucket", bucket)


def with_imputed_amount(calls: DataFrame, stand_in: float = 0.0) -> DataFrame:
    """Impute missing amounts and flag them to distinguish them from actual zero amounts."""
    amount = F.col("amount_promised")
    return calls.withColumns(
        {
            "is_amount_imputed": amount.isNull(),
            "amount_promised": F.coalesce(amount, F.lit(stand_in)),
        }
    )


def enrich(calls: DataFrame, utc_offset: timedelta = UTC_OFFSET) -> DataFrame:
    """Derive the sixteen call columns from the ten source fields (times in UTC). Other columns pass through."""
    return (
        calls.transform(with_duration)
        .transform(with_local_times, utc_offset)
        .transform(with_calendar)
        .transform(with_duration_bucket)
        .transform(with_imputed_amount)
    )


def revert_imputed_amounts(calls: DataFrame) -> DataFrame:
    """Reset the imputed amounts of enriched calls to null."""
    original_amount = F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))
    return calls.withColumn("amount_promised", original_amount)


def revert_enrichment(
    calls: DataFrame, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Undo ``enrich``, returning the ten source fields with UTC timestamps and imputed amounts reset to null."""
    return with_local_times(revert_imputed_amounts(calls), -utc_offset).select(*FIELDS)


def format_for_export(
    calls: DataFrame, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Format enriched calls for tools with limited types: timestamps as strings with UTC offset, booleans as 0 or 1."""
    converters = {
        "timestamp_ntz": lambda timestamp: F.concat(
            format_timestamp(timestamp), F.lit(format_utc_offset(utc_offset))
        ),
        "date": lambda date: date.cast("string"),
        "boolean": lambda flag: flag.cast("int"),
    }
    converted_cols = {
        name: converters[data_type](F.col(name))
        for name, data_type in CALL_COLUMNS.items()
        if data_type in converters
    }
    return calls.select(*CALL_COLUMNS).withColumns(converted_cols)
