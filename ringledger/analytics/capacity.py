"""Call concurrency and required line capacity. Timestamps stay in the input's time zone."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.clock import exact_seconds_between, period_index, period_start
from ringledger.functions.queueing import lines_needed
from ringledger.operators.running import running_sum, with_running_aggregates
from ringledger.scratch import materialize

_HOUR = timedelta(hours=1)


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return the peak number of concurrent calls per date and the time it was first reached.

    Uses a sweep line: each call emits +1 at its start and -1 at its end, and the running sum of
    these deltas is the concurrency. A zero delta at each midnight a call spans carries the count
    forward into dates that may have no other events.
    """
    positive_duration_calls = _filter_positive_duration(calls)
    boundary_events = F.array(
        *[
            F.struct(F.col(time_col).alias("at"), F.lit(delta).alias("step"))
            for time_col, delta in (("start_time", 1), ("end_time", -1))
        ]
    )
    first_day, last_day = (
        F.unix_date(F.col(time_col).cast("date"))
        for time_col in ("start_time", "end_time")
    )
    midnight_events = (
        positive_duration_calls.select(
            first_day.alias("first_day"), last_day.alias("last_day")
        )
        .filter(F.col("first_day") < F.col("last_day"))
        .groupBy("first_day")
        .agg(F.max("last_day").alias("last_day"))
        .select(F.explode(F.sequence(F.col("first_day") + 1, "last_day")).alias("day"))
        .select(
            F.date_from_unix_date("day").cast("timestamp_ntz").alias("at"),
            F.lit(0).alias("step"),
        )
    )
    deltas = (
        positive_duration_calls.select(F.inline(boundary_events))
        .unionByName(midnight_events)
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = with_running_aggregates(
        materialize(deltas), [], ["at"], {"level": running_sum(F.col("step"))}
    )
    return (
        concurrency.filter(F.col("level") > 0)
        .groupBy(F.col("at").cast("date").alias("call_date"))
        .agg(
            F.max("level").alias("peak_calls"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
    )


def hourly_staffing(
    calls: DataFrame, by: str = "language", max_blocking: float = 0.01
) -> DataFrame:
    """Return active calls, busy seconds and required lines, grouped by ``by`` and hour.

    A call contributes every hour it overlaps, minus the idle seconds before its start and after its
    end. Only start and end events are aggregated, so the cost per call is independent of its duration.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    hour = F.col("hour")
    first_hour = period_index(start, _HOUR)
    last_hour = period_index(end - F.expr("INTERVAL 1 MICROSECOND"), _HOUR)
    boundary_events = [
        F.struct(
            hour_index.alias("hour"),
            F.lit(is_start).alias("is_start"),
            idle_seconds.alias("idle"),
        )
        for hour_index, is_start, idle_seconds in (
            (
                first_hour,
                True,
                exact_seconds_between(period_start(first_hour, _HOUR), start),
            ),
            (
                last_hour,
                False,
                exact_seconds_between(end, period_start(last_hour + 1, _HOUR)),
            ),
        )
    ]
    hourly_events = (
        _filter_positive_duration(calls)
        .select(by, F.inline(F.array(*boundary_events)))
        .groupBy(by, hour)
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
            F.sum("idle").alias("idle"),
        )
    )

    hour_window = Window.partitionBy(by).orderBy(hour)
    has_events = F.col("covered") == hour
    carryover_calls = F.sum(F.col("starts") - F.col("ends")).over(hour_window)
    fill_end_hour = F.when(
        carryover_calls > 0, F.lead(hour).over(hour_window) - 1
    ).otherwise(hour)
    active_calls = F.col("carried") + F.when(has_events, F.col("ends")).otherwise(0)
    busy_seconds = active_calls * _HOUR.seconds - F.when(
        has_events, F.col("idle")
    ).otherwise(0)
    return (
        hourly_events.withColumns(
            {"carried": carryover_calls, "through": fill_end_hour}
        )
        .withColumn("covered", F.explode(F.sequence(hour, "through")))
        .select(
            by,
            period_start(F.col("covered"), _HOUR).alias("hour_start"),
            active_calls.alias("active_calls"),
            busy_seconds.cast("double").alias("busy_seconds"),
        )
        .withColumn(
            "lines_needed",
            lines_needed(F.col("busy_seconds") / _HOUR.seconds, max_blocking),
        )
    )


def _filter_positive_duration(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("end_time") > F.col("start_time"))
