"""Agent performance metrics and shift assignment for enriched calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.operators.aggregates import count_value
from ringledger.operators.skew import skew_join
from ringledger.scratch import Scratch

# Maximum roster row count for a broadcast join. Each shift explodes into at most 24 hourly entries.
MAX_BROADCAST_SHIFTS = 50_000


def weekly_scorecard(calls: DataFrame) -> DataFrame:
    """Return each agent's weekly call volume, connect rate and total amount promised.

    Includes the volume rank and week-over-week change. Weeks start on Monday.
    """
    promised_amount = F.when(
        F.col("disposition_code") == "PROMISE_TO_PAY", F.col("amount_promised")
    )
    weekly_stats = calls.groupBy(
        "agent_id", F.trunc("call_date", "week").alias("week_start")
    ).agg(
        F.count("*").alias("total_calls"),
        (count_value("call_outcome", "connected") / F.count("*")).alias("connect_rate"),
        F.avg("call_duration_seconds").alias("avg_duration_seconds"),
        sum_or_zero(promised_amount).alias("promised_total"),
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("total_calls"))
    prev_week_window = (
        Window.partitionBy("agent_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumns(
        {
            "volume_rank": F.rank().over(rank_window),
            "calls_change": F.col("total_calls")
            - F.sum("total_calls").over(prev_week_window),
        }
    )


def assign_shifts(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the ``shift_id``, ``shift_name`` and ``shift_date`` of the shift each call started in, if any.

    Calls after midnight use the shift's start date. If shifts overlap, the most recently started one
    is chosen, with ties broken by lowest id. The roster is aggregated to one row per agent and hour
    of day to avoid join fan-out. It is broadcast unless it is very large, in which case a shuffle
    join is used with salting for the busiest agents.
    """
    hours_from_midnight = F.col("start_hour") + F.col("hours_in")
    shift_struct = F.struct(
        "hours_in",
        "shift_id",
        "shift_name",
        "valid_from",
        "valid_to",
        (hours_from_midnight / 24).cast("int").alias("days_in"),
    )
    shifts_by_hour = (
        roster.withColumn(
            "hours_in", F.explode(F.sequence(F.lit(0), F.col("length_hours") - 1))
        )
        .groupBy("agent_id", F.pmod(hours_from_midnight, F.lit(24)).alias("call_hour"))
        .agg(F.sort_array(F.collect_list(shift_struct)).alias("options"))
    )

    def get_start_date(shift: Column) -> Column:
        return F.date_sub("call_date", shift["days_in"])

    def is_valid(shift: Column) -> Column:
        return get_start_date(shift).between(
            shift["valid_from"], F.coalesce(shift["valid_to"], get_start_date(shift))
        )

    join_keys = ["agent_id", "call_hour"]
    if roster.count() <= MAX_BROADCAST_SHIFTS:
        joined = calls.join(F.broadcast(shifts_by_hour), join_keys, "left")
    else:
        joined = skew_join(
            calls, shifts_by_hour, join_keys, Scratch(calls.sparkSession), "left"
        )
    return joined.withColumn("shift", F.get(F.filter("options", is_valid), 0)).select(
        *calls.columns,
        "shift.shift_id",
        "shift.shift_name",
        get_start_date(F.col("shift")).alias("shift_date"),
    )
