"""Sessionization of calls by phone number, to detect runaway retries.

Spark's ``session_window`` requires a watermark, which drops late events, and sends all events for a number
to one task. This module pre-aggregates by phone number and time bucket, each one session gap long. Events
in a bucket always share a session, and the buckets per number per day are bounded regardless of call volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ringledger.functions.clock import interval, period_index
from ringledger.scratch import Scratch
from ringledger.sources.store import Snapshot, Table, Transaction
from ringledger.streaming.events import event_log_table, append_new_events
from ringledger.streaming.job import StreamJob

DIALS = event_log_table("dials", "event_time", "customer_phone", "retry_flag")

# All sessions, including single-dial ones, since a later event may extend them. Stored sessions are split at
# midnight, so that a micro-batch reads and rewrites only the date partitions of its own dials.
SESSIONS = Table(
    "redial_sessions",
    {
        "customer_phone": "string",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
        "dials": "bigint",
        "retries": "bigint",
        "date": "date",
    },
    partition="date",
)


@dataclass(frozen=True)
class RedialSessions(StreamJob):
    """Maintains sessions of dials that are at most ``gap`` apart. A late-arriving dial can merge two sessions."""

    gap: timedelta = timedelta(minutes=30)
    min_dials: int = 2

    name = "redial_sessions"
    source = "call_events"
    tables = (SESSIONS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("event_type") == "started").dropna(
            subset=["event_time", "customer_phone"]
        )

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        dials = append_new_events(txn, DIALS, batch, scratch).select(
            "customer_phone",
            F.col("event_time").alias("first_start"),
            F.col("event_time").alias("last_start"),
            F.lit(1).alias("dials"),
            F.col("retry_flag").eqNullSafe(True).cast("int").alias("retries"),
            F.col("event_time").cast("date").alias("date"),
        )
        keys = ["customer_phone", "date"]
        time_bucket = period_index(F.col("first_start"), self.gap)
        partial_sessions, metrics = scratch.save_and_measure(
            _aggregate_sessions(dials.groupBy(*keys, time_bucket)).select(
                *SESSIONS.columns
            ),
            dates=SESSIONS.distinct_partitions(),
        )
        dates = set(metrics["dates"])
        txn.replace(
            SESSIONS,
            merge_sessions(
                txn.read(SESSIONS, dates).unionByName(partial_sessions), keys, self.gap
            ),
            dates,
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        sessions = snapshot.read(SESSIONS).drop("date")
        gap = interval(self.gap)
        is_near_midnight = (F.col("first_start") - gap).cast("date") < (
            F.col("last_start") + gap
        ).cast("date")
        merged = merge_sessions(
            sessions.filter(is_near_midnight), ["customer_phone"], self.gap
        )
        return (
            sessions.filter(~is_near_midnight)
            .unionByName(merged)
            .filter(F.col("dials") >= self.min_dials)
        )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same keys that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_start", "last_start")
    session_cutoff = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    with_session_ids = sessions.withColumn(
        "is_apart", F.col("first_start") > session_cutoff
    ).withColumn("session", F.count_if("is_apart").over(window))
    return _aggregate_sessions(with_session_ids.groupBy(*keys, "session")).drop(
        "session"
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    """Aggregate each group into one session."""
    return grouped.agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("dials").alias("dials"),
        F.sum("retries").alias("retries"),
    )
