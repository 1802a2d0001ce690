"""Streaming metrics over event-time windows. Late events update their windows, with no lateness limit."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import interval
from ringledger.operators.aggregates import count_value
from ringledger.scratch import Scratch
from ringledger.sources.store import Snapshot, Table, Transaction
from ringledger.streaming.events import event_log_table, append_new_events
from ringledger.streaming.job import StreamJob, add_counts

LANGUAGE_END_EVENTS = event_log_table(
    "language_ends", "event_time", "received_at", "language", "call_outcome"
)
AGENT_END_EVENTS = event_log_table(
    "agent_ends", "event_time", "agent_id", "call_outcome"
)

LANGUAGE_WINDOWS = Table(
    "language_windows",
    {
        "window_start": "timestamp_ntz",
        "language": "string",
        "ended_calls": "bigint",
        "connected": "bigint",
        "callbacks": "bigint",
        "late_events": "bigint",
        "date": "date",
    },
    partition="date",
)

AGENT_WINDOWS = Table(
    "agent_windows",
    {
        "agent_id": "string",
        "window_start": "timestamp_ntz",
        "ended_calls": "bigint",
        "dropped_calls": "bigint",
        "date": "date",
    },
    partition="date",
)

DROP_ALERTS = Table("drop_alerts", AGENT_WINDOWS.columns, partition="date")


@dataclass(frozen=True)
class LiveConnectRate(StreamJob):
    """Computes the connect rate per language and tumbling window. Late events are counted separately."""

    window: str = "15 minutes"
    late_after: timedelta = timedelta(minutes=10)

    name = "live_connect_rate"
    source = "call_events"
    tables = (LANGUAGE_END_EVENTS, LANGUAGE_WINDOWS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_ended_events(stream)

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        keys = ["window_start", "language"]
        is_on_time = F.col("received_at") <= F.col("event_time") + interval(
            self.late_after
        )
        counts = (
            _assign_windows(
                append_new_events(txn, LANGUAGE_END_EVENTS, batch, scratch),
                self.window,
                self.window,
            )
            .withColumn("timely_outcome", F.when(is_on_time, F.col("call_outcome")))
            .groupBy("date", *keys)
            .agg(
                F.count_if(is_on_time).alias("ended_calls"),
                count_value("timely_outcome", "connected").alias("connected"),
                count_value("timely_outcome", "callback_requested").alias("callbacks"),
                F.count_if(~is_on_time).alias("late_events"),
            )
        )
        add_counts(txn, LANGUAGE_WINDOWS, keys, counts, scratch)

    def result(self, snapshot: Snapshot) -> DataFrame:
        rate = F.try_divide("connected", "ended_calls").alias("connect_rate")
        return snapshot.read(LANGUAGE_WINDOWS).select(
            "window_start",
            "language",
            "ended_calls",
            "connected",
            "callbacks",
            rate,
            "late_events",
        )


@dataclass(frozen=True)
class DropAlerts(StreamJob):
    """Maintains a table of sliding windows in which an agent's call drop rate exceeds ``max_drop_share``.

    Each alert is stored once, and is retracted if later events clear the alert condition.
    """

    window: str = "30 minutes"
    slide: str = "10 minutes"
    min_calls: int = 5
    max_drop_share: float = 0.5

    name = "drop_alerts"
    source = "call_events"
    tables = (AGENT_END_EVENTS, AGENT_WINDOWS, DROP_ALERTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_ended_events(stream).filter(F.isnotnull("agent_id"))

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        keys = ["agent_id", "window_start"]
        ended_calls = F.col("ended_calls")
        counts = (
            _assign_windows(
                append_new_events(txn, AGENT_END_EVENTS, batch, scratch),
                self.window,
                self.slide,
            )
            .groupBy("date", *keys)
            .agg(
                F.count("*").alias("ended_calls"),
                count_value("call_outcome", "dropped").alias("dropped_calls"),
            )
        )
        dates = add_counts(txn, AGENT_WINDOWS, keys, counts, scratch)
        should_alert = (ended_calls >= self.min_calls) & (
            F.col("dropped_calls") > self.max_drop_share * ended_calls
        )
        txn.replace(
            DROP_ALERTS, txn.read(AGENT_WINDOWS, dates).filter(should_alert), dates
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(DROP_ALERTS).drop("date")


def _filter_ended_events(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == "ended") & F.isnotnull("event_time"))


def _assign_windows(
    events: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    start = F.col("window.start")
    windowed = events.withColumn(
        "window", F.window("event_time", window_duration, slide_duration)
    )
    return windowed.withColumns({"window_start": start, "date": start.cast("date")})
