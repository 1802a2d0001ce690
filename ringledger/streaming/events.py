"""Streaming jobs that build deduplicated event and call tables from at-least-once events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.aggregates import union_by_name
from ringledger.operators.enrichment import with_duration
from ringledger.operators.keys import semi_join, anti_join
from ringledger.scratch import Scratch
from ringledger.sources.store import Snapshot, Table, Transaction
from ringledger.sources.tables import SOURCE_COLUMNS
from ringledger.sources.upsert import lookup_stored_rows, upsert
from ringledger.streaming.job import KEY_BUCKETS, StreamJob

# The column retained from a call's first event of each type, in addition to event_id and event_time.
_DETAILS = {"started": "agent_id", "ended": "call_outcome"}


def event_log_table(name: str, *columns: str) -> Table:
    """Define a log of processed events with ``event_id`` and ``columns``, partitioned by first arrival date."""
    schema = {
        column: SOURCE_COLUMNS["call_events"][column]
        for column in ("event_id", *columns)
    }
    return Table(name, {**schema, "received_date": "date"}, partition="received_date")


EVENTS = event_log_table("events", *SOURCE_COLUMNS["call_events"])

PAIRED_EVENTS = Table(
    "paired_events",
    {
        "call_id": "string",
        "started": "struct<event_id bigint, event_time timestamp_ntz, agent_id string>",
        "ended": "struct<event_id bigint, event_time timestamp_ntz, call_outcome string>",
        "bucket": "int",
    },
    partition="bucket",
    key="call_id",
    buckets=KEY_BUCKETS,
)


def append_new_events(
    txn: Transaction, log_table: Table, batch: DataFrame, scratch: Scratch
) -> DataFrame:
    """Deduplicate a micro-batch, append the events not yet in an ``event_log_table``, and return them.

    The log replaces streaming state, so no state store grows and duplicates are caught however late they arrive.
    Duplicates share the same ``received_at``, so each lookup scans only ``event_id`` in one date partition.
    """
    events = (
        batch.withColumn("received_date", F.col("received_at").cast("date"))
        .select(*log_table.columns)
        .distinct()
    )
    if not txn.is_empty(log_table):
        events, metrics = scratch.save_and_measure(
            events, dates=log_table.distinct_partitions(), rows=F.count("*")
        )
        existing = semi_join(
            txn.read(log_table, set(metrics["dates"])),
            events,
            "event_id",
            metrics["rows"],
        )
        events = anti_join(events, existing, "event_id")
    txn.append(log_table, events)
    return txn.added(log_table)


class EventTable(StreamJob):
    """Writes each event exactly once, no matter how late a duplicate arrives."""

    name = "event_table"
    source = "call_events"
    tables = (EVENTS,)

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        append_new_events(txn, EVENTS, batch, scratch)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(EVENTS).drop("received_date")


class CallDurations(StreamJob):
    """Pairs each call's first ``started`` and first ``ended`` event, regardless of arrival order.

    A call is published as ``no_start`` or ``no_end`` on its first event, and updated when the other
    arrives. Each micro-batch reads only the affected buckets and writes only the affected calls.
    """

    name = "call_durations"
    source = "call_events"
    tables = (PAIRED_EVENTS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_structs = [
            F.when(
                F.col("event_type") == event_type,
                F.struct("event_id", "event_time", detail_col),
            ).alias(event_type)
            for event_type, detail_col in _DETAILS.items()
        ]
        valid_events = stream.filter(F.col("event_type").isin(*_DETAILS)).dropna(
            subset=["call_id", "event_time"]
        )
        return valid_events.select("call_id", *event_structs)

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        existing = lookup_stored_rows(
            txn, PAIRED_EVENTS, batch.select("call_id").distinct()
        )
        min_aggs = [F.min(name).alias(name) for name in (*_DETAILS, "write")]
        calls = scratch.save(
            PAIRED_EVENTS.with_bucket(
                union_by_name(existing, batch).groupBy("call_id").agg(*min_aggs)
            )
        )
        upsert(txn, PAIRED_EVENTS, calls, replaced=calls.filter(F.isnotnull("write")))

    def result(self, snapshot: Snapshot) -> DataFrame:
        status = (
            F.when(F.isnull("start_time"), "no_start")
            .when(F.isnull("end_time"), "no_end")
            .when(F.col("call_duration_seconds") < 0, "negative_duration")
            .otherwise("complete")
        )
        calls = snapshot.read(PAIRED_EVENTS).select(
            "call_id",
            "started.agent_id",
            "ended.call_outcome",
            F.col("started.event_time").alias("start_time"),
            F.col("ended.event_time").alias("end_time"),
        )
        return with_duration(calls).withColumn("status", status)
