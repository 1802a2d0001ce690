"""Streaming jobs that ingest the raw feed and monitor its data quality."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import floor_time
from ringledger.jobs.ingest import DEFAULT_OPTIONS, IngestOptions, write_runs
from ringledger.jobs.tables import AUDIT, CALLS, QUARANTINE
from ringledger.operators.aggregates import count_each_value
from ringledger.operators.rules import category
from ringledger.operators.validation import SCHEMA_DEFECTS, TIME_DEFECTS, flag_defects
from ringledger.scratch import Scratch
from ringledger.sources.store import Snapshot, Table, Transaction
from ringledger.streaming.job import StreamJob, add_counts

DEFECTS = (*SCHEMA_DEFECTS, *TIME_DEFECTS)

HOURLY_FAULTS = Table(
    "hourly_faults",
    {
        "emitter": "string",
        "hour_start": "timestamp_ntz",
        "records": "bigint",
        **dict.fromkeys(DEFECTS, "bigint"),
        "date": "date",
    },
    partition="date",
)


@dataclass(frozen=True)
class CallIngest(StreamJob):
    """Streaming version of the ingest job. Each ``batch_date`` in a micro-batch is one run.

    Deliveries must therefore arrive atomically: stage each one elsewhere and move its folder into the
    input directory. Do not limit the files per batch unless each delivery is a single file.
    """

    options: IngestOptions = DEFAULT_OPTIONS

    name = "call_ingest"
    source = "raw_calls"
    tables = (CALLS, QUARANTINE, AUDIT)

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        write_runs(txn, batch.withColumnRenamed("batch_date", "delivery"), self.options)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(CALLS)


class FaultMonitor(StreamJob):
    """Counts records, in total and by first defect, per emitter and UTC arrival hour."""

    name = "fault_monitor"
    source = "raw_calls"
    tables = (HOURLY_FAULTS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flag_defects(stream).select(
            "emitter",
            F.col("received_at").cast("date").alias("date"),
            floor_time(F.col("received_at"), timedelta(hours=1)).alias("hour_start"),
            category(F.col("defect")).alias("kind"),
        )

    def write(self, txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        keys = ["emitter", "hour_start"]
        counts = batch.groupBy("date", *keys).agg(
            F.count("*").alias("records"), *count_each_value("kind", DEFECTS)
        )
        add_counts(txn, HOURLY_FAULTS, keys, counts, scratch)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(HOURLY_FAULTS).drop("date")
