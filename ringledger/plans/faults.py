"""Seeded fault injection for the typed tables, and a check that the validation rules detect the faults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.jobs import drill
from ringledger.operators import faults
from ringledger.operators.records import format_time_fields
from ringledger.schema import TIME_FIELDS
from ringledger.scratch import scratch_path
from ringledger.sources.tables import read_table


def inject_missing_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call history as JSON records, with one required key removed from 15% of them."""
    records = faults.with_missing_field(
        format_time_fields(read_table(spark, sf_dir, "call_history")), ["call_id"]
    )
    return faults.with_payload(records).select(
        F.col("call_id").alias("source_call_id"), "missing_field", "payload"
    )


def inject_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call history with flagged, exact duplicates of 5% of its rows."""
    return faults.with_copies(read_table(spark, sf_dir, "call_history"), ["call_id"])


def inject_bad_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call history's timestamps as strings, with one of the two corrupted in 3% of the rows."""
    records = format_time_fields(read_table(spark, sf_dir, "call_history"))
    return faults.with_bad_values(records, ["call_id"]).select(
        "call_id", *TIME_FIELDS, "bad_field"
    )


def seeded_reorder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a reproducible random arrival order to ``call_backfills``."""
    backfills = read_table(spark, sf_dir, "call_backfills").select(
        "backfill_seq", "call_id"
    )
    return faults.with_random_order(backfills, ["backfill_seq"], "new_seq")


def corrupt_call_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the call history as a corrupted JSON Lines feed, and return each line with its injected faults."""
    return drill.write_corrupt_feed(
        read_table(spark, sf_dir, "call_history"), scratch_path(spark, "drill")
    )


def fault_detection_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject faults into the call history, validate it, and count records by fault and validation result."""
    return drill.build_confusion_matrix(
        drill.inject_faults(read_table(spark, sf_dir, "call_history"))
    )
