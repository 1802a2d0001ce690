"""Test the data quality rules by injecting known faults into valid calls and measuring which are detected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.chance import DEFAULT_SEED
from ringledger.operators import faults
from ringledger.operators.records import format_time_fields
from ringledger.operators.rules import category
from ringledger.operators.validation import validate_lines
from ringledger.sources.json_files import write_json_lines


def inject_faults(calls: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Convert typed calls with unique ids to a corrupt feed, labeling each line with its injected faults.

    Order matters: duplicates inherit a missing key, while invalid timestamps are injected per copy.
    """
    record_key = ["call_id", "is_copy"]
    return (
        format_time_fields(calls)
        .transform(faults.with_missing_field, ["call_id"], seed=seed)
        .transform(faults.with_copies, ["call_id"], seed=seed)
        .transform(faults.with_bad_values, record_key, seed=seed)
        .transform(faults.with_random_order, record_key, "ingest_seq", seed=seed)
        .transform(faults.with_payload)
        .withColumnRenamed("call_id", "source_call_id")
        .select(
            "source_call_id",
            "is_copy",
            "ingest_seq",
            "missing_field",
            "bad_field",
            "payload",
        )
    )


def write_corrupt_feed(
    calls: DataFrame, path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a corrupt feed to ``<path>/feed`` and its ground truth to ``<path>/faults``. Return the ground truth."""
    records = inject_faults(calls, seed)
    records.write.parquet(f"{path}/faults")
    ground_truth = calls.sparkSession.read.schema(records.schema).parquet(
        f"{path}/faults"
    )
    write_json_lines(ground_truth, f"{path}/feed", order="ingest_seq")
    return ground_truth


def build_confusion_matrix(feed: DataFrame) -> DataFrame:
    """Validate the output of ``inject_faults`` as one run, and count records by injected fault and outcome."""
    fault_type = (
        F.when(F.isnotnull("missing_field"), "missing_key")
        .when(F.isnotnull("bad_field"), "bad_time")
        .otherwise("none")
    )
    validated = validate_lines(
        feed.select("ingest_seq", "payload", fault_type.alias("injected")),
        keep=["injected"],
    )
    outcome = F.coalesce(category(F.col("rejection_reason")), F.lit("loaded"))
    return validated.groupBy("injected", outcome.alias("verdict")).agg(
        F.count("*").alias("records")
    )
