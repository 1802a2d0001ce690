"""Queries for the derived call columns, combined and individually, and for the call export formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.jobs.publish import export_records
from ringledger.operators import enrichment
from ringledger.plans.inputs import enriched_history
from ringledger.schema import CALL_COLUMNS, RECORD_COLUMNS, TIME_FIELDS, ddl
from ringledger.scratch import scratch_path
from ringledger.sources.json_files import read_json_lines
from ringledger.sources.tables import read_table


def enrich_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sixteen call columns for each ``call_backfills`` row with a non-negative duration."""
    valid_df = read_table(spark, sf_dir, "call_backfills").filter(
        F.col("end_time") >= F.col("start_time")
    )
    return enrichment.enrich(valid_df).select("backfill_seq", *CALL_COLUMNS)


def call_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration of each historical call in seconds."""
    return enriched_history(spark, sf_dir).select("call_id", "call_duration_seconds")


def normalize_timezone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the start and end of each historical call in local time."""
    return enriched_history(spark, sf_dir).select("call_id", *TIME_FIELDS)


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hour, date and weekend flag of each historical call, based on its local start time."""
    return enriched_history(spark, sf_dir).select(
        "call_id", "call_hour", "call_date", "is_weekend"
    )


def duration_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each historical call as short, medium or long."""
    return enriched_history(spark, sf_dir).select("call_id", "duration_bucket")


def impute_with_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the promised amount of each historical call, with missing amounts imputed as 0 and flagged."""
    return enriched_history(spark, sf_dir).select(
        "call_id", "amount_promised", "is_amount_imputed"
    )


def calls_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the enriched history with string timestamps and 0/1 flags, for databases with limited type support."""
    return enrichment.format_for_export(enriched_history(spark, sf_dir))


def export_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the call history as raw JSON Lines, and read it back with each record's key count."""
    output_dir = scratch_path(spark, "records")
    export_records(read_table(spark, sf_dir, "call_history"), output_dir)
    schema = ddl({**RECORD_COLUMNS, **dict.fromkeys(TIME_FIELDS, "string")})
    records = read_json_lines(spark, output_dir).select(
        F.from_json("payload", schema, {"mode": "FAILFAST"}).alias("record"),
        F.size(F.json_object_keys("payload")).alias("key_count"),
    )
    return records.select("record.*", "key_count")
