"""Parsing and data quality rules, applied individually and in sequence. ``raw_calls`` is treated as a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import expectations, validation
from ringledger.operators.dedup import deduplicate_by_priority, latest_record_priority
from ringledger.operators.enrichment import with_duration
from ringledger.operators.records import parse_records, extract_raw_fields, sent_name
from ringledger.operators.rules import Rule, first_failure, split
from ringledger.operators.running import (
    running_count,
    running_min,
    with_running_aggregates,
)
from ringledger.operators.time_formats import parse_with_inferred_format
from ringledger.schema import FIELDS, ALLOWED_VALUES, REQUIRED_FIELDS, TIME_FIELDS
from ringledger.scratch import materialize, scratch_path
from ringledger.sources.csv_files import publish_csv, read_csv
from ringledger.sources.tables import read_feed, read_table


def extract_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line into typed columns, with nulls for missing or unparseable values."""
    return parse_records(read_feed(spark, sf_dir)).select(
        "ingest_seq", "is_object", *FIELDS
    )


def validate_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid records followed by the rejected ones, each tagged with the first rule it fails."""
    valid, rejected = split(
        validation.validate_lines(read_feed(spark, sf_dir), keep=[]).drop("defect")
    )
    return valid.unionByName(rejected)


def check_required_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that lack required keys, listing the missing keys for each."""
    rule = validation.required_keys_rule()
    return (
        parse_records(read_feed(spark, sf_dir))
        .filter(rule.failed)
        .select(
            "ingest_seq",
            F.size("missing_keys").alias("missing_count"),
            rule.reason.alias("rejection_reason"),
        )
    )


def check_types_and_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ``retry_flag`` type violations and allowed-value violations, up to four per record."""
    return _find_violations(spark, sf_dir, "retry_flag", *ALLOWED_VALUES)


def check_json_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records whose ``retry_flag`` is present but is not a JSON boolean."""
    return _find_violations(spark, sf_dir, "retry_flag")


def check_outcome_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records whose ``call_outcome`` is not an allowed value."""
    return _find_violations(spark, sf_dir, "call_outcome")


def check_language_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records whose ``language`` is not an allowed value."""
    return _find_violations(spark, sf_dir, "language")


def check_disposition_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records whose ``disposition_code`` is not an allowed value."""
    return _find_violations(spark, sf_dir, "disposition_code")


def check_call_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each JSON object's timestamps, duration and any timestamp error, ignoring other validation failures."""
    return _validate_times(spark, sf_dir).select(
        "ingest_seq", *TIME_FIELDS, "call_duration_seconds", "rejection_reason"
    )


def parse_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw and parsed start and end timestamps of each JSON object."""
    return _validate_times(spark, sf_dir).select(
        "ingest_seq", *map(sent_name, TIME_FIELDS), *TIME_FIELDS
    )


def reject_bad_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return JSON objects with an unparseable timestamp, including both raw timestamp values."""
    malformed = _validate_times(spark, sf_dir).filter(
        F.col("rejection_reason") == "malformed_timestamp"
    )
    return malformed.select(
        "ingest_seq", "call_id", *map(sent_name, TIME_FIELDS), "rejection_reason"
    )


def reject_negative_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return JSON objects whose ``end_time`` precedes ``start_time``, with the negative duration."""
    negative_durations = _validate_times(spark, sf_dir).filter(
        F.col("rejection_reason") == "negative_duration"
    )
    return negative_durations.select(
        "ingest_seq", "call_id", "call_duration_seconds", "rejection_reason"
    )


def guess_time_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's raw timestamps, the format inferred for its batch, and the parsed timestamps."""
    raw_columns = [sent_name(field) for field in TIME_FIELDS]
    raw_timestamps = materialize(
        extract_raw_fields(read_feed(spark, sf_dir)).select(
            "ingest_seq", "batch_date", "call_id", *raw_columns
        )
    )
    unparsed = raw_timestamps.withColumns(
        {field: F.col(sent_name(field)) for field in TIME_FIELDS}
    )
    parsed = parse_with_inferred_format(
        unparsed, TIME_FIELDS, delivery="batch_date", order="ingest_seq"
    )
    return with_duration(parsed).withColumn(
        "rejection_reason", first_failure(validation.time_rules())
    )


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each call's well-formed records in ingestion order and flag later ones as duplicates of the first."""
    record_keys = materialize(
        validation.parse_well_formed_records(read_feed(spark, sf_dir)).select(
            "ingest_seq", "call_id"
        )
    )
    aggregates = {
        "copy_number": running_count(),
        "kept_seq": running_min(F.col("ingest_seq")),
    }
    numbered = with_running_aggregates(
        record_keys, ["call_id"], ["ingest_seq"], aggregates
    )
    return numbered.withColumn("is_duplicate", F.col("copy_number") > 1)


def dedup_keep_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate valid records by ``call_id``, keeping the latest ``start_time`` (first ingested on ties)."""
    records = validation.parse_valid_records(read_feed(spark, sf_dir)).select(
        *FIELDS, "ingest_seq"
    )
    priority = latest_record_priority("start_time", "ingest_seq")
    return deduplicate_by_priority(
        records, ["call_id"], priority, F.count("*").alias("copies")
    )


def validate_typed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each batch of ``call_backfills`` with additional phone and amount rules.

    Deduplication runs last, so the first valid record for each call is kept.
    """
    validated = validation.validate_typed_calls(
        read_table(spark, sf_dir, "call_backfills"),
        order=["backfill_seq"],
        within=["batch_date"],
        extra_rules=[
            Rule(~F.col("customer_phone").rlike(r"\A[0-9]{10}\z"), "bad_phone"),
            Rule(F.col("amount_promised") < 0, "negative_amount"),
        ],
        dedup_last=True,
        keep=[],
    )
    valid, rejected = split(validated.select("backfill_seq", "rejection_reason"))
    return valid.unionByName(rejected)


def table_quality_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of ``call_backfills`` that fail each data quality check required for publishing."""
    checks = [
        *[expectations.not_null(field) for field in REQUIRED_FIELDS],
        expectations.unique("call_id"),
        *[
            expectations.accepted_values(field, values)
            for field, values in ALLOWED_VALUES.items()
        ],
        expectations.relationship(
            "agent_id", read_table(spark, sf_dir, "agent_shifts"), "agent_id"
        ),
        expectations.RowExpectation(
            "not_before_start", "end_time", F.col("end_time") < F.col("start_time")
        ),
    ]
    return expectations.run_expectations(
        read_table(spark, sf_dir, "call_backfills"), checks
    )


def reject_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rejected records with their raw field values, sorted for manual review."""
    return validation.sort_for_review(materialize(_build_reject_log(spark, sf_dir)))


def reject_log_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the reject log as CSV and read it back."""
    rejected = _build_reject_log(spark, sf_dir)
    output_dir = scratch_path(spark, "rejects")
    publish_csv(rejected, output_dir)
    return read_csv(spark, output_dir, rejected.schema)


def _build_reject_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    log_columns = [*map(sent_name, FIELDS), *TIME_FIELDS]
    return validation.reject_log(
        validation.validate_lines(read_feed(spark, sf_dir), keep=log_columns)
    )


def _find_violations(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    violations = validation.find_value_violations(read_feed(spark, sf_dir), fields)
    return violations.select(
        "ingest_seq", "field_name", "json_type", "rejection_reason"
    )


def _validate_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = parse_records(read_feed(spark, sf_dir)).filter("is_object")
    return with_duration(records).withColumn(
        "rejection_reason", first_failure(validation.time_rules())
    )
