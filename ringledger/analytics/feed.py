"""Data quality diagnostics for finding the root cause of bad records in the raw feed, without ingesting it.

The functions take lines with the ``raw_calls`` schema and parse each line once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.arithmetic import sum_or_zero
from ringledger.functions.chance import DEFAULT_SEED, random_bits
from ringledger.functions.clock import local_date, seconds_between
from ringledger.functions.json_text import mark_strings, marked_type
from ringledger.functions.text import concat_matching_names
from ringledger.operators.json_values import with_parsed_json
from ringledger.operators.keys import bloom_filter_by_keys
from ringledger.operators.rules import category, first_failure
from ringledger.operators.validation import (
    flag_defects,
    validate_lines,
    parse_valid_records,
    time_rules,
    parse_well_formed_records,
)
from ringledger.schema import FIELDS, NON_KEY_FIELDS
from ringledger.scratch import Scratch, materialize


def rejection_breakdown(records: DataFrame) -> DataFrame:
    """Count rejected records in validation output or the quarantine by category, most frequent first."""
    return (
        records.filter(F.isnotnull("rejection_reason"))
        .groupBy(category(F.col("rejection_reason")).alias("category"))
        .agg(F.count("*").alias("records"))
        .orderBy(F.desc("records"), "category")
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Summarize a dry run of each batch: accepted and rejected counts, and the amount duplicates would add."""
    is_loaded = F.isnull("rejection_reason")
    is_duplicate = category(F.col("rejection_reason")) == "duplicate"
    amount = F.col("amount_promised")
    return (
        validate_lines(lines, within=["batch_date"], keep=["amount_promised"])
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("records_processed"),
            F.count("rejection_reason").alias("records_rejected"),
            F.count_if(is_loaded).alias("records_loaded"),
            F.count_if(is_duplicate).alias("duplicate_records"),
            F.count_if(is_loaded & amount.isNull()).alias("amounts_imputed"),
            sum_or_zero(F.when(is_loaded, amount)).alias("amount_loaded"),
            sum_or_zero(F.when(is_duplicate, amount)).alias("amount_in_duplicates"),
        )
    )


def emitter_fault_spikes(
    lines: DataFrame, min_records: int = 10, factor: int = 2
) -> DataFrame:
    """Return each emitter's fault rate per batch, flagging spikes above ``factor`` times its rate on other days."""
    counts = (
        flag_defects(lines)
        .groupBy("emitter", "batch_date")
        .agg(F.count("*").alias("records"), F.count("defect").alias("faulty"))
    )
    record_count = F.col("records")
    fault_count = F.col("faulty")
    emitter_window = Window.partitionBy("emitter")
    baseline_records = F.sum(record_count).over(emitter_window) - record_count
    baseline_faults = F.sum(fault_count).over(emitter_window) - fault_count
    decimal_type = "decimal(19,0)"
    exceeds_threshold = (
        fault_count.cast(decimal_type) * baseline_records
        > (factor * baseline_faults).cast(decimal_type) * record_count
    )
    return counts.withColumns(
        {
            "fault_rate": fault_count / record_count,
            "usual_rate": F.try_divide(baseline_faults, baseline_records),
            "is_spike": (record_count >= min_records) & exceeds_threshold,
        }
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Profile the feed's top-level JSON keys: type, frequency, emitter count, and first and last batch.

    Records are first grouped by schema, so only the few distinct schemas are exploded. A duplicate
    key is counted once, using its last value.
    """
    parsed = with_parsed_json(
        lines, "values", mark_strings(F.col("payload")), "map<string,string>"
    )
    schema_counts = materialize(
        parsed.filter(F.isnotnull("values"))
        .groupBy(
            "emitter",
            F.json_object_keys("payload").alias("names"),
            F.transform(F.map_values("values"), marked_type).alias("types"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("batch_date").alias("first"),
            F.max("batch_date").alias("last"),
        )
        .withColumn("shape", F.monotonically_increasing_id())
    )
    field_stats = (
        schema_counts.select(
            "*", F.posexplode(F.arrays_zip("names", "types")).alias("position", "entry")
        )
        .groupBy(
            "shape",
            "emitter",
            "records",
            "first",
            "last",
            F.col("entry.names").alias("field_name"),
        )
        .agg(F.max_by("entry.types", "position").alias("json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("emitter").alias("emitters"),
            F.min("first").alias("first_batch"),
            F.max("last").alias("last_batch"),
        )
    )
    return field_stats.select(
        "field_name",
        "json_type",
        "records",
        (100 * F.col("records") / schema_counts.agg(F.sum("records")).scalar()).alias(
            "pct_of_records"
        ),
        "emitters",
        "first_batch",
        "last_batch",
        F.col("field_name").isin(*FIELDS).alias("is_expected"),
    )


def duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Return the distinct version count and conflicting fields for each call with multiple valid records.

    Most call ids are unique, so duplicate ids are found first and only their records are compared.
    """
    scratch = Scratch(lines.sparkSession)
    records = scratch.save(parse_valid_records(lines).select(*FIELDS, "batch_date"))
    duplicate_ids, metrics = scratch.save_and_measure(
        records.groupBy("call_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("batch_date").alias("deliveries"),
        )
        .filter(F.col("copies") > 1),
        calls=F.count("*"),
    )
    # Wrap each field in a struct so that min and max do not skip nulls.
    conflict_conditions = {
        field: F.min(F.struct(field)) != F.max(F.struct(field))
        for field in NON_KEY_FIELDS
    }
    conflicts = (
        bloom_filter_by_keys(
            records.select(*FIELDS), duplicate_ids, "call_id", metrics["calls"]
        )
        .distinct()
        .groupBy(F.col("call_id").alias("disputed"))
        .agg(
            F.count("*").alias("versions"),
            concat_matching_names(conflict_conditions).alias("conflicting_fields"),
        )
    )
    return duplicate_ids.join(
        conflicts, F.col("call_id").eqNullSafe(F.col("disputed"))
    ).drop("disputed")


def find_calls_lost_in_dedup(lines: DataFrame) -> DataFrame:
    """Find calls lost because deduplication keeps an earlier record with invalid timestamps over a valid one."""
    records = parse_well_formed_records(lines).withColumn(
        "defect", first_failure(time_rules())
    )
    ingest_seq = F.col("ingest_seq")
    defect = F.col("defect")
    calls = records.groupBy("call_id").agg(
        F.min(ingest_seq).alias("blocking_seq"),
        F.min_by(defect == "malformed_timestamp", ingest_seq).alias("was_malformed"),
        F.min(F.when(defect.isNull(), ingest_seq)).alias("good_seq"),
        F.count_if(defect.isNull()).alias("good_copies"),
    )
    reason = F.when(F.col("was_malformed"), "malformed_timestamp").otherwise(
        "negative_duration"
    )
    lost_calls = calls.filter(F.col("good_seq") > F.col("blocking_seq"))
    return lost_calls.select(
        "call_id",
        "blocking_seq",
        reason.alias("blocking_reason"),
        "good_seq",
        "good_copies",
    )


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Return the valid record count, arrival lag and cumulative completeness per batch and call date."""
    arrivals = (
        parse_valid_records(lines)
        .groupBy("batch_date", local_date(F.col("start_time")).alias("call_date"))
        .agg(
            F.count("*").alias("records"),
            F.max(seconds_between(F.col("end_time"), F.col("received_at"))).alias(
                "max_lag_seconds"
            ),
        )
    )
    call_date_window = Window.partitionBy("call_date")
    cumulative_records = F.sum("records").over(call_date_window.orderBy("batch_date"))
    return arrivals.select(
        "batch_date",
        "call_date",
        F.datediff("batch_date", "call_date").alias("days_late"),
        "records",
        "max_lag_seconds",
        (100 * cumulative_records / F.sum("records").over(call_date_window)).alias(
            "pct_arrived"
        ),
    )


def sample_rejects(
    lines: DataFrame, per_emitter: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of each emitter's invalid lines, with its total invalid count.

    Spark applies the rank limit within each task before the shuffle, so emitters with many invalid
    lines do not cause skew.
    """
    invalid_lines = (
        flag_defects(lines)
        .filter(F.isnotnull("defect"))
        .select("ingest_seq", "emitter", "payload")
    )
    invalid_lines = materialize(invalid_lines)
    sample_window = Window.partitionBy("emitter").orderBy(
        random_bits(["ingest_seq"], "review", seed)
    )
    sampled = invalid_lines.withColumn(
        "rank", F.row_number().over(sample_window)
    ).filter(F.col("rank") <= per_emitter)
    totals = invalid_lines.groupBy(F.col("emitter").alias("counted")).agg(
        F.count("*").alias("faulty_lines")
    )
    return sampled.join(totals, F.col("emitter").eqNullSafe(F.col("counted"))).drop(
        "rank", "counted"
    )
