"""Data quality rules for raw and typed call records."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import seconds_between
from ringledger.functions.json_text import field_type
from ringledger.operators.records import parse_records, raw_field_columns
from ringledger.operators.rules import (
    Rule,
    category,
    not_null_rule,
    first_failure,
    apply_rules,
    allowed_values_rule,
    split,
)
from ringledger.schema import ALLOWED_VALUES, REQUIRED_FIELDS
from ringledger.scratch import Scratch

SCHEMA_DEFECTS = ("malformed_json", "missing_field", "bad_type")
TIME_DEFECTS = ("malformed_timestamp", "negative_duration")


def required_keys_rule() -> Rule:
    """Build a rule that rejects parsed records missing a required key. A null value counts as present."""
    reason = F.concat(F.lit("missing_field: "), F.array_join("missing_keys", ", "))
    return Rule(F.array_size("missing_keys") > 0, reason)


def value_rules() -> dict[str, Rule]:
    """Return the field-level rules for a parsed record, keyed by field in evaluation order."""
    return {
        "retry_flag": Rule(
            F.isnull("retry_flag"), "bad_type: retry_flag must be boolean"
        ),
        **{
            field: allowed_values_rule(field, values)
            for field, values in ALLOWED_VALUES.items()
        },
    }


def schema_rules() -> list[Rule]:
    """Return the rules that check whether a parsed record is well-formed."""
    return [
        Rule(~F.col("is_object"), "malformed_json"),
        required_keys_rule(),
        *value_rules().values(),
    ]


def time_rules() -> list[Rule]:
    """Return the timestamp rules for a well-formed record. Zero-duration calls are valid."""
    start = F.col("start_time")
    end = F.col("end_time")
    return [
        Rule(start.isNull() | end.isNull(), "malformed_timestamp"),
        Rule(end < start, "negative_duration"),
    ]


def flag_defects(lines: DataFrame) -> DataFrame:
    """Parse each line and add ``defect``, its first row-level validation failure. Requires no shuffle."""
    return parse_records(lines).withColumn(
        "defect", first_failure(schema_rules() + time_rules())
    )


def parse_well_formed_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that pass the schema rules, making them eligible for deduplication."""
    return parse_records(lines).filter(first_failure(schema_rules()).isNull())


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those without a defect, including duplicates."""
    return flag_defects(lines).filter(F.isnull("defect"))


def validate_lines(lines: DataFrame, **options: Any) -> DataFrame:
    """Parse and validate raw lines, passing ``options`` to ``validate_records``."""
    return validate_records(parse_records(lines), **options)


def validate_records(
    records: DataFrame,
    *,
    order: Sequence[str] = ("ingest_seq",),
    within: Sequence[str] = (),
    extra_rules: Sequence[Rule] = (),
    dedup_last: bool = False,
    keep: Sequence[str] | None = None,
    scratch: Scratch | None = None,
    reread: bool = False,
) -> DataFrame:
    """Validate parsed records and flag duplicates (see ``rules.apply_rules``).

    By default, well-formed records are deduplicated by call ID before the timestamp checks, so a call is
    lost if its first record fails them. With ``dedup_last``, the first valid record is accepted instead.
    ``payload`` is retained only for rows with a defect, so most raw text is neither materialized nor shuffled.
    """
    schema_checks = schema_rules()
    rules = [*schema_checks, *time_rules(), *extra_rules]
    has_defect = F.greatest(*[rule.failed for rule in rules])
    keep_cols = [
        "_evidence" if name == "payload" else name
        for name in (records.columns if keep is None else keep)
    ]
    validated_df = apply_rules(
        records.withColumn("_evidence", F.when(has_defect, F.col("payload"))),
        rules,
        key="call_id",
        order=order,
        within=within,
        dedup_after=None if dedup_last else len(schema_checks),
        keep=keep_cols,
        scratch=scratch,
        reread=reread,
    )
    return validated_df.withColumnRenamed("_evidence", "payload")


def validate_typed_calls(
    calls: DataFrame,
    *,
    order: Sequence[str],
    within: Sequence[str] = (),
    extra_rules: Sequence[Rule] = (),
    dedup_last: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Validate a typed table as ``validate_records`` does, treating nulls as missing keys."""
    schema_checks = [
        not_null_rule(REQUIRED_FIELDS),
        *(
            allowed_values_rule(field, values)
            for field, values in ALLOWED_VALUES.items()
        ),
    ]
    rules = [*schema_checks, *time_rules(), *extra_rules]
    dedup_index = None if dedup_last else len(schema_checks)
    return apply_rules(
        calls,
        rules,
        key="call_id",
        order=order,
        within=within,
        dedup_after=dedup_index,
        keep=keep,
    )


def find_value_violations(
    lines: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """List every invalid value, including those that an earlier rule failure would mask.

    Returns one row per line and failing field, with ``field_name``, ``json_type`` and
    ``rejection_reason``. A missing key does not count as an invalid value.
    """
    violations = [
        F.when(
            rule.failed & ~F.array_contains("missing_keys", field).eqNullSafe(True),
            F.struct(
                F.lit(field).alias("field_name"),
                field_type(F.col("payload"), field).alias("json_type"),
                F.lit(rule.reason).alias("rejection_reason"),
            ),
        )
        for field, rule in value_rules().items()
        if fields is None or field in fields
    ]
    return (
        parse_records(lines)
        .filter("is_object")
        .select(*lines.columns, F.explode(F.array(*violations)).alias("finding"))
        .filter(F.isnotnull("finding"))
        .select(*lines.columns, "finding.*")
    )


def reject_log(
    validated_df: DataFrame, id_cols: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return all rejected records in a common schema: ``id_cols``, the raw fields and the rejection reason."""
    reason = F.col("rejection_reason")
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    _, rejected_df = split(validated_df)
    return rejected_df.select(
        *id_cols,
        *raw_field_columns(),
        reason,
        F.when(reason == "negative_duration", duration).alias("call_duration_seconds"),
    )


def sort_for_review(
    log_df: DataFrame, arrival_cols: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Sort a reject log by arrival order, with malformed timestamps and then negative durations last."""
    defect_rank = F.array_position(
        F.lit(list(TIME_DEFECTS)), category(F.col("rejection_reason"))
    )
    return log_df.orderBy(defect_rank, *arrival_cols)
