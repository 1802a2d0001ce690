"""Ordered data quality rules for any table. The first rule a row fails sets its ``rejection_reason``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import concat_matching_names
from ringledger.operators.dedup import mark_first
from ringledger.scratch import Scratch


@dataclass(frozen=True)
class Rule:
    """Rows for which ``failed`` is true are rejected with ``reason``. Null counts as passing."""

    failed: Column
    reason: Column | str


def first_failure(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule a row fails, or null if all rules pass."""
    reasons = [F.when(rule.failed, rule.reason) for rule in rules]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def category(reason: Column) -> Column:
    """Extract the category of a rejection reason: the text before the first colon, if any."""
    return F.substring_index(reason, ":", 1)


def not_null_rule(fields: Sequence[str]) -> Rule:
    """Build a rule that rejects rows with a null in any of ``fields``. The reason lists every null field."""
    null_checks = {field: F.isnull(field) for field in fields}
    failed = F.greatest(*null_checks.values(), F.lit(False))
    return Rule(
        failed, F.concat(F.lit("missing_field: "), concat_matching_names(null_checks))
    )


def allowed_values_rule(field: str, values: Sequence[str]) -> Rule:
    """Build a rule that rejects rows where ``field`` does not exactly match one of ``values``."""
    failed = F.isnull(field) | ~F.col(field).isin(*values)
    return Rule(
        failed,
        F.concat(
            F.lit(f"bad_type: invalid {field} '"), _display_value(field), F.lit("'")
        ),
    )


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    *,
    key: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    dedup_after: int | None = None,
    keep: Sequence[str] | None = None,
    scratch: Scratch | None = None,
    reread: bool = False,
) -> DataFrame:
    """Validate each row, adding ``rejection_reason`` and ``defect`` (the first failure, ignoring duplicates).

    Deduplication runs after the first ``dedup_after`` rules, or after all rules by default. Rows that
    pass those rules are grouped by ``within`` and ``key``, and all but the earliest by ``order`` are
    rejected as duplicates, even if the earliest row fails a later rule.

    Intermediate rows are materialized, so use ``keep`` to limit which other columns are retained (default: all).
    Set ``reread`` if the result will be read several times.
    """
    columns = (
        df.columns
        if keep is None
        else list(dict.fromkeys([*within, *order, key, *keep]))
    )
    dedup_index = len(rules) if dedup_after is None else dedup_after
    checked_df = df.withColumn("_early", first_failure(rules[:dedup_index])).select(
        *columns,
        F.isnull("_early").alias("_competes"),
        F.coalesce("_early", first_failure(rules[dedup_index:])).alias("defect"),
    )
    is_duplicate = F.col("_competes") & ~F.col("is_first")
    duplicate_reason = F.concat(
        F.lit(f"duplicate: {key} "), _display_value(key), F.lit(" already seen")
    )
    reason = F.when(is_duplicate, duplicate_reason).otherwise(F.col("defect"))
    marked_df = mark_first(
        checked_df, [*within, key], order, F.col("_competes"), scratch, reread
    )
    return marked_df.select(*columns, "defect", reason.alias("rejection_reason"))


def split(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid and rejected rows. Validate with ``reread``, or each output may trigger its own shuffle."""
    reason = F.col("rejection_reason")
    return validated_df.filter(reason.isNull()), validated_df.filter(reason.isNotNull())


def _display_value(field: str) -> Column:
    return F.coalesce(F.col(field).cast("string"), F.lit("None"))
