"""Repair unambiguous formatting errors. IDs, agents and phone numbers are never modified."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import parse_timestamp
from ringledger.functions.json_text import field_type
from ringledger.operators.json_values import prevent_filter_pushdown
from ringledger.operators.records import sent_name
from ringledger.schema import ALLOWED_VALUES, TIME_FIELDS


def repair_records(records: DataFrame) -> DataFrame:
    """Normalize six fields of parsed records, ignoring leading and trailing spaces.

    Allowed values are matched ignoring ASCII case. ``retry_flag`` may be the string ``true`` or ``false``,
    or the number 1 or 0. A timestamp may have a space instead of ``T``, a trailing ``Z``, or both.
    """
    repaired = {
        **{
            field: _normalize_case(F.col(field), values)
            for field, values in ALLOWED_VALUES.items()
        },
        **{
            field: _parse_time_lenient(F.col(sent_name(field))) for field in TIME_FIELDS
        },
        "retry_flag": _parse_flag_lenient("retry_flag"),
    }
    return prevent_filter_pushdown(records.withColumns(repaired), *repaired)


def _normalize_case(text: Column, values: Sequence[str]) -> Column:
    matches = [
        F.when(text.rlike(rf"(?i)\A *{re.escape(value)} *\z"), value)
        for value in values
    ]
    return F.coalesce(*matches, text)


def _parse_time_lenient(text: Column) -> Column:
    return parse_timestamp(
        F.regexp_replace(text, r"\A *(\S{10})[T ](\S{8})Z? *\z", "$1T$2")
    )


def _parse_flag_lenient(field: str) -> Column:
    text = F.trim(sent_name(field))
    number = text.try_cast("double")
    is_numeric_flag = number.isin(0, 1) & (
        field_type(F.col("payload"), field) == "number"
    )
    return F.when(text.isin("true", "false"), text == "true").when(
        is_numeric_flag, number == 1
    )
