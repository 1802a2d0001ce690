"""Convert between raw JSON call records and typed columns."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import format_iso_timestamp, parse_timestamp
from ringledger.functions.json_text import (
    STRICT_JSON,
    missing_keys,
    field_type,
    quote_numbers,
    unquote_numbers,
)
from ringledger.operators.json_values import (
    PARSED,
    prevent_filter_pushdown,
    with_parsed_json,
)
from ringledger.schema import FIELDS, RECORD_COLUMNS, REQUIRED_FIELDS, TIME_FIELDS, ddl

TYPED_FIELDS = tuple(field for field in FIELDS if RECORD_COLUMNS[field] != "string")

_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"
_RAW_FIELDS_SCHEMA = f"struct<{ddl(dict.fromkeys(FIELDS, 'string'))}>"

# Matches the start of a pipe-delimited value that Spark may have reformatted: nested JSON, infinity, zero or a decimal.
_REFORMATTED_VALUE_PATTERN = r'\|(?:[\[{"I]|-I|0\||-?\d++\.)'


def sent_name(field: str) -> str:
    """Return the name of the column that holds a field's raw text in a parsed record."""
    return f"sent_{field}" if field in TYPED_FIELDS else field


def raw_field_columns() -> list[Column]:
    """Return the ten raw text columns of a parsed record, aliased to their field names."""
    return [F.col(sent_name(field)).alias(field) for field in FIELDS]


def extract_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and a raw text column, named by ``sent_name``, for each field in ``payload``.

    Strings yield their content, and null or missing values yield null. Other values yield their JSON with
    the original number formatting. Only top-level keys are read, and a duplicate key takes its last value.
    """
    return with_parsed_json(
        lines, "_record", F.col("payload"), _RAW_FIELDS_SCHEMA, _raw_values()
    ).selectExpr(
        *[f"`{name}`" for name in lines.columns],
        "_record IS NOT NULL AS is_object",
        *[f"_record.{field} AS {sent_name(field)}" for field in FIELDS],
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` without dropping or failing on any row.

    Adds the columns from ``extract_raw_fields``, the typed fields (null where the value is invalid), and
    ``missing_keys``, the required keys absent from an object (null or empty if all are present).
    Most lines are parsed once; only those with ambiguous raw values are parsed again.
    """
    return prevent_filter_pushdown(
        extract_raw_fields(lines).withColumns(_typed_columns()), *_typed_columns()
    )


def format_time_fields(calls: DataFrame) -> DataFrame:
    """Format both timestamp columns as the ISO strings used in raw records."""
    return calls.withColumns(
        {field: format_iso_timestamp(F.col(field)) for field in TIME_FIELDS}
    )


@cache
def _raw_values() -> Column:
    """Return the raw values, reparsing with quoted numbers if needed. The amount's number formatting is irrelevant."""
    field_paths = [
        f"{PARSED}.{field}" for field in FIELDS if field != "amount_promised"
    ]
    delimited = F.expr(
        f"concat_ws('|', '', {', '.join(field_paths)}, '', left({PARSED}.amount_promised, 1))"
    )
    quoted = F.array(
        F.from_json(quote_numbers(F.col("payload")), _RAW_FIELDS_SCHEMA, STRICT_JSON)
    )
    exact = F.transform(
        quoted,
        lambda row: F.struct(
            *[unquote_numbers(row[name]).alias(name) for name in FIELDS]
        ),
    )
    return F.when(delimited.rlike(_REFORMATTED_VALUE_PATTERN), exact[0]).otherwise(
        F.expr(PARSED)
    )


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        **{field: parse_timestamp(F.col(sent_name(field))) for field in TIME_FIELDS},
        "amount_promised": _number("amount_promised"),
        "retry_flag": _parse_boolean("retry_flag"),
        "missing_keys": _missing_keys(),
    }


def _number(field: str) -> Column:
    """Parse a JSON number or a digit string (optional minus and decimals) as a double. Overflow yields null."""
    text = F.col(sent_name(field))
    is_json_number = text.isNotNull() & (
        field_type(F.col("payload"), field) == "number"
    )
    number = text.try_cast("double")
    return F.when(
        (text.rlike(_PLAIN_NUMBER) | is_json_number) & (F.abs(number) < float("inf")),
        number,
    )


def _parse_boolean(field: str) -> Column:
    """Parse a JSON boolean. The type is checked only if the payload may hold it as a plain or escaped string."""
    text = F.col(sent_name(field))
    payload = F.col("payload")
    may_be_string = payload.contains(F.concat(text, F.lit('"'))) | payload.contains(
        "\\u00"
    )
    is_boolean = ~may_be_string | (field_type(payload, field) == "boolean")
    return F.when(text.isin("true", "false"), F.when(is_boolean, text == "true"))


def _missing_keys() -> Column:
    any_null = F.greatest(*[F.isnull(sent_name(field)) for field in REQUIRED_FIELDS])
    return F.when(
        F.col("is_object") & any_null, missing_keys(F.col("payload"), REQUIRED_FIELDS)
    )
