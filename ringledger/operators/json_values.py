"""Strict parsing of JSON documents, arrays and array elements, built on ``from_json``."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ringledger.functions.json_text import (
    SENTINEL,
    STRICT_JSON,
    json_string,
    mark_strings,
    marked_type,
    quote_numbers,
    unquote_numbers,
)

# SQL expression for the value parsed by ``with_parsed_json``.
PARSED = f"{SENTINEL}[0]"


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block filter pushdown so that downstream filters do not recompute the given columns.

    Catalyst pushes a filter below a projection by inlining the expressions it references, so a
    filter on a parsed field would reparse the JSON for each reference. It cannot push a filter
    below the generator that produces the column.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*columns))))


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    data_type: str,
    result: Column | None = None,
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one value of ``data_type``.

    The type must be a struct, map or array of strings. Spark's parser ignores content after the first value
    and returns partial results for malformed input, so the text is wrapped as the first of two elements in an
    envelope. The envelope's key and second element use a secret sentinel, so no input can close or reopen it.
    If given, ``result`` is computed from ``PARSED`` in the same projection and replaces the parsed value.
    """
    spark_type = DataType.fromDDL(data_type)
    sentinel_key = (
        0
        if isinstance(spark_type, ArrayType)
        else spark_type.names[0] if isinstance(spark_type, StructType) else "seal"
    )
    sentinel_json = json.dumps(
        [SENTINEL] if sentinel_key == 0 else {sentinel_key: SENTINEL}
    )
    envelope = F.concat(F.lit(f'{{"{SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    schema = f"{SENTINEL} array<{data_type}>, _error string"
    parsed = F.from_json(
        envelope, schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "_error"}
    )
    parsed_sentinel = (
        F.get(F.get(SENTINEL, 1), 0)
        if sentinel_key == 0
        else F.get(SENTINEL, 1)[sentinel_key]
    )
    is_valid = (parsed_sentinel == SENTINEL) & F.col("_error").isNull()
    parsed_df = df.select("*", F.inline(F.array(parsed)))
    return parsed_df.select(
        *df.columns,
        F.when(is_valid, F.expr(PARSED) if result is None else result).alias(
            output_col
        ),
    )


def explode_arrays(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON array into rows of ``record_index``, ``json_type`` and ``payload`` (JSON text).

    Numbers keep their original formatting. An empty array produces no rows. Anything other than one valid
    array produces a single row with index -1, to distinguish malformed input from an empty array.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    marked_elements = F.from_json(
        mark_strings(F.col(json_col)), "array<string>", STRICT_JSON
    )
    elements_df = (
        with_parsed_json(df, "text", quote_numbers(F.col(json_col)), "array<string>")
        .select(
            *passthrough_cols,
            F.col("text").isNull().alias("is_broken"),
            F.arrays_zip("text", marked_elements.alias("marked")).alias("elements"),
        )
        .select(
            *passthrough_cols,
            "is_broken",
            F.posexplode_outer("elements").alias("position", "element"),
        )
        .filter(F.col("is_broken") | F.col("position").isNotNull())
        .withColumn(
            "json_type",
            F.when(~F.col("is_broken"), marked_type(F.col("element.marked"))),
        )
    )
    text = F.col("element.text")
    json_type = F.col("json_type")
    payload = F.when(json_type == "string", json_string(text)).when(
        json_type == "null", "null"
    )
    return elements_df.select(
        *passthrough_cols,
        F.coalesce("position", F.lit(-1)).alias("record_index"),
        json_type,
        payload.otherwise(unquote_numbers(text)).alias("payload"),
    )
