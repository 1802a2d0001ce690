"""Parse timestamps in non-standard formats, either declared or inferred.

One format is chosen per column and delivery, and values in any other format are treated as malformed.
Inferring the format per value would silently mix day-first and month-first dates.
"""

import re
from collections.abc import Sequence
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.scratch import Scratch

# Formats to try, in order of preference when several match equally well.
CANDIDATE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ssxxx",
    "yyyy-MM-dd HH:mm:ssxxx",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "yyyy-MM-dd HH:mm",
    "yyyy/MM/dd HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd",
    "epoch seconds",
    "epoch milliseconds",
)

# Formats that partner systems are known to send, in the same order of preference.
PARTNER_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "yyyy/MM/dd HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
)

_LAYOUT = re.compile(
    r"(yyyy\WMM\Wdd|(MM\Wdd|dd\WMM)\Wyyyy)([T ]HH:mm(:ss(\.S{1,6})?(Z|xxx)?)?)?"
)
_DATE_PARTS = ("yyyy", "MM", "dd")
_EPOCH_DIGITS = {"epoch seconds": 10, "epoch milliseconds": 13}
_MAX_BROADCAST_DELIVERIES = 100_000


def parse_with_format(
    rows: DataFrame, fields: Sequence[str], time_format: str
) -> DataFrame:
    """Parse each string field as a UTC timestamp. Values that do not match ``time_format`` become null."""
    for field in fields:
        rows = _with_shape(rows.withColumn("_text", F.col(field))).withColumn(
            field, _parse_as_format(time_format)
        )
    return rows.drop("_text", "_shape")


def parse_with_inferred_format(
    rows: DataFrame,
    fields: Sequence[str],
    *,
    delivery: str,
    order: str,
    policy: Literal["majority", "first"] = "majority",
    formats: Sequence[str] = CANDIDATE_FORMATS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Parse each string field as a UTC timestamp, and add the inferred format as ``<field>_format``.

    ``majority`` picks the format that parses the most values in a delivery. ``first`` picks the format
    of the earliest parseable value, so a single outlier can determine the format for the whole delivery.
    ``rows`` is read twice.
    """
    if policy not in ("majority", "first"):
        raise ValueError(f"Unknown policy: {policy}")
    formats_df, metrics = (scratch or Scratch(rows.sparkSession)).save_and_measure(
        _infer_formats(rows, fields, delivery, order, policy, formats),
        deliveries=F.count("*"),
    )
    if metrics["deliveries"] <= _MAX_BROADCAST_DELIVERIES:
        formats_df = F.broadcast(formats_df)
    parsed_df = rows.join(
        formats_df, F.col(delivery).eqNullSafe(F.col("_delivery")), "left"
    ).drop("_delivery")
    for field in fields:
        branches = [
            F.when(F.col(f"{field}_format") == name, _parse_as_format(name))
            for name in formats
        ]
        parsed_df = _with_shape(parsed_df.withColumn("_text", F.col(field))).withColumn(
            field, F.coalesce(*branches)
        )
    return parsed_df.drop("_text", "_shape")


def _infer_formats(
    rows: DataFrame,
    fields: Sequence[str],
    delivery: str,
    order: str,
    policy: str,
    formats: Sequence[str],
) -> DataFrame:
    """Count the values each format parses, and select a format per field and ``_delivery`` using ``policy``."""
    matching_ranks = F.array(
        *[
            F.when(_parse_as_format(name).isNotNull(), rank)
            for rank, name in enumerate(formats)
        ]
    )
    match_counts_df = (
        _with_shape(rows.unpivot([delivery, order], list(fields), "field", "_text"))
        .withColumn("ranks", matching_ranks)
        .select(
            F.col(delivery).alias("_delivery"),
            order,
            "field",
            F.explode_outer("ranks").alias("rank"),
        )
        .filter(F.isnotnull("rank"))
        .groupBy("_delivery", "field", "rank")
        .agg((-F.count("*")).alias("shortfall"), F.min(order).alias("earliest"))
    )
    sort_key = F.struct(
        *(["earliest"] if policy == "first" else []), "shortfall", "rank"
    )
    best_ranks = {
        field: F.min(F.when(F.col("field") == field, sort_key))["rank"]
        for field in fields
    }
    best_formats = [
        F.get(F.lit(list(formats)), rank).alias(f"{field}_format")
        for field, rank in best_ranks.items()
    ]
    return match_counts_df.groupBy("_delivery").agg(*best_formats)


def _with_shape(rows: DataFrame) -> DataFrame:
    """Add ``_shape``: ``_text`` with every digit masked as zero. Comparing shapes rules out most formats cheaply."""
    return rows.withColumn(
        "_shape", F.mask("_text", F.lit(None), F.lit(None), F.lit("0"))
    )


@cache
def _parse_as_format(name: str) -> Column:
    """Parse ``_text`` in the given format. Uses casts because pattern-based parsing can depend on session settings."""
    text = F.col("_text")
    layout = name.replace("'", "")
    if name in _EPOCH_DIGITS:
        seconds = text.try_cast("decimal(13,0)") / 10 ** (_EPOCH_DIGITS[name] - 10)
        timestamp = (
            F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr("INTERVAL 1 SECOND") * seconds
        )
    elif not _LAYOUT.fullmatch(layout):
        raise ValueError(f"Unsupported time format: {name}")
    elif layout.startswith("yyyy-MM-dd"):
        timestamp = text.try_cast("timestamp_ntz")
    else:
        date = F.concat_ws(
            "-",
            *[
                F.substring(text, layout.index(part) + 1, len(part))
                for part in _DATE_PARTS
            ],
        )
        timestamp = F.overlay(text, date, 1).try_cast("timestamp_ntz")
    if layout.endswith("xxx"):
        timestamp = timestamp - F.right(text, F.lit(6)).try_cast(
            "interval hour to minute"
        )
    matches_format = F.col("_shape").isin(*_shapes(layout))
    if "yyyy" in layout:
        matches_format &= F.substring(text, layout.index("yyyy") + 1, 4) != "0000"
    return F.when(matches_format, timestamp)


def _shapes(layout: str) -> list[str]:
    """Return the digit masks a format accepts. Offsets take either sign, and ``SSSSSS`` matches one to six digits."""
    if layout in _EPOCH_DIGITS:
        return ["0" * _EPOCH_DIGITS[layout]]
    shape = re.sub("[yMdHms]", "0", layout)
    variants = [
        shape.replace("SSSSSS", "0" * digits).replace("S", "0")
        for digits in range(1, 7)
    ]
    return sorted(
        {
            variant.replace("xxx", f"{sign}00:00")
            for variant in variants
            for sign in "+-"
        }
    )
