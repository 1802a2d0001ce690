"""Inject known faults into a clean table to test data quality rules at full scale.

Sampling is deterministic, based on a hash of the seed and ``key``, which must uniquely identify each row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.chance import (
    DEFAULT_SEED,
    random_choice,
    random_bits,
    uniform,
)
from ringledger.functions.json_text import json_object
from ringledger.schema import FIELDS, REQUIRED_FIELDS, TIME_FIELDS

# Fractions of rows that get a missing field, a duplicate and an invalid timestamp, respectively.
MISSING_SHARE = 0.15
DUPLICATE_SHARE = 0.05
BAD_TIME_SHARE = 0.03

# Strings injected into timestamp fields; none is a valid timestamp.
INVALID_TIMESTAMPS = (
    "2024-02-30T10:00:00",
    "30-13-2024 10:00:00",
    "",
    "not-a-timestamp",
    "2024/01/15 25:61:00",
)

_TIEBREAK_BITS = 20


def with_missing_field(
    rows: DataFrame,
    key: Sequence[str],
    fields: Sequence[str] = REQUIRED_FIELDS,
    share: float = MISSING_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For a fraction of rows, set ``missing_field`` to the name of a field for ``with_payload`` to omit."""
    is_sampled = uniform(key, "missing row", seed) < share
    return rows.withColumn(
        "missing_field",
        F.when(is_sampled, random_choice(fields, key, "missing field", seed)),
    )


def with_copies(
    rows: DataFrame,
    key: Sequence[str],
    share: float = DUPLICATE_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Duplicate a fraction of rows once, in a single pass. ``is_copy`` flags the duplicates."""
    is_sampled = uniform(key, "copied row", seed) < share
    copy_flags = F.when(is_sampled, F.lit([False, True])).otherwise(F.lit([False]))
    return rows.withColumn("is_copy", F.explode(copy_flags))


def with_bad_values(
    rows: DataFrame,
    key: Sequence[str],
    fields: Sequence[str] = TIME_FIELDS,
    values: Sequence[str] = INVALID_TIMESTAMPS,
    share: float = BAD_TIME_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For a fraction of rows, corrupt one string field and record its name in ``bad_field``.

    No value is corrupted if the selected field is the row's ``missing_field``.
    """
    target_field = F.when(
        uniform(key, "spoilt row", seed) < share,
        random_choice(fields, key, "spoilt field", seed),
    )
    if "missing_field" in rows.columns:
        target_field = F.nullif(target_field, F.col("missing_field"))
    bad_value = random_choice(values, key, "bad value", seed)
    corrupted_cols = {
        field: F.when(F.col("bad_field") == field, bad_value).otherwise(F.col(field))
        for field in fields
    }
    return rows.withColumn("bad_field", target_field).withColumns(corrupted_cols)


def with_payload(rows: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Serialize the fields to a JSON object in ``payload``, omitting the row's ``missing_field``."""
    payload = F.when(F.isnull("missing_field"), json_object(fields))
    for omitted_field in fields:
        remaining_fields = [field for field in fields if field != omitted_field]
        payload = payload.when(
            F.col("missing_field") == omitted_field, json_object(remaining_fields)
        )
    return rows.withColumn("payload", payload)


def with_random_order(
    rows: DataFrame, key: Sequence[str], name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the column ``name``, a pseudorandom sort key with unique, non-consecutive values."""
    key_hash = random_bits(key, "order", seed)
    if [data_type for _, data_type in rows.select(*key).dtypes] == ["bigint"]:
        # For a single 64-bit key this hash is a permutation, so there are no ties to break.
        return rows.withColumn(name, key_hash)
    # Hashes of other keys collide across billions of rows, so the low bits hold a tiebreaker.
    hash_prefix = F.shiftrightunsigned(key_hash, _TIEBREAK_BITS + 1)
    tiebreaker = F.row_number().over(Window.partitionBy(hash_prefix).orderBy(*key))
    return rows.withColumn(name, F.shiftleft(hash_prefix, _TIEBREAK_BITS) + tiebreaker)
