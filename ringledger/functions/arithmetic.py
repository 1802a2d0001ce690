"""Percentage and monetary arithmetic with half-up rounding.

Doubles round ties incorrectly: 23 of 4,000 is 0.575%, which a double stores as slightly less. Quotients
are therefore rounded with integer arithmetic and converted to doubles only at the end.

Monetary amounts are summed in two parts. Amounts of realistic magnitude go into ``total_cents``, which is
exact regardless of summation order. Larger ones go into ``total_excess``, a double scaled down so that
no sum of finite amounts overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
MONEY_SUMS = {"total_cents": _INTEGER_DECIMAL_TYPE, "total_excess": "double"}

_MAX_FAST_PATH_AMOUNT = 1e13
# Below this limit, 10**15 amounts can be summed in cents without overflowing the decimal type.
_MAX_EXACT_AMOUNT = 1e21
_EXCESS_UNIT = 2.0**64


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up, or null if the denominator is 0."""
    scale = 10**places
    return F.when(
        denominator > 0,
        F.call_function("div", numerator * (200 * scale) + denominator, 2 * denominator)
        / scale,
    )


def money_sums(amount: Column) -> dict[str, Column]:
    """Build the ``MONEY_SUMS`` aggregates of an amount, treating null as 0. They are additive across groups."""
    magnitude = F.abs(amount)
    unrounded_cents = amount * 100
    # Casting a double directly to a decimal goes through a string, which is several times slower.
    fast_cents = (
        (unrounded_cents + F.signum(amount) * 0.5)
        .cast("bigint")
        .cast(_INTEGER_DECIMAL_TYPE)
    )
    cents = F.when(magnitude < _MAX_FAST_PATH_AMOUNT, fast_cents).when(
        magnitude < _MAX_EXACT_AMOUNT, unrounded_cents.cast(_INTEGER_DECIMAL_TYPE)
    )
    excess = F.when(magnitude >= _MAX_EXACT_AMOUNT, amount / _EXCESS_UNIT)
    return {"total_cents": sum_or_zero(cents), "total_excess": sum_or_zero(excess)}


def total_amount() -> Column:
    """Combine a row's ``MONEY_SUMS`` columns into the total amount."""
    return _combine_amount_parts(F.col("total_cents"), F.col("total_excess"))


def mean_amount(count: Column) -> Column:
    """Divide a row's ``MONEY_SUMS`` by ``count``, rounding to the nearest cent with ties away from zero."""
    cents = F.col("total_cents")
    remainder = cents % count
    adjustment = F.when(2 * F.abs(remainder) >= count, F.signum(cents)).otherwise(0)
    return _combine_amount_parts(
        (cents - remainder) / count + adjustment, F.col("total_excess") / count
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def _combine_amount_parts(cents: Column, excess: Column) -> Column:
    return cents.cast("double") / 100 + excess * _EXCESS_UNIT
