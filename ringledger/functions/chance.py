"""Deterministic pseudorandom expressions.

Each value is a hash of the seed, a salt and the row's key. Unlike ``rand``, it does not depend on
row order or partitioning, and is stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)


def uniform(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key_cols, salt, seed), 11) / float(2**53)


def random_choice(
    options: Sequence[str], key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Choose one of the options with equal probability."""
    index = (uniform(key_cols, salt, seed) * len(options)).cast("int")
    return F.get(F.lit(list(options)), index)
