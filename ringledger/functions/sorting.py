"""Hash-prefixed keys for faster sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_hash_key(*keys: str) -> list[Column | str]:
    """Prepend a hash to ``keys`` to speed up windows and sort-based aggregates without changing the grouping.

    Spark sorts on an eight-byte prefix and compares whole rows on ties. Call ids and phone numbers
    usually share a prefix, so a leading hash avoids nearly all of those comparisons.
    """
    return [F.xxhash64(*keys), *keys]
