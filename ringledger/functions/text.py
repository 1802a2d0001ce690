"""String formatting expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the given order, or null if there are none."""
    names = F.concat_ws(
        ", ", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))


def hour_label(hour: Column) -> Column:
    """Format an hour of the day as ``HH:00``."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))
