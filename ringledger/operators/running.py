"""Skew-tolerant running sums and minimums over ordered groups.

A window function sends each group to one task, which stalls when one phone number or one repeated
call ID accounts for a third of the table. This module samples range boundaries to split large groups
into slices. Each slice is aggregated in its own task and then merged with a prefix aggregate of the
preceding slices. Small groups are not split, and the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.functions.chance import uniform
from ringledger.functions.sorting import prepend_hash_key
from ringledger.scratch import Scratch

# Session config key for the minimum target number of rows per slice.
SLICE_ROWS_SETTING = "spark.ringledger.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Caps the slice count to bound both broadcast tables. Beyond this limit, the slice size grows instead.
MAX_CUTS = 32_768
_SAMPLES_PER_SLICE = 16


def rows_per_slice(spark: SparkSession, total_rows: int) -> float:
    """Return the target number of rows per task for a single group, given the table's row count."""
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        total_rows / MAX_CUTS,
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that ignores nulls."""
    return RunningAggregate(
        value,
        F.sum,
        lambda partial, prefix: F.coalesce(partial + prefix, partial, prefix),
    )


def running_count() -> RunningAggregate:
    """Build a running count: the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    backward: bool = False,
) -> DataFrame:
    """Add each aggregate, computed from the group's start (its end if ``backward``) through the current row.

    ``order`` must be unique within a group. ``df`` is read several times, so pass a table scan or
    a materialized result rather than an expensive plan.
    """
    if not keys:
        single_group_df = df.withColumn("_all", F.lit(0))
        return with_running_aggregates(
            single_group_df, ["_all"], order, aggregates, backward=backward
        ).drop("_all")
    sliced_df = with_slices(df, keys, order)
    if sliced_df is None:
        return df.withColumns(_running_columns(aggregates, keys, order, backward))

    prefix_window = _ordered_window(["_group"], ["_slice"], backward).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_df = (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            F.struct("_group", "_slice").alias("_carry_into"),
            *[
                agg.aggregate(F.col(name)).over(prefix_window).alias(f"_{name}")
                for name, agg in aggregates.items()
            ],
        )
    )
    partial_df = sliced_df.withColumns(
        _running_columns(aggregates, [*keys, "_slice"], order, backward)
    )
    slice_key = F.struct(F.struct(*keys).alias("_group"), "_slice")
    return partial_df.join(
        F.broadcast(prefix_df), slice_key == F.col("_carry_into"), "left"
    ).select(
        *df.columns,
        *[
            agg.merge(F.col(name), F.col(f"_{name}")).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``_group``, ``_is_cut`` and ``_slice``, or return None if no group is large enough to split.

    A row's slice index is the number of boundaries that precede it in its group, found by binary search.
    """
    boundaries_df, max_boundaries = _sample_slice_boundaries(df, keys, order)
    if not max_boundaries:
        return None
    sliced_df = df.withColumns({"_group": F.struct(*keys), "_slice": F.lit(0)})
    sliced_df = sliced_df.join(F.broadcast(boundaries_df), "_group", "left")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) < F.struct(
            *order
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") + F.when(is_past_boundary, step).otherwise(0)
        )
    return sliced_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")


def _ordered_window(
    keys: Sequence[str | Column], order: Sequence[str], backward: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *[F.desc(name) if backward else F.asc(name) for name in order]
    )


def _running_columns(
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    backward: bool,
) -> dict[str, Column]:
    window = _ordered_window(prepend_hash_key(*keys), order, backward).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each large group, and the maximum boundary count per group.

    Sampling only affects load balancing: any choice of boundaries gives the same result.
    """
    total_rows = df.count()
    slice_rows = rows_per_slice(df.sparkSession, total_rows)
    if total_rows <= 2 * slice_rows:
        return None, 0
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("position"))
    boundaries_df = (
        df.filter(uniform([*keys, *order], "slice") < sample_fraction)
        .select(F.struct(*keys).alias("_group"), F.struct(*order).alias("position"))
        .withColumn("ends_slice", rank % round(sample_fraction * slice_rows) == 0)
        .filter("ends_slice")
        .limit(MAX_CUTS)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
    )
    saved_df, metrics = Scratch(df.sparkSession).save_and_measure(
        boundaries_df, most=F.max(F.size("_cuts"))
    )
    return saved_df, metrics["most"] or 0
