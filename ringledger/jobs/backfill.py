"""Preview and merge typed backfills, and incrementally refresh the daily report.

Records are not validated. Backfills are deduplicated to each call's first row in its latest delivery,
so merging is idempotent and gives the same table whether deliveries are merged in sequence or together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.reports import DAILY_COUNTS, daily_counts, with_daily_rates
from ringledger.functions.arithmetic import sum_or_zero
from ringledger.functions.clock import local_date
from ringledger.functions.text import concat_matching_names
from ringledger.jobs.tables import DAILY_TREND, TYPED_CALLS
from ringledger.operators.aggregates import union_by_name
from ringledger.operators.dedup import deduplicate_by_priority, latest_record_priority
from ringledger.operators.keys import semi_join, anti_join, bloom_filter_by_keys
from ringledger.schema import NON_KEY_FIELDS
from ringledger.scratch import Scratch
from ringledger.sources.store import Store, Transaction
from ringledger.sources.upsert import upsert


def deduplicate_backfills(backfills: DataFrame) -> DataFrame:
    """Keep one backfill row per call id: the first row in its latest delivery."""
    return deduplicate_by_priority(
        backfills, ["call_id"], latest_record_priority("batch_date", "backfill_seq")
    )


def preview_merge(calls: DataFrame, backfills: DataFrame) -> DataFrame:
    """Dry-run a merge: classify each backfilled call as inserted, updated or unchanged, and list changed fields."""
    updates, metrics = Scratch(calls.sparkSession).save_and_measure(
        deduplicate_backfills(backfills), calls=F.count("*")
    )
    candidates = bloom_filter_by_keys(calls, updates, "call_id", metrics["calls"])
    new = updates.select("call_id", F.struct(*NON_KEY_FIELDS).alias("new"))
    old = candidates.select(
        F.col("call_id").alias("old_id"), F.struct(*NON_KEY_FIELDS).alias("old")
    )
    field_changed = {
        field: ~F.col(f"new.{field}").eqNullSafe(F.col(f"old.{field}"))
        for field in NON_KEY_FIELDS
    }
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("changed_fields"), "unchanged")
        .otherwise("updated")
    )
    return (
        new.join(old, F.col("call_id").eqNullSafe(F.col("old_id")), "left")
        .withColumn(
            "changed_fields",
            F.when(F.isnotnull("old"), concat_matching_names(field_changed)),
        )
        .select(
            "call_id",
            change_type.alias("change_type"),
            "changed_fields",
            local_date(F.col("old.start_time")).alias("old_date"),
            local_date(F.col("new.start_time")).alias("new_date"),
        )
    )


def write_typed_calls(store: Store, calls: DataFrame) -> None:
    """Overwrite the store's ``typed_calls`` table with ``calls``, which must have unique ids."""
    store.write(
        TYPED_CALLS, _with_call_date(calls).withColumn("backfill_seq", F.lit(None))
    )


def write_daily_trend(store: Store, calls: DataFrame) -> None:
    """Fully recompute the daily report from typed calls and write it to the store."""
    store.write(DAILY_TREND, with_daily_rates(_counts_by_date(calls)))


def merge_backfills(store: Store, backfills: DataFrame) -> None:
    """Upsert backfills into ``typed_calls``. The daily report, if present, is refreshed in the same commit."""
    txn = store.begin()
    with Scratch(store.spark) as scratch:
        updates = scratch.save(deduplicate_backfills(backfills))
        if txn.has(DAILY_TREND):
            refresh_daily_trend(txn, txn.read(TYPED_CALLS), updates, scratch)
        upsert(txn, TYPED_CALLS, _with_call_date(updates))
    txn.commit()


def refresh_daily_trend(
    txn: Transaction, calls: DataFrame, backfills: DataFrame, scratch: Scratch
) -> DataFrame:
    """Incrementally apply a backfill to the stored daily report of ``calls``.

    Counts for the deduplicated backfill rows are added, and counts for the rows they replace are
    subtracted. Only the affected dates are updated, and dates with no remaining calls are removed.
    Returns the updated metrics for the affected dates, with ``previous_calls``.
    """
    report = txn.read(DAILY_TREND)
    projected = backfills.select(
        "call_id",
        "batch_date",
        "backfill_seq",
        "start_time",
        "call_outcome",
        "amount_promised",
    )
    updates, metrics = scratch.save_and_measure(
        deduplicate_backfills(projected), calls=F.count("*")
    )
    added_counts = _counts_by_date(updates)
    removed_counts = _counts_by_date(
        semi_join(calls, updates, "call_id", metrics["calls"])
    )
    deltas = added_counts.unionByName(
        removed_counts.withColumns({name: -F.col(name) for name in DAILY_COUNTS})
    )
    updated_counts = (
        union_by_name(deltas, report.withColumn("previous_calls", F.col("total_calls")))
        .groupBy("call_date")
        .agg(
            F.bool_or(F.isnull("previous_calls")).alias("is_touched"),
            *[
                sum_or_zero(F.col(name)).alias(name)
                for name in ("previous_calls", *DAILY_COUNTS)
            ],
        )
    )
    affected = scratch.save(
        with_daily_rates(updated_counts.filter("is_touched").drop("is_touched"))
    )
    unaffected = anti_join(report, affected, "call_date")
    txn.replace(
        DAILY_TREND,
        union_by_name(unaffected, affected.filter(F.col("total_calls") > 0)),
    )
    return affected


def _with_call_date(calls: DataFrame) -> DataFrame:
    return calls.withColumn("call_date", local_date(F.col("start_time")))


def _counts_by_date(calls: DataFrame) -> DataFrame:
    return daily_counts(_with_call_date(calls.filter(F.isnotnull("start_time"))))
