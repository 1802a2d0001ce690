"""Tests for merging typed backfill batches and updating the daily trend report."""

from pyspark.sql import functions as F

from ringledger.analytics.reports import daily_volume_trend
from ringledger.jobs import backfill
from ringledger.jobs.tables import DAILY_TREND, TYPED_CALLS
from ringledger.sources.store import Store
from tests.awkward import build_edge_case_tables
from tests.builders import DAY, at, call, build_source_df
from tests.comparison import collect_column, in_any_order, collect_rows


def seed_store(store, history_df):
    backfill.write_typed_calls(store, history_df)
    backfill.write_daily_trend(store, history_df)
    return store


def test_incremental_bulk_and_repeated_merges_produce_same_table_and_correct_report(
    spark, store, tmp_path
):
    tables = build_edge_case_tables()
    history_df, backfills_df = (
        build_source_df(spark, name, tables[name])
        for name in ("call_history", "call_backfills")
    )
    bulk_store = seed_store(Store(spark, str(tmp_path / "at_once")), history_df)
    backfill.merge_backfills(bulk_store, backfills_df)

    seed_store(store, history_df)
    batch_dates = sorted({row["batch_date"] for row in tables["call_backfills"]})
    for batch_date in batch_dates:
        backfill.merge_backfills(
            store, backfills_df.filter(F.col("batch_date") == batch_date)
        )
    incremental_rows = in_any_order(collect_rows(store.read(TYPED_CALLS)))
    backfill.merge_backfills(store, backfills_df)

    for merged_store in (store, bulk_store):
        assert (
            in_any_order(collect_rows(merged_store.read(TYPED_CALLS)))
            == incremental_rows
        )
        recomputed_df = daily_volume_trend(
            merged_store.read(TYPED_CALLS).filter(F.isnotnull("call_date"))
        )
        assert sorted(collect_rows(merged_store.read(DAILY_TREND))) == collect_rows(
            recomputed_df
        )


def test_date_with_no_remaining_calls_is_removed_from_report(spark, store):
    seed_store(
        store,
        build_source_df(spark, "call_history", [call("C1"), call("C2", at(86_400))]),
    )
    correction = call("C1", at(2 * 86_400), backfill_seq=1, batch_date=DAY)
    backfill.merge_backfills(
        store, build_source_df(spark, "call_backfills", [correction])
    )
    assert sorted(
        call_date.day
        for call_date in collect_column(store.read(DAILY_TREND), "call_date")
    ) == [4, 5]
