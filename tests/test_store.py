"""Test commits, partitions, upserts and scratch folders."""

import os
import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ringledger.jobs.upkeep import (
    compact,
    compact_and_vacuum,
    list_stale_folders,
    get_storage_usage,
)
from ringledger.scratch import Scratch, materialize, scratch_scope, shared_folder
from ringledger.session import run_concurrently
from ringledger.sources.files import FileSystem
from ringledger.sources.store import CommitConflict, Table, Transaction
from ringledger.sources.upsert import lookup_stored_rows, upsert
from tests.builders import columns
from tests.comparison import get_physical_plan, collect_rows, settings

NOTES = Table(
    "notes",
    {"key": "string", "day": "date", "text": "string"},
    partition="day",
    key="key",
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def notes(spark, *rows):
    return columns(
        spark, **dict(zip(NOTES.columns, zip(*rows, strict=True), strict=True))
    )


def upsert_rows(store, *rows):
    txn = store.begin()
    upsert(txn, NOTES, notes(store.spark, *rows))
    return txn


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert store.read(NOTES).isEmpty()


def test_readers_see_only_committed_data_with_snapshot_isolation(spark, store):
    store.write(NOTES, notes(spark, ("a", MONDAY, "old")))
    old_snapshot = store.snapshot()
    txn = upsert_rows(store, ("a", MONDAY, "new"))
    assert collect_rows(store.read(NOTES), "text") == [("old",)]
    txn.commit()
    assert collect_rows(store.read(NOTES), "text") == [("new",)]
    assert (
        collect_rows(old_snapshot.read(NOTES), "text")
        == collect_rows(store.snapshot(1).read(NOTES), "text")
        == [("old",)]
    )


def test_second_concurrent_writer_raises_commit_conflict(store):
    first_txn = upsert_rows(store, ("a", MONDAY, "first"))
    second_txn = upsert_rows(store, ("a", MONDAY, "second"))
    first_txn.commit()
    with pytest.raises(CommitConflict):
        second_txn.commit()
    assert collect_rows(store.read(NOTES), "text") == [("first",)]


def test_write_overwrites_existing_table(spark, store):
    store.write(NOTES, notes(spark, ("a", MONDAY, "old")))
    store.write(NOTES, notes(spark, ("b", TUESDAY, "new")))
    assert collect_rows(store.read(NOTES)) == [("b", TUESDAY, "new")]


def test_upsert_moves_keys_between_partitions_without_rewriting_other_partitions(
    spark, store
):
    existing = [
        ("a", MONDAY, "old"),
        (None, None, "old"),
        ("b", TUESDAY, "kept"),
        ("c", FRIDAY, "kept"),
    ]
    store.write(NOTES, notes(spark, *existing))
    friday_files = store.read(NOTES, {"2024-01-05"}).inputFiles()
    updates = [("a", None, "new"), (None, TUESDAY, None), ("", TUESDAY, "new")]
    for _ in range(2):
        upsert_rows(store, *updates).commit()
        assert sorted(collect_rows(store.read(NOTES)), key=repr) == sorted(
            [*updates, *existing[2:]], key=repr
        )
    compact(store, [NOTES])
    assert sorted(collect_rows(store.read(NOTES)), key=repr) == sorted(
        [*updates, *existing[2:]], key=repr
    )
    assert store.read(NOTES, {"2024-01-05"}).inputFiles() == friday_files
    assert not any("2024-01-01" in path for path in store.read(NOTES).inputFiles())


def test_upsert_shuffles_only_keys_of_stored_rows(spark, store):
    store.write(NOTES, notes(spark, ("a", MONDAY, "old"), ("b", MONDAY, "kept")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = lookup_stored_rows(
            store.snapshot(), NOTES, notes(spark, ("a", MONDAY, "new"))
        )
        plan = get_physical_plan(matched_df.select("key", "day", "write"))
    assert (
        "SortMergeJoin" in plan
        and "ReadSchema: struct<key:string>" in plan
        and "text#" not in plan
    )


def test_vacuum_deletes_superseded_rows_only_after_compaction_commits(
    spark, store, monkeypatch
):
    store.write(NOTES, notes(spark, ("a", MONDAY, "old"), ("b", TUESDAY, "kept")))
    upsert_rows(store, ("a", TUESDAY, "new")).commit()
    expected = [("a", TUESDAY, "new"), ("b", TUESDAY, "kept")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda txn: 1 / 0)
        compact_and_vacuum(spark, store.path, [NOTES])
    assert sorted(collect_rows(store.read(NOTES))) == expected
    for _ in range(2):
        assert compact_and_vacuum(spark, store.path, [NOTES]) == []
        assert sorted(collect_rows(store.read(NOTES))) == expected
        assert collect_rows(get_storage_usage(store, NOTES)) == [(TUESDAY, 2, 1)]


def test_vacuum_lists_but_does_not_delete_folders_written_by_another_application(
    spark, store, tmp_path
):
    for text in ("old", "new"):
        store.write(NOTES, notes(spark, ("a", MONDAY, text)))
    external_path = shutil.copytree(store.path, tmp_path / "foreign")
    (skipped_folder,) = compact_and_vacuum(spark, str(external_path), [NOTES])
    assert "write=v1-" in skipped_folder and os.listdir(skipped_folder)


def test_date_filter_prunes_partitions(spark, store):
    store.write(NOTES, notes(spark, ("a", MONDAY, "one"), ("b", TUESDAY, "two")))
    monday_df = store.read(NOTES).filter(F.col("day") == MONDAY)
    assert (
        "= 2024-01-01)" in get_physical_plan(monday_df).partition("PartitionFilters")[2]
    )


def test_latest_version_is_found_after_old_commits_are_deleted(store):
    for version in range(20):
        assert store.latest_version() == version
        store.begin().commit()
    os.remove(store.commit_path(1))
    assert store.latest_version() == 20


def test_compaction_preserves_rows_and_leaves_source_folders_stale(spark, store):
    unpartitioned_table = Table("plain", NOTES.columns)
    rows = [("a", MONDAY, "one"), ("b", TUESDAY, "two"), ("c", MONDAY, "three")]
    for batch in (rows[:2], rows[2:]):
        txn = store.begin()
        txn.append(NOTES, notes(spark, *batch))
        txn.append(unpartitioned_table, notes(spark, *batch))
        txn.commit()
    assert list_stale_folders(store) == []

    compact(store, [NOTES, unpartitioned_table])
    assert [len(folders) for folders in store.snapshot().folders.values()] == [2, 1]
    assert list_stale_folders(store, keep_versions=2) == []
    stale_folders = list_stale_folders(store)
    assert len(stale_folders) == 4
    for table in (NOTES, unpartitioned_table):
        assert sorted(collect_rows(store.read(table))) == rows
        assert not any(
            folder in path
            for folder in stale_folders
            for path in store.read(table).inputFiles()
        )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        path, *_ = scratch.save(spark.range(3)).inputFiles()
        assert shared_folder(spark).removeprefix("file:") in path
    assert not FileSystem(spark).exists(path)
    assert FileSystem(spark).exists(shared_folder(spark))


def test_scratch_scope_deletes_tables_created_in_scope_on_any_thread(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, lambda: materialize(spark.range(1))),
        ]
    assert [
        FileSystem(spark).exists(df.inputFiles()[0])
        for df in (unscoped_df, *scoped_dfs)
    ] == [True, False, False]


def test_temporary_folder_cleanup_preserves_existing_files(spark, tmp_path):
    (tmp_path / "mine").write_text("kept")
    _, cleanup = FileSystem(spark).make_temporary_folder(str(tmp_path))
    cleanup()
    assert os.listdir(tmp_path) == ["mine"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
