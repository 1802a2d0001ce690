from pyspark.sql import functions as F

from ringledger.llm import queries, sharding
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    build_keyed_documents_df,
    generate_text,
)


def split_by_bit_prefix(rows, max_bytes, prefix=""):
    if (
        sum(row.n_bytes for row in rows) <= max_bytes
        or len({row.bits for row in rows}) == 1
    ):
        return {row.doc_id: (prefix, sum(row.n_bytes for row in rows)) for row in rows}
    zero_rows, one_rows = (
        [row for row in rows if row.bits[len(prefix)] == bit] for bit in "01"
    )
    return split_by_bit_prefix(
        zero_rows, max_bytes, prefix + "0"
    ) | split_by_bit_prefix(one_rows, max_bytes, prefix + "1")


def test_splits_only_oversized_buckets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 150, seed) for seed in range(400)),
        *["same"] * 200,
        "é" * 50_000,
    ]
    shards_df = sharding.assign_shards(documents(spark, texts), 1000)
    rows = collect_sorted_by_id(
        shards_df.withColumn(
            "bits",
            F.expr("lpad(bin(xxhash64(doc_id, binary(nvl(text, '')))), 64, '0')"),
        )
    )

    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert {
        row.doc_id: (row.shard_prefix, row.shard_bytes) for row in rows
    } == split_by_bit_prefix(rows, 1000)
    assert all(row.shard_id == int("1" + row.shard_prefix, 2) for row in rows)
    assert [row.is_oversized for row in rows] == [row.n_bytes > 1000 for row in rows]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    documents_df = build_keyed_documents_df(
        spark, [(None, "abc"), (None, "def"), (1, "ghi"), (1, "ghi")]
    )
    rows = collect_sorted_by_id(
        sharding.assign_shards(
            documents_df.selectExpr("*", "'kept' AS slot", "'x' AS shard_id"), 4
        )
    )
    assert [(row.shard_bytes, row.is_oversized) for row in rows] == [
        (3, False),
        (3, False),
        (6, True),
        (6, True),
    ]
    assert {row.slot for row in rows} == {"kept"} and len(
        {row.shard_id for row in rows}
    ) == 3
    assert sharding.assign_shards(documents_df.limit(0)).collect() == []
    assert sharding.assign_shards(documents(spark, [None])).first().shard_id == 1


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    texts = [generate_text(20, seed) for seed in range(100)]
    sharding.write_shards(documents(spark, texts), str(tmp_path / "shards"), 3000)
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in tmp_path.glob("shards/shard_id=*")
    } == {1}
    assert [
        row.text
        for row in collect_sorted_by_id(spark.read.parquet(str(tmp_path / "shards")))
    ] == texts


def test_query_preserves_row_count_without_python_udfs_or_sort_merge_join(
    spark, small_tables
):
    shards_df = queries.document_shards(spark, small_tables)
    assert (
        shards_df.count()
        == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    )
    assert not any(
        operator in get_physical_plan(shards_df)
        for operator in ("Python", "Arrow", "SortMergeJoin")
    )
