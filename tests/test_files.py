"""Tests for the JSON and CSV readers and writers. Malformed files are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from ringledger.sources.archive import unpack_files, unpacked_file_id
from ringledger.sources.csv_files import (
    publish_csv,
    read_csv,
    write_csv,
    write_csv_file,
)
from ringledger.sources.files import FileSystem
from ringledger.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    write_json_lines,
)
from tests.builders import columns
from tests.comparison import collect_column, collect_rows, settings


def read_payloads_in_ingest_order(spark, path):
    return collect_column(
        read_json_lines(spark, str(path)).orderBy("source_file", "ingest_seq"),
        "payload",
    )


def test_read_json_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    lines = [f"{number}{'x' * (number % 50)}" for number in range(6000)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:10]))
    (tmp_path / "b.jsonl").write_bytes("\r\n".join(lines[10:5000]).encode())
    (tmp_path / "c.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[5000:]).encode())
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert read_payloads_in_ingest_order(spark, tmp_path) == lines


def test_write_json_lines_sorts_by_order_column(spark, tmp_path):
    numbers = random.Random(6).sample(range(5000), 5000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_json_lines(
            columns(spark, n=numbers, payload=map(str, numbers)),
            str(tmp_path / "out"),
            order="n",
        )
    assert read_payloads_in_ingest_order(spark, tmp_path / "out") == [
        str(number) for number in range(5000)
    ]


def test_read_json_arrays_distinguishes_malformed_files_from_empty_arrays(
    spark, tmp_path
):
    contents = {
        "a b%.json": '[{"x": null},\n "{}"]',
        "cut": '[{"x": 1}, {',
        "empty": "[]",
        "object": "{}",
        "zero": "",
    }
    for filename, content in contents.items():
        (tmp_path / filename).write_text(content)
    files_df, elements_df = read_json_arrays(spark, str(tmp_path))
    filename = F.url_decode(F.substring_index("source_file", "/", -1)).alias("name")
    assert sorted(collect_column(files_df, filename)) == sorted(contents)
    assert sorted(
        collect_rows(elements_df, filename, "record_index", "json_type", "payload")
    ) == [
        ("a b%.json", 0, "object", '{"x":null}'),
        ("a b%.json", 1, "string", '"{}"'),
        ("cut", -1, None, None),
        ("object", -1, None, None),
        ("zero", -1, None, None),
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpacked_files_sort_by_file_id(spark, tmp_path, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(FileSystem, "mounted_path", lambda self, path: None)
    file_ids = [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1]
    output_dir = str(tmp_path / "files")
    unpack_files(
        columns(spark, file_id=file_ids, content=[None, *['["é"]'] * 6]), output_dir
    )
    _, elements_df = read_json_arrays(spark, output_dir)
    rows = collect_rows(
        elements_df.orderBy("source_file"),
        unpacked_file_id(F.col("source_file")),
        "payload",
    )
    assert rows == list(zip(file_ids, [None, *['"é"'] * 6], strict=True))


def test_special_characters_round_trip_with_spark_and_python_csv_readers(
    spark, tmp_path
):
    rng, alphabet = random.Random(7), ",\"\\\n\r \t#'aम \U0001f600"
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(5000)),
    ]
    source_df = columns(spark, first=texts, number=range(len(texts)), last=texts)
    write_csv(source_df, str(tmp_path / "out"))

    reloaded_df = read_csv(spark, str(tmp_path / "out"), source_df.schema).orderBy(
        "number"
    )
    assert collect_rows(reloaded_df) == [
        (text or None, number, text or None) for number, text in enumerate(texts)
    ]
    python_rows = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="") as handle:
            python_rows += [
                (int(row["number"]), row["last"]) for row in csv.DictReader(handle)
            ]
    assert sorted(python_rows) == [
        (number, text or "") for number, text in enumerate(texts)
    ]


def test_write_csv_file_preserves_order_across_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv_file(
            spark.range(500).orderBy(F.desc("id")), str(tmp_path / "report.csv")
        )
    assert (tmp_path / "report.csv").read_text().split() == [
        "id",
        *map(str, reversed(range(500))),
    ]


def test_publish_csv_exposes_only_latest_successful_write(spark, tmp_path):
    def read_published_ids():
        part_files = sorted(tmp_path.rglob("*.csv"))
        return [
            row["id"]
            for part_file in part_files
            for row in csv.DictReader(part_file.read_text().split())
        ]

    (tmp_path / "notes.txt").write_text("mine")
    publish_csv(spark.range(3, numPartitions=3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish_csv(
            spark.range(3).select(F.raise_error("stopped").cast("string")),
            str(tmp_path),
        )
    assert read_published_ids() == ["0", "1", "2"]

    publish_csv(spark.range(7, 8, numPartitions=1), str(tmp_path))
    assert read_published_ids() == ["7"]
    assert collect_rows(read_csv(spark, f"{tmp_path}/*.csv", "id int")) == [(7,)]
    publish_csv(spark.range(0), str(tmp_path))
    assert {part_file.read_text() for part_file in tmp_path.rglob("*.csv")} == {"id\n"}
    assert (tmp_path / "notes.txt").read_text() == "mine"
