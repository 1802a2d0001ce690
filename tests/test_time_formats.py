"""Tests for per-batch timestamp format inference. The malformed values are synthetic."""

from datetime import datetime

from ringledger.operators.time_formats import (
    CANDIDATE_FORMATS,
    parse_with_inferred_format,
)
from ringledger.plans import quality, quality_sql
from tests.builders import columns
from tests.comparison import assert_matches_sql, collect_column, collect_rows

SAMPLE_TIMESTAMP = datetime(2024, 3, 13, 2, 30)


def parse_with_inferred_formats(spark, batches, **options):
    pairs = [
        (batch_id, text) for batch_id, texts in enumerate(batches) for text in texts
    ]
    df = columns(
        spark,
        day=[day for day, _ in pairs],
        n=range(len(pairs)),
        time=[text for _, text in pairs],
    )
    parsed_df = parse_with_inferred_format(
        df, ["time"], delivery="day", order="n", **options
    )
    return collect_rows(parsed_df.orderBy("n"), "time_format", "time")


def test_every_format_is_inferred_and_parsed_to_utc(spark):
    timestamp_strings = [
        *("2024-03-13T02:30:00", "2024-03-13 02:30:00", "2024-03-13T02:30:00Z"),
        *("2024-03-13T08:00:00+05:30", "2024-03-12 23:00:00-03:30"),
        *(
            "2024-03-13T02:30:00.0",
            "2024-03-13 02:30:00.000000",
            "2024-03-13T02:30:00.000Z",
        ),
        *(
            "2024-03-13 02:30",
            "2024/03/13 02:30:00",
            "03/13/2024 02:30:00",
            "13/03/2024 02:30:00",
        ),
        *(
            "03/13/2024 02:30",
            "13/03/2024 02:30",
            "13-03-2024 02:30:00",
            "2024-03-13",
            "1710297000",
            "1710297000000",
        ),
    ]
    expected = [
        (name, datetime(2024, 3, 13) if name == "yyyy-MM-dd" else SAMPLE_TIMESTAMP)
        for name in CANDIDATE_FORMATS
    ]
    assert (
        parse_with_inferred_formats(spark, [[text] for text in timestamp_strings])
        == expected
    )


def test_unambiguous_date_determines_format_for_its_batch_only(spark):
    parsed_rows = parse_with_inferred_formats(
        spark,
        [
            ["03/10/2024 02:30", "03/13/2024 02:30"],
            ["03/10/2024 02:30", "13/03/2024 02:30"],
        ],
    )
    assert [time for _, time in parsed_rows] == [
        SAMPLE_TIMESTAMP.replace(day=10),
        SAMPLE_TIMESTAMP,
        SAMPLE_TIMESTAMP.replace(month=10, day=3),
        SAMPLE_TIMESTAMP,
    ]


def test_leading_outlier_determines_format_only_with_first_policy(spark):
    batch = [
        None,
        "soon",
        "13/03/2024 02:30",
        "2024-03-13T02:30:00",
        "2024-03-13T02:30:00",
    ]
    assert [time for _, time in parse_with_inferred_formats(spark, [batch])] == [
        None,
        None,
        None,
        SAMPLE_TIMESTAMP,
        SAMPLE_TIMESTAMP,
    ]
    assert [
        time for _, time in parse_with_inferred_formats(spark, [batch], policy="first")
    ] == [None, None, SAMPLE_TIMESTAMP, None, None]


def test_batch_without_valid_timestamps_has_no_format(spark):
    assert (
        parse_with_inferred_formats(
            spark, [["soon", "2024-02-30T10:00:00", "01/01/0000 10:00"]]
        )
        == [(None, None)] * 3
    )


def test_inferred_format_matches_declared_format_for_sample_feed(spark, sample_tables):
    parsed_df = quality.guess_time_formats(spark, sample_tables)
    assert set(collect_column(parsed_df, "start_time_format")) == {CANDIDATE_FORMATS[0]}
    declared_format_sql = (
        f"SELECT ingest_seq, start_time, end_time FROM ({quality_sql.EXTRACT_FIELDS})"
    )
    assert_matches_sql(
        parsed_df.select("ingest_seq", "start_time", "end_time"),
        sample_tables,
        declared_format_sql,
    )
