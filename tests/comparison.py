"""Helpers for collecting Spark results and comparing them against DuckDB."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _to_tuples(table)


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def in_any_order(rows):
    """Sort rows with a null-safe key that compares non-float values first and uses floats only to break ties."""
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def traffic(spark):
    """Yield a counter that is populated on exit with the bytes ``shuffled`` and ``written`` by the block's jobs."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )


def run_duckdb(data_dir, sql):
    """Run SQL in DuckDB against the source tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that column names, types and rows match DuckDB's. Doubles use a tolerance as summation order varies."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    order_rows = list if ordered else in_any_order
    actual_rows = order_rows(_to_tuples(actual))
    expected_rows = order_rows(_to_tuples(expected))
    for ours, theirs in zip(actual_rows, expected_rows, strict=False):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table):
    columns = [
        (
            [text and json.dumps(json.loads(text)) for text in values]
            if name == "record_json"
            else values
        )
        for name, values in zip(
            table.column_names,
            (column.to_pylist() for column in table.columns),
            strict=True,
        )
    ]
    return list(zip(*columns, strict=True))


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs
