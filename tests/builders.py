"""Test data builders. All calls, agents and phone numbers are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.operators.enrichment import enrich
from ringledger.sources.tables import SOURCE_COLUMNS

ABSENT = object()
NOON = datetime(2024, 1, 3, 12)
DAY = date(2024, 5, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def call(call_id="C1", start=NOON, seconds=100, **overrides):
    """Build a valid, typed call row with optional field overrides."""
    return {
        "call_id": call_id,
        "agent_id": "A1",
        "customer_phone": "0000000001",
        "start_time": start,
        "end_time": start + timedelta(seconds=seconds),
        "call_outcome": "connected",
        "language": "Hindi",
        "disposition_code": "SALE",
        "amount_promised": 10.5,
        "retry_flag": False,
        **overrides,
    }


def record(call_id="C1", **overrides):
    """Build a call as a single-line JSON string, omitting fields set to ``ABSENT``."""
    fields = {
        name: value
        for name, value in call(call_id, **overrides).items()
        if value is not ABSENT
    }
    return json.dumps(fields, default=datetime.isoformat, ensure_ascii=False)


def line(ingest_seq, payload, **overrides):
    """Build a ``raw_calls`` row."""
    row = {
        "ingest_seq": ingest_seq,
        "received_at": NOON,
        "batch_date": DAY,
        "emitter": "E1",
        "payload": payload,
    }
    return {**row, **overrides}


def event(event_id, event_type="ended", seconds=0, **overrides):
    """Build a ``call_events`` row whose arrival time defaults to its event time."""
    timestamps = {"event_time": at(seconds), "received_at": at(seconds)}
    return {
        **call(),
        "event_id": event_id,
        "event_type": event_type,
        **timestamps,
        **overrides,
    }


def build_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in SOURCE_COLUMNS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def build_source_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named source table's schema."""
    return _from_arrow(spark, build_arrow_table(table_name, rows))


def columns(spark, **column_values):
    """Create a DataFrame from one list of values per column. Timestamps are timezone-naive."""
    return _from_arrow(
        spark, pa.table({name: list(values) for name, values in column_values.items()})
    )


def _from_arrow(spark, table):
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def feed(spark, payloads, **overrides):
    """Create a ``raw_calls`` DataFrame from payloads, assigning ``ingest_seq`` in input order."""
    return build_source_df(
        spark,
        "raw_calls",
        [line(i, payload, **overrides) for i, payload in enumerate(payloads)],
    )


def build_enriched_calls(spark, calls):
    return enrich(build_source_df(spark, "call_history", calls))


def write_tables(data_dir, **tables):
    """Write every source table to ``data_dir`` as Parquet. Tables are empty unless rows are provided."""
    for name in SOURCE_COLUMNS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
