"""Source tables and their declared schemas. All timestamps are UTC, stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.schema import RECORD_COLUMNS, ddl

_LINE_COLUMNS = {
    "ingest_seq": "bigint",
    "received_at": "timestamp_ntz",
    "batch_date": "date",
    "emitter": "string",
    "payload": "string",
}

SOURCE_COLUMNS = {
    # The JSON Lines feed, one row per line.
    "raw_calls": _LINE_COLUMNS,
    # A second JSON Lines feed, whose timestamp format varies between deliveries.
    "partner_calls": _LINE_COLUMNS,
    # An archive of JSON array files, one row per file.
    "call_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    # Previously accepted calls: typed, with unique IDs, not yet enriched.
    "call_history": RECORD_COLUMNS,
    # Typed but unvalidated deliveries that backfill and correct the history.
    "call_backfills": {
        "backfill_seq": "bigint",
        "batch_date": "date",
        **RECORD_COLUMNS,
    },
    # The live stream of "started" and "ended" events, delivered at least once.
    "call_events": {
        "event_id": "bigint",
        "call_id": "string",
        "event_type": "string",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "agent_id": "string",
        "customer_phone": "string",
        "call_outcome": "string",
        "language": "string",
        "disposition_code": "string",
        "amount_promised": "double",
        "retry_flag": "boolean",
    },
    # The roster: one row per assignment of an agent to a daily shift, in local time.
    "agent_shifts": {
        "shift_id": "bigint",
        "agent_id": "string",
        "shift_name": "string",
        "valid_from": "date",
        "valid_to": "date",
        "start_hour": "int",
        "length_hours": "int",
    },
    # Audit records from previous runs.
    "ingestion_log": {
        "id": "bigint",
        "run_timestamp": "string",
        "records_processed": "bigint",
        "records_rejected": "bigint",
        "records_loaded": "bigint",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(ddl(SOURCE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str, name: str = "raw_calls") -> DataFrame:
    """Read a table of raw JSON lines for parsing.

    Parsing JSON costs far more than shuffling it, so a table with too few splits to use the available
    cores is repartitioned first. Large tables are not shuffled.
    """
    lines = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "ingest_seq")
        if 2 * lines.rdd.getNumPartitions() <= cores
        else lines
    )
