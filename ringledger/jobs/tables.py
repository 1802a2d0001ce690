"""Definitions of the store tables maintained by the batch jobs."""

from ringledger.schema import CALL_COLUMNS, FIELDS, RECORD_COLUMNS
from ringledger.sources.store import Table

# One enriched row per call id, with local timestamps.
CALLS = Table("calls", CALL_COLUMNS, partition="call_date", key="call_id")

# One row per run. stored_calls is the row count of the calls table after the run.
AUDIT = Table(
    "ingestion_log",
    {
        "id": "bigint",
        "run_timestamp": "string",
        "records_processed": "bigint",
        "records_rejected": "bigint",
        "records_loaded": "bigint",
        "stored_calls": "bigint",
        "delivery": "string",
    },
)
RUN_COUNTS = ("records_processed", "records_rejected", "records_loaded")

# One row per rejected record, with its raw field values. The first four columns define arrival
# order, starting with the store version that rejected it; source_file is set only when a delivery
# can span multiple files. ingest_seq is the 1-based line number in the file or the 0-based index in the
# JSON array. Records rejected only as duplicates have no defect, and their payload is not stored.
QUARANTINE = Table(
    "quarantine",
    {
        "version": "bigint",
        "delivery": "string",
        "source_file": "string",
        "ingest_seq": "bigint",
        **dict.fromkeys(FIELDS, "string"),
        "rejection_reason": "string",
        "call_duration_seconds": "double",
        "defect": "string",
        "payload": "string",
    },
)
QUARANTINE_ORDER = ("version", "delivery", "source_file", "ingest_seq")

# One row per file that could not be loaded. reason is no_json_array or too_large.
BROKEN_FILES = Table(
    "broken_files", {"version": "bigint", "source_file": "string", "reason": "string"}
)

# Unvalidated typed calls as delivered, in UTC. backfill_seq identifies the source backfill row, if any.
TYPED_CALLS = Table(
    "typed_calls",
    {**RECORD_COLUMNS, "call_date": "date", "backfill_seq": "bigint"},
    partition="call_date",
    key="call_id",
)

# Daily call volume report, aggregated from the typed calls.
DAILY_TREND = Table(
    "daily_trend",
    {
        "call_date": "date",
        "total_calls": "bigint",
        "connected": "bigint",
        "callbacks": "bigint",
        "daily_connect_rate_pct": "double",
        "is_weekend": "string",
    },
)
