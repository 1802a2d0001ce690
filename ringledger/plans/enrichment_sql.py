"""DuckDB SQL reference queries for ``enrichment``."""

from ringledger.plans.inputs_sql import enrichment_sql

_CALLS = f"({enrichment_sql('call_history')})"

ENRICH_CALLS = enrichment_sql(
    "call_backfills WHERE end_time >= start_time", "backfill_seq"
)

CALL_DURATION = f"SELECT call_id, call_duration_seconds FROM {_CALLS}"

NORMALIZE_TIMEZONE = f"SELECT call_id, start_time, end_time FROM {_CALLS}"

CALENDAR_FEATURES = f"SELECT call_id, call_hour, call_date, is_weekend FROM {_CALLS}"

DURATION_BUCKET = f"SELECT call_id, duration_bucket FROM {_CALLS}"

IMPUTE_WITH_FLAG = f"SELECT call_id, amount_promised, is_amount_imputed FROM {_CALLS}"

CALLS_EXPORT = f"""
    SELECT * REPLACE (
        strftime(start_time, '%Y-%m-%d %H:%M:%S+05:30') AS start_time,
        strftime(end_time, '%Y-%m-%d %H:%M:%S+05:30') AS end_time,
        CAST(call_date AS VARCHAR) AS call_date,
        CAST(retry_flag AS INTEGER) AS retry_flag,
        CAST(is_weekend AS INTEGER) AS is_weekend,
        CAST(is_amount_imputed AS INTEGER) AS is_amount_imputed)
    FROM {_CALLS}
"""

EXPORT_JSON_RECORDS = """
    SELECT * REPLACE (strftime(start_time, '%Y-%m-%dT%H:%M:%S') AS start_time,
                      strftime(end_time, '%Y-%m-%dT%H:%M:%S') AS end_time),
           10 AS key_count
    FROM call_history
"""
