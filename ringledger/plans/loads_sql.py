"""DuckDB reference queries for the plans in ``loads``."""

from ringledger.plans.inputs_sql import (
    DAILY_RUNS,
    DISPOSITIONS,
    LANGUAGES,
    UTC_OFFSET_INTERVAL,
    ONE_RUN,
    OUTCOMES,
    RECORD_FIELDS_SQL,
    LATEST_BACKFILLS,
    enrichment_sql,
    validation_ctes,
    rounded_percent,
    strict_timestamp_sql,
)
from ringledger.plans.reports_sql import report_tables

_IS_ARRAY = "json_type(TRY_CAST(content AS JSON)) = 'ARRAY'"

_FILE_RUNS = f"""
    SELECT file_id AS delivery, unnest(range(len(elements))) AS ingest_seq,
           CAST(unnest(elements) AS VARCHAR) AS payload
    FROM (SELECT file_id, json_extract(CASE WHEN {_IS_ARRAY} THEN content END, '$[*]') AS elements FROM call_files)
"""

_LAST_LOADED = "loaded QUALIFY delivery = max(delivery) OVER (PARTITION BY call_id)"

_RUN_COUNTS = """count(*) AS records_processed, count(rejection_reason) AS records_rejected,
    count(*) - count(rejection_reason) AS records_loaded"""

READ_JSON_RECORDS = f"""
    WITH {validation_ctes(_FILE_RUNS)}
    SELECT delivery AS file_id, CAST(ingest_seq AS INTEGER) AS record_index,
           if(is_object, 'object', 'not_object') AS status, call_id,
           CAST(list_unique(names) AS INTEGER) AS key_count, payload AS record_json
    FROM records
    UNION ALL
    SELECT file_id, -1, 'broken_file', NULL, NULL, NULL FROM call_files WHERE ({_IS_ARRAY}) IS NOT TRUE
"""

INGEST_CALL_FILES = f"WITH {validation_ctes(_FILE_RUNS)} {enrichment_sql(_LAST_LOADED)}"

INGEST_CALL_LINES = f"WITH {validation_ctes(ONE_RUN)} {enrichment_sql('loaded')}"

DAILY_LOADS = f"WITH {validation_ctes(DAILY_RUNS)} {enrichment_sql(_LAST_LOADED)}"

_PARTNER_PATTERNS = (
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%g",
    "%Y/%m/%d %H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
    "%d/%m/%Y %H:%M:%S",
)

INGEST_GUESSED_FORMATS = f"""
    WITH {validation_ctes("SELECT *, batch_date AS delivery FROM partner_calls", _PARTNER_PATTERNS)} {enrichment_sql(_LAST_LOADED)}
"""

INGEST_DAILY_BACKFILL = f"""
    WITH delivered AS ({DAILY_LOADS})
    FROM delivered
    UNION ALL
    FROM ({enrichment_sql("call_history")}) ANTI JOIN delivered USING (call_id)
"""

INGEST_RERUN_AUDIT = f"""
    WITH {validation_ctes(ONE_RUN)}
    SELECT *, CAST(NULL AS BIGINT) AS stored_calls FROM ingestion_log
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM ingestion_log) + unnest([1, 2]),
           unnest(['2024-05-15 05:30:00 UTC+05:30', '2024-05-15 06:30:00 UTC+05:30']), *, records_loaded
    FROM (SELECT {_RUN_COUNTS} FROM judged)
"""

INGEST_RESUME_AFTER_STOP = f"""
    WITH {validation_ctes(DAILY_RUNS)},
    first_loads AS (SELECT min(batch_date) AS since FROM loaded GROUP BY call_id)
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS run_id, * EXCLUDE (batch_date),
           (SELECT count(*) FROM first_loads WHERE since <= batch_date) AS stored_calls
    FROM (SELECT batch_date, {_RUN_COUNTS} FROM judged GROUP BY 1)
"""

INGESTION_LOG = f"""
    FROM ingestion_log
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM ingestion_log) + run_id AS id,
           '2024-05-15 05:30:00 UTC+05:30' AS run_timestamp, * EXCLUDE (run_id, batch_date),
           CAST(batch_date AS VARCHAR) AS delivery
    FROM ({INGEST_RESUME_AFTER_STOP})
"""

RAW_FEED_TO_HEADLINES = f"""
    WITH {validation_ctes(ONE_RUN)}, {report_tables("loaded")}
    SELECT records_processed, records_loaded, records_rejected, language AS best_language, connect_rate_pct,
           printf('%02d:00', call_hour) AS peak_callback_hour, callback_rate_pct,
           (SELECT pct_of_total FROM buckets WHERE duration_bucket = 'long') AS long_call_pct,
           (SELECT agent_id FROM agents ORDER BY total_calls DESC, agent_id NULLS FIRST LIMIT 1) AS top_agent,
           call_date AS peak_day, busiest.total_calls AS peak_day_calls
    FROM (SELECT {_RUN_COUNTS} FROM judged)
    LEFT JOIN (FROM languages ORDER BY connect_rate_pct DESC, language LIMIT 1) ON true
    LEFT JOIN (FROM hours ORDER BY callback_rate_pct DESC, call_hour DESC LIMIT 1) ON true
    LEFT JOIN (FROM days ORDER BY total_calls DESC, call_date LIMIT 1) AS busiest ON true
"""


def _repaired_timestamp_sql(raw_value: str) -> str:
    return strict_timestamp_sql(
        f"replace(regexp_replace(trim({raw_value}, ' '), 'Z$', ''), ' ', 'T')"
    )


def _is_allowed_ignore_case(raw_value: str, allowed_values: str) -> str:
    is_ascii = f"strlen({raw_value}) = length({raw_value})"
    return f"{is_ascii} AND list_contains([lower(v) FOR v IN [{allowed_values}]], lower(trim({raw_value}, ' ')))"


REPLAY_REPAIRED_REJECTS = f"""
    WITH {validation_ctes(ONE_RUN)},
    repaired AS (
        SELECT ingest_seq, call_id,
               (is_object AND len(missing_keys) = 0
                AND {_is_allowed_ignore_case("call_outcome", OUTCOMES)}
                AND {_is_allowed_ignore_case("language", LANGUAGES)}
                AND {_is_allowed_ignore_case("disposition_code", DISPOSITIONS)}
                AND (trim(sent_retry_flag, ' ') IN ('true', 'false')
                     OR TRY_CAST(CAST(contents[list_position(names, 'retry_flag')] AS VARCHAR) AS DOUBLE) IN (0, 1))
                AND {_repaired_timestamp_sql("sent_end_time")} >= {_repaired_timestamp_sql("sent_start_time")}) IS TRUE AS passes
        FROM records WHERE defect IS NOT NULL)
    SELECT ingest_seq, call_id,
           CASE WHEN NOT passes THEN 'still_bad'
                WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY call_id, passes) THEN 'duplicate'
                WHEN EXISTS (FROM loaded WHERE loaded.call_id IS NOT DISTINCT FROM repaired.call_id) THEN 'duplicate'
                ELSE 'recovered'
           END AS status
    FROM repaired
"""

STORE_CALLS_BY_DATE = f"""
    SELECT call_date, count(*) AS total_calls, min(start_time) AS first_start, max(start_time) AS last_start,
           count(*) FILTER (is_amount_imputed) AS imputed_amounts, sum(amount_promised) AS total_amount
    FROM ({enrichment_sql("call_history")}) GROUP BY 1
"""

UPSERT_BY_KEY = f"""
    WITH winners AS ({LATEST_BACKFILLS})
    SELECT {RECORD_FIELDS_SQL}, CAST(start_time + {UTC_OFFSET_INTERVAL} AS DATE) AS call_date, backfill_seq
    FROM (FROM winners UNION ALL BY NAME FROM call_history ANTI JOIN winners USING (call_id))
"""

# Assumes one file per date partition, which holds unless the partition is very large.
COMPACT_CALLS_TABLE = f"""
    SELECT call_date, count(*) AS total_calls, count(backfill_seq) AS backfilled_calls, count(*) AS rows_on_disk,
           CAST(1 AS BIGINT) AS data_files
    FROM ({UPSERT_BY_KEY}) GROUP BY 1
"""

_DIFFERENCES = ", ".join(
    f"if(w.{field} IS DISTINCT FROM h.{field}, '{field}', NULL)"
    for field in RECORD_FIELDS_SQL.replace(",", "").split()[1:]
)

BACKFILL_CHANGES = f"""
    SELECT call_id,
           CASE WHEN is_new THEN 'inserted' WHEN differences = '' THEN 'unchanged' ELSE 'updated' END AS change_type,
           if(change_type = 'updated', differences, NULL) AS changed_fields, old_date, new_date
    FROM (SELECT w.call_id, h.call_id IS NULL AS is_new, concat_ws(', ', {_DIFFERENCES}) AS differences,
                 CAST(h.start_time + {UTC_OFFSET_INTERVAL} AS DATE) AS old_date, CAST(w.start_time + {UTC_OFFSET_INTERVAL} AS DATE) AS new_date
          FROM ({LATEST_BACKFILLS}) AS w LEFT JOIN call_history AS h ON w.call_id = h.call_id)
"""

REFRESH_DAILY_TREND = f"""
    WITH touched AS (SELECT DISTINCT unnest([old_date, new_date]) AS date FROM ({BACKFILL_CHANGES}))
    SELECT date AS call_date,
           (SELECT count(*) FROM call_history WHERE CAST(start_time + {UTC_OFFSET_INTERVAL} AS DATE) = date) AS previous_calls,
           count(merged.call_date) AS total_calls,
           count(*) FILTER (call_outcome = 'connected') AS connected,
           count(*) FILTER (call_outcome = 'callback_requested') AS callbacks,
           {rounded_percent("connected", "total_calls", 1)} AS daily_connect_rate_pct
    FROM touched LEFT JOIN ({UPSERT_BY_KEY}) AS merged ON merged.call_date = date
    WHERE date IS NOT NULL GROUP BY date
"""
