"""DuckDB SQL reference queries for ``feed``."""

from ringledger.plans.inputs_sql import (
    DAILY_RUNS,
    UTC_OFFSET_INTERVAL,
    ONE_RUN,
    RECORD_FIELDS_SQL,
    json_type_name,
    validation_ctes,
    seconds,
)

_FEED = f"WITH {validation_ctes(ONE_RUN)}"
_FIELD_NAMES = RECORD_FIELDS_SQL.replace(",", "").split()

RUN_SUMMARY = f"""
    WITH {validation_ctes(DAILY_RUNS)}
    SELECT batch_date, count(*) AS records_processed, count(rejection_reason) AS records_rejected,
           count(*) FILTER (rejection_reason IS NULL) AS records_loaded,
           count(*) FILTER (rejection_reason LIKE 'duplicate%') AS duplicate_records,
           count(*) FILTER (rejection_reason IS NULL AND amount_promised IS NULL) AS amounts_imputed,
           coalesce(sum(amount_promised) FILTER (rejection_reason IS NULL), 0) AS amount_loaded,
           coalesce(sum(amount_promised) FILTER (rejection_reason LIKE 'duplicate%'), 0) AS amount_in_duplicates
    FROM judged GROUP BY 1
"""

REJECTION_BREAKDOWN = f"""{_FEED}
    SELECT split_part(rejection_reason, ':', 1) AS category, count(*) AS records
    FROM judged WHERE rejection_reason IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

EMITTER_FAULT_SPIKES = f"""{_FEED},
    daily AS (SELECT emitter, batch_date, count(*) AS records, count(defect) AS faulty FROM records GROUP BY ALL)
    SELECT d.emitter, d.batch_date, d.records, d.faulty, d.faulty / d.records AS fault_rate,
           sum(o.faulty) / sum(o.records) AS usual_rate,
           (d.records >= 10 AND d.faulty * sum(o.records) > 2 * sum(o.faulty) * d.records) IS TRUE AS is_spike
    FROM daily AS d
    LEFT JOIN daily AS o ON o.emitter IS NOT DISTINCT FROM d.emitter AND o.batch_date <> d.batch_date
    GROUP BY 1, 2, 3, 4
"""

FIELD_PROFILE = f"""{_FEED},
    sent AS (SELECT emitter, batch_date, names, contents, unnest(list_distinct(names)) AS field_name FROM entries)
    SELECT field_name, {json_type_name("contents[list_position(names, field_name)]")} AS json_type,
           count(*) AS records, 100 * count(*) / (SELECT count(document) FROM entries) AS pct_of_records,
           count(DISTINCT emitter) AS emitters, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
           list_contains({_FIELD_NAMES}, field_name) AS is_expected
    FROM sent GROUP BY 1, 2
"""

_CONFLICTS = ", ".join(
    f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)" for field in _FIELD_NAMES[1:]
)

DUPLICATE_CONFLICTS = f"""{_FEED}
    SELECT call_id, count(*) AS copies, count(DISTINCT batch_date) AS deliveries,
           count(DISTINCT ({RECORD_FIELDS_SQL})) AS versions,
           nullif(concat_ws(', ', {_CONFLICTS}), '') AS conflicting_fields
    FROM sound GROUP BY 1 HAVING count(*) > 1
"""

CALLS_LOST_TO_BAD_FIRST_COPY = f"""{_FEED}
    SELECT j.call_id, j.ingest_seq AS blocking_seq, j.rejection_reason AS blocking_reason,
           min(s.ingest_seq) AS good_seq, count(*) AS good_copies
    FROM judged AS j JOIN sound AS s ON s.call_id IS NOT DISTINCT FROM j.call_id
    WHERE j.rejection_reason IN ('malformed_timestamp', 'negative_duration')
    GROUP BY 1, 2, 3
"""

LATE_ARRIVAL_PROFILE = f"""{_FEED},
    arrivals AS (
        SELECT batch_date, CAST(start_time + {UTC_OFFSET_INTERVAL} AS DATE) AS call_date, count(*) AS records,
               max({seconds("end_time", "received_at")}) AS max_lag_seconds
        FROM sound GROUP BY 1, 2)
    SELECT batch_date, call_date, CAST(batch_date - call_date AS INTEGER) AS days_late, records, max_lag_seconds,
           100 * sum(records) OVER (PARTITION BY call_date ORDER BY batch_date)
               / sum(records) OVER (PARTITION BY call_date) AS pct_arrived
    FROM arrivals
"""
