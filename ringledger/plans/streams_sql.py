"""DuckDB SQL batch queries that reproduce the final results of ``streams``."""

from ringledger.plans.inputs_sql import ONE_RUN, validation_ctes, seconds
from ringledger.plans.loads_sql import DAILY_LOADS, UPSERT_BY_KEY

STREAM_INGEST_CALLS = DAILY_LOADS

STREAM_FAULT_MONITOR = f"""
    WITH {validation_ctes(ONE_RUN)}
    SELECT emitter, date_trunc('hour', received_at) AS hour_start, count(*) AS records,
           count(*) FILTER (defect = 'malformed_json') AS malformed_json,
           count(*) FILTER (defect LIKE 'missing_field%') AS missing_field,
           count(*) FILTER (defect LIKE 'bad_type%') AS bad_type,
           count(*) FILTER (defect = 'malformed_timestamp') AS malformed_timestamp,
           count(*) FILTER (defect = 'negative_duration') AS negative_duration
    FROM records GROUP BY 1, 2
"""

STREAM_DEDUP_EVENTS = "SELECT DISTINCT * FROM call_events"

STREAM_CALL_DURATIONS = f"""
    WITH firsts AS (
        FROM call_events WHERE call_id IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY call_id, event_type ORDER BY event_id) = 1)
    SELECT call_id, s.agent_id, e.call_outcome, s.event_time AS start_time, e.event_time AS end_time,
           {seconds("s.event_time", "e.event_time")} AS call_duration_seconds,
           CASE WHEN s.event_id IS NULL THEN 'no_start' WHEN e.event_id IS NULL THEN 'no_end'
                WHEN call_duration_seconds < 0 THEN 'negative_duration' ELSE 'complete'
           END AS status
    FROM (FROM firsts WHERE event_type = 'started') AS s
    FULL JOIN (FROM firsts WHERE event_type = 'ended') AS e USING (call_id)
"""

_ENDED_EVENTS = (
    f"({STREAM_DEDUP_EVENTS} WHERE event_type = 'ended' AND event_time IS NOT NULL)"
)

STREAM_LIVE_CONNECT_RATE = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, language,
           count(*) FILTER (NOT is_late) AS ended_calls,
           count(*) FILTER (NOT is_late AND call_outcome = 'connected') AS connected,
           count(*) FILTER (NOT is_late AND call_outcome = 'callback_requested') AS callbacks,
           connected / nullif(ended_calls, 0) AS connect_rate, count(*) FILTER (is_late) AS late_events
    FROM (SELECT *, {seconds("event_time", "received_at")} > 600 AS is_late FROM {_ENDED_EVENTS})
    GROUP BY 1, 2
"""

STREAM_AGENT_DROP_ALERTS = f"""
    SELECT agent_id, window_start, count(*) AS ended_calls,
           count(*) FILTER (call_outcome = 'dropped') AS dropped_calls
    FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest([0, 10, 20])) AS window_start
          FROM {_ENDED_EVENTS} WHERE agent_id IS NOT NULL)
    GROUP BY 1, 2 HAVING ended_calls >= 5 AND 2 * dropped_calls > ended_calls
"""

STREAM_REDIAL_SESSIONS = f"""
    WITH dials AS (
        SELECT *, lag(event_time) OVER (PARTITION BY customer_phone ORDER BY event_time, event_id) AS previous
        FROM ({STREAM_DEDUP_EVENTS})
        WHERE event_type = 'started' AND event_time IS NOT NULL AND customer_phone IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER ({seconds("previous", "event_time")} > 1800)
                      OVER (PARTITION BY customer_phone ORDER BY event_time, event_id) AS burst
        FROM dials)
    SELECT customer_phone, min(event_time) AS first_start, max(event_time) AS last_start, count(*) AS dials,
           count(*) FILTER (retry_flag) AS retries
    FROM numbered GROUP BY customer_phone, burst HAVING count(*) > 1
"""

STREAM_CORRECTED_AGENT_TOTALS = f"""
    SELECT agent_id, count(*) AS total_calls, count(*) FILTER (call_outcome = 'connected') AS connected_calls,
           CAST(sum(CAST(round(coalesce(amount_promised, 0) * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_amount
    FROM ({UPSERT_BY_KEY}) GROUP BY 1
"""
