"""DuckDB reference queries for the plans in ``operations``."""

from ringledger.plans.inputs_sql import enrichment_sql, seconds

_CALLS = f"calls AS ({enrichment_sql('call_history')})"

AGENT_WEEKLY_SCORECARD = f"""
    WITH {_CALLS},
    weeks AS (
        SELECT agent_id, CAST(date_trunc('week', call_date) AS DATE) AS week_start, count(*) AS total_calls,
               avg(CAST(call_outcome = 'connected' AS INTEGER)) AS connect_rate,
               avg(call_duration_seconds) AS avg_duration_seconds,
               coalesce(sum(amount_promised) FILTER (disposition_code = 'PROMISE_TO_PAY'), 0) AS promised_total
        FROM calls GROUP BY 1, 2)
    SELECT w.*, CAST(rank() OVER (PARTITION BY w.week_start ORDER BY w.total_calls DESC) AS INTEGER) AS volume_rank,
           w.total_calls - earlier.total_calls AS calls_change
    FROM weeks AS w
    LEFT JOIN weeks AS earlier
        ON earlier.agent_id IS NOT DISTINCT FROM w.agent_id AND earlier.week_start = w.week_start - 7
"""

SHIFT_ATTRIBUTION = f"""
    WITH {_CALLS},
    covering AS (
        SELECT call_id, shift_id, shift_name, shift_date, shift_date + to_hours(start_hour) AS began
        FROM (SELECT *, unnest([call_date, call_date - 1]) AS shift_date FROM calls)
        JOIN agent_shifts USING (agent_id)
        WHERE shift_date BETWEEN valid_from AND coalesce(valid_to, shift_date)
          AND start_time >= began AND start_time < began + to_hours(length_hours)
        QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY began DESC, shift_id) = 1)
    SELECT call_id, agent_id, shift_id, shift_name, shift_date FROM calls LEFT JOIN covering USING (call_id)
"""

CALLBACK_SLA = f"""
    WITH requests AS (FROM call_history WHERE call_outcome = 'callback_requested' AND customer_phone IS NOT NULL),
    dials AS (SELECT customer_phone, start_time, min(call_id) AS call_id FROM call_history GROUP BY 1, 2)
    SELECT r.call_id, r.customer_phone, d.call_id AS next_call_id,
           {seconds("r.end_time", "d.start_time")} AS wait_seconds,
           CASE WHEN wait_seconds <= 86400 THEN 'met'
                WHEN wait_seconds > 86400 THEN 'late'
                WHEN (SELECT max(start_time) FROM call_history) > r.end_time + INTERVAL 24 HOUR THEN 'missed'
                ELSE 'open'
           END AS sla_status
    FROM requests AS r
    ASOF LEFT JOIN dials AS d ON r.customer_phone = d.customer_phone AND r.end_time < d.start_time
"""

RETRY_CHAINS = f"""
    WITH chained AS (
        SELECT *, count(*) FILTER (NOT retry_flag) OVER (PARTITION BY customer_phone ORDER BY start_time, call_id)
                      AS chain
        FROM call_history WHERE customer_phone IS NOT NULL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_phone, chain ORDER BY start_time, call_id) AS attempt
        FROM chained)
    SELECT arg_min(call_id, attempt) AS first_call_id, customer_phone, count(*) AS attempts,
           min(attempt) FILTER (call_outcome = 'connected') AS connected_at_attempt,
           arg_max(call_outcome, attempt) AS last_outcome,
           {seconds("min(start_time)", "max(end_time)")} AS span_seconds
    FROM numbered GROUP BY customer_phone, chain
"""

CUSTOMER_CONTACT_SUMMARY = """
    SELECT customer_phone, count(*) AS total_calls, count(*) FILTER (call_outcome = 'connected') AS connected_calls,
           count(DISTINCT agent_id) AS agents, min(start_time) AS first_start, max(start_time) AS last_start,
           last(call_outcome ORDER BY start_time, call_id) AS last_outcome,
           last(call_id ORDER BY start_time, call_id) FILTER (disposition_code = 'PROMISE_TO_PAY')
               AS last_promise_call_id,
           last(amount_promised ORDER BY start_time, call_id) FILTER (disposition_code = 'PROMISE_TO_PAY')
               AS last_promise_amount
    FROM call_history WHERE customer_phone IS NOT NULL GROUP BY 1
"""

APPROX_MOST_DIALLED_PHONES = """
    SELECT customer_phone, count(*) AS estimated_calls
    FROM call_history WHERE customer_phone IS NOT NULL
    GROUP BY 1 HAVING 500 * count(*) > (SELECT count(customer_phone) FROM call_history)
"""

PEAK_CONCURRENT_CALLS = f"""
    WITH {_CALLS},
    pieces AS (
        SELECT CAST(midnight AS DATE) AS date, greatest(start_time, midnight) AS begins,
               least(end_time, midnight + INTERVAL 1 DAY) AS ends
        FROM (SELECT *, unnest(range(CAST(call_date AS TIMESTAMP), end_time, INTERVAL 1 DAY)) AS midnight
              FROM calls WHERE end_time > start_time)),
    levels AS (
        SELECT date, moment, sum(step) OVER (PARTITION BY date ORDER BY moment) AS level
        FROM (SELECT date, unnest([begins, ends]) AS moment, unnest([1, -1]) AS step FROM pieces))
    SELECT date AS call_date, CAST(max(level) AS BIGINT) AS peak_calls,
           first(moment ORDER BY level DESC, moment) AS peak_at
    FROM levels GROUP BY 1
"""

STAFFING_PER_HOUR = f"""
    WITH RECURSIVE {_CALLS},
    hours AS MATERIALIZED (
        SELECT language, hour_start, count(*) AS active_calls,
               sum({seconds("greatest(start_time, hour_start)", "least(end_time, hour_start + INTERVAL 1 HOUR)")})
                   AS busy_seconds
        FROM (SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
              FROM calls WHERE end_time > start_time)
        GROUP BY 1, 2),
    erlang AS (
        SELECT *, 0 AS lines_needed, CAST(1 AS DOUBLE) AS blocking FROM hours
        UNION ALL
        SELECT language, hour_start, active_calls, busy_seconds, lines_needed + 1,
               busy_seconds / 3600 * blocking / (lines_needed + 1 + busy_seconds / 3600 * blocking)
        FROM erlang WHERE blocking > 0.01)
    SELECT * EXCLUDE (blocking) FROM erlang WHERE blocking <= 0.01
"""

DURATION_PERCENTILES = f"""
    SELECT language, call_outcome, n AS total_calls, sorted[(50 * n + 99) // 100] AS p50_seconds,
           sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds,
           sorted[n] AS max_seconds
    FROM (SELECT language, call_outcome, count(*) AS n, list_sort(list({seconds()})) AS sorted
          FROM call_history GROUP BY 1, 2)
"""

LINK_RESENT_CALLS = """
    WITH RECURSIVE versions AS (
        SELECT call_id, min(call_id) OVER (PARTITION BY agent_id, customer_phone, start_time) AS twin
        FROM (FROM call_history UNION ALL BY NAME FROM call_backfills)
        WHERE call_id IS NOT NULL AND agent_id IS NOT NULL AND customer_phone IS NOT NULL AND start_time IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT unnest([call_id, twin]) AS here, unnest([twin, call_id]) AS there
        FROM versions WHERE call_id <> twin),
    reach AS (
        SELECT here AS origin, here AS call_id FROM links GROUP BY here HAVING here < min(there)
        UNION
        SELECT origin, there FROM reach JOIN links ON here = call_id WHERE there > origin),
    members AS (SELECT call_id, min(origin) AS group_call_id FROM reach GROUP BY 1)
    SELECT *, count(*) OVER (PARTITION BY group_call_id) AS group_size FROM members
"""
