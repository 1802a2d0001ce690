"""DuckDB SQL equivalents of the ``reports`` queries."""

from ringledger.plans.inputs_sql import enrichment_sql, rounded_percent


def report_tables(source: str) -> str:
    """Build the aggregation CTEs for each report. ``source`` must contain the ten call record fields."""
    return f"""
        calls AS ({enrichment_sql(source)}),
        languages AS (
            SELECT language, count(*) AS total_calls,
                   count(*) FILTER (call_outcome = 'connected') AS connected_calls,
                   {rounded_percent("connected_calls", "total_calls")} AS connect_rate_pct
            FROM calls GROUP BY 1),
        hours AS (
            SELECT call_hour, count(*) AS total_calls,
                   count(*) FILTER (call_outcome = 'callback_requested') AS callback_calls,
                   {rounded_percent("callback_calls", "total_calls")} AS callback_rate_pct
            FROM calls GROUP BY 1),
        buckets AS (
            SELECT duration_bucket, total_calls,
                   {rounded_percent("total_calls", "SELECT count(*) FROM calls")} AS pct_of_total,
                   CAST(sign(cents) * ((2 * abs(cents) + total_calls) // (2 * total_calls)) AS DOUBLE) / 100
                       AS avg_amount_promised
            FROM (SELECT duration_bucket, count(*) AS total_calls,
                         sum(CAST(round(amount_promised * 100) AS HUGEINT)) AS cents
                  FROM calls GROUP BY 1)),
        agents AS (
            SELECT agent_id, count(*) AS total_calls,
                   count(*) FILTER (call_outcome = 'connected') AS connected,
                   count(*) FILTER (call_outcome = 'no_answer') AS no_answer,
                   count(*) FILTER (call_outcome = 'dropped') AS dropped,
                   count(*) FILTER (call_outcome = 'callback_requested') AS callback_requested
            FROM calls GROUP BY 1),
        days AS (
            SELECT call_date, count(*) AS total_calls,
                   count(*) FILTER (call_outcome = 'connected') AS connected,
                   count(*) FILTER (call_outcome = 'callback_requested') AS callbacks,
                   {rounded_percent("connected", "total_calls", 1)} AS daily_connect_rate_pct,
                   if(isodow(call_date) >= 6, '1', '0') AS is_weekend
            FROM calls GROUP BY 1)
    """


_HISTORY = f"WITH {report_tables('call_history')}"
_SHARE = rounded_percent("total_calls", "SELECT count(*) FROM calls")

CONNECT_RATE_BY_LANGUAGE = (
    f"{_HISTORY} FROM languages ORDER BY connect_rate_pct DESC, language"
)

TOP_CALLBACK_HOURS = (
    f"{_HISTORY} FROM hours ORDER BY callback_rate_pct DESC, call_hour DESC LIMIT 5"
)

DURATION_PROFILE = f"{_HISTORY} FROM buckets ORDER BY list_position(['short', 'medium', 'long'], duration_bucket)"

TOP_AGENTS = f"""{_HISTORY}
    SELECT *, {rounded_percent("connected", "total_calls", 1)} AS connect_rate_pct
    FROM agents ORDER BY total_calls DESC, agent_id NULLS FIRST LIMIT 3
"""

DAILY_VOLUME_TREND = f"{_HISTORY} FROM days ORDER BY call_date"

REPORT_CSV = DAILY_VOLUME_TREND

PEAK_CALLBACK_HOUR = f"""{_HISTORY}
    SELECT printf('%02d:00', call_hour) AS hour_label, callback_rate_pct
    FROM hours ORDER BY callback_rate_pct DESC, call_hour DESC LIMIT 1
"""

LONG_CALL_SHARE = f"{_HISTORY} SELECT pct_of_total, avg_amount_promised FROM buckets WHERE duration_bucket = 'long'"

DATE_RANGE = f"{_HISTORY} SELECT min(call_date) AS first_date, max(call_date) AS last_date FROM days"

PEAK_DAY = f"{_HISTORY} SELECT call_date, total_calls FROM days ORDER BY total_calls DESC, call_date LIMIT 1"

REPORT_HEADLINES = f"""
    SELECT hour_label, callback_rate_pct, pct_of_total AS long_pct_of_total,
           avg_amount_promised AS long_avg_amount_promised, first_date, last_date,
           call_date AS peak_date, total_calls AS peak_calls
    FROM ({DATE_RANGE})
    LEFT JOIN ({PEAK_CALLBACK_HOUR}) ON true
    LEFT JOIN ({LONG_CALL_SHARE}) ON true
    LEFT JOIN ({PEAK_DAY}) ON true
"""

OUTCOME_DISTRIBUTION = f"{_HISTORY} SELECT *, {_SHARE} AS pct_of_total FROM agents"

SHARE_OF_TOTAL = f"""{_HISTORY}
    SELECT *, {_SHARE} AS pct_of_total
    FROM (SELECT disposition_code, count(*) AS total_calls FROM calls GROUP BY 1)
"""

PROMISED_AMOUNTS_CUBE = f"""{_HISTORY}
    SELECT strftime(call_date, '%Y-%m') AS call_month, language, disposition_code, count(*) AS total_calls,
           count(*) FILTER (is_amount_imputed) AS missing_amounts,
           count(*) FILTER (amount_promised = 0 AND NOT is_amount_imputed) AS zero_amounts,
           sum(amount_promised) AS total_amount, avg(amount_promised) AS avg_with_imputed,
           avg(amount_promised) FILTER (NOT is_amount_imputed) AS avg_without_imputed
    FROM calls GROUP BY CUBE (call_month, language, disposition_code) HAVING count(*) > 0
"""

ROLLING_CONNECT_RATE = f"""{_HISTORY},
    calendar AS (
        SELECT CAST(unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM calls),
    daily AS (
        SELECT language, call_date, count(*) AS n, count(*) FILTER (call_outcome = 'connected') AS connected
        FROM calls GROUP BY ALL)
    SELECT l.language, date AS call_date,
           CAST(coalesce(sum(n) FILTER (d.call_date = date), 0) AS BIGINT) AS total_calls,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS calls_7d,
           CAST(coalesce(sum(connected), 0) AS BIGINT) AS connected_7d,
           sum(connected) / sum(n) AS connect_rate_7d
    FROM languages AS l
    JOIN calendar ON true
    LEFT JOIN daily AS d ON d.language = l.language AND d.call_date BETWEEN date - 6 AND date
    GROUP BY l.language, date
"""

SQL_OVER_CALLS = f"""{_HISTORY}
    SELECT is_weekend, disposition_code, count(*) AS total_calls, count(*) FILTER (retry_flag) AS retries,
           count(*) FILTER (call_duration_seconds > 300) AS long_calls, sum(call_duration_seconds) AS talk_seconds,
           100 * count(*) / (SELECT count(*) FROM calls) AS pct_of_total
    FROM calls GROUP BY 1, 2
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, CAST(row_number() OVER () AS INTEGER) AS line_no,
               nullif(CAST({key_column} AS VARCHAR), '') AS group_key, total_calls, {pct_column} AS pct
        FROM ({query})"""
    for name, key_column, pct_column, query in (
        (
            "connect_rate_by_language",
            "language",
            "connect_rate_pct",
            CONNECT_RATE_BY_LANGUAGE,
        ),
        ("top_callback_hours", "call_hour", "callback_rate_pct", TOP_CALLBACK_HOURS),
        ("duration_profile", "duration_bucket", "pct_of_total", DURATION_PROFILE),
        ("top_agents", "agent_id", "connect_rate_pct", TOP_AGENTS),
        (
            "daily_volume_trend",
            "call_date",
            "daily_connect_rate_pct",
            DAILY_VOLUME_TREND,
        ),
    )
)
