"""DuckDB SQL fragments shared by the other ``_sql`` modules.

They are simple reference implementations of the rules, with independent constants, and are not designed to scale.
"""

from collections.abc import Sequence

RECORD_FIELDS_SQL = """call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language,
    disposition_code, amount_promised, retry_flag"""

OUTCOMES = "'connected', 'no_answer', 'dropped', 'callback_requested'"
LANGUAGES = "'Hindi', 'English', 'Marathi'"
DISPOSITIONS = "'SALE', 'PROMISE_TO_PAY', 'NOT_INTERESTED', 'ESCALATED', 'HANGUP'"

UTC_OFFSET_INTERVAL = "INTERVAL 330 MINUTE"

ONE_RUN = "SELECT *, 0 AS delivery FROM raw_calls"
DAILY_RUNS = "SELECT *, batch_date AS delivery FROM raw_calls"

LATEST_BACKFILLS = """
    SELECT * FROM call_backfills
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY batch_date DESC, backfill_seq) = 1
"""


def seconds(start: str = "start_time", end: str = "end_time") -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def rounded_percent(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Return SQL for a percentage, rounded half up using integer arithmetic."""
    scale = 10**decimals
    return f"CAST(({200 * scale} * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) AS DOUBLE) / {scale}"


def enrichment_sql(source: str, *extra_columns: str) -> str:
    """Return a query that derives the sixteen enriched call columns from the ten record fields in ``source``."""
    return f"""
        SELECT {"".join(f"{name}, " for name in extra_columns)}call_id, agent_id, customer_phone,
               local_start AS start_time, local_end AS end_time, call_outcome, language, disposition_code,
               coalesce(amount, 0) AS amount_promised, retry_flag, length AS call_duration_seconds,
               CAST(hour(local_start) AS INTEGER) AS call_hour, CAST(local_start AS DATE) AS call_date,
               isodow(local_start) >= 6 AS is_weekend,
               CASE WHEN length < 60 THEN 'short' WHEN length <= 300 THEN 'medium' ELSE 'long' END
                   AS duration_bucket,
               amount IS NULL AS is_amount_imputed
        FROM (SELECT *, start_time + {UTC_OFFSET_INTERVAL} AS local_start, end_time + {UTC_OFFSET_INTERVAL} AS local_end,
                     {seconds()} AS length, amount_promised AS amount
              FROM {source})
    """


def json_type_name(value: str) -> str:
    """Return SQL for the JSON type name of a value."""
    return f"""CASE json_type({value}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type({value})) END"""


def _field_value(field: str) -> str:
    return f"contents[list_position(names, '{field}')]"


def _text(field: str) -> str:
    return f"json_extract_string({_field_value(field)}, '$')"


def strict_timestamp_sql(raw_value: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({raw_value}, '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%S') = {raw_value} AND {raw_value} >= '0001' THEN {parsed} END"


def _inferred_timestamp_sql(field: str, patterns: Sequence[str]) -> str:
    """Return SQL that parses a timestamp column with the pattern matching most values per batch (first on ties)."""
    raw_column = f"sent_{field}"
    parse_exprs = [
        (f"try_strptime({raw_column}, '{pattern}')", pattern) for pattern in patterns
    ]
    candidates = ", ".join(
        f"CASE WHEN strftime({parsed}, '{pattern}') = {raw_column} AND year({parsed}) > 0 THEN {parsed} END"
        for parsed, pattern in parse_exprs
    )
    return f"""[{candidates}][(
        SELECT place
        FROM (SELECT delivery AS voter, unnest([{candidates}]) AS time, unnest(range(1, {len(patterns) + 1})) AS place
              FROM parsed)
        WHERE voter = own.delivery GROUP BY place ORDER BY count(time) DESC, place LIMIT 1)] AS {field}"""


def validation_ctes(source_query: str, time_patterns: Sequence[str] = ()) -> str:
    """Return CTEs that parse and validate raw lines.

    ``records`` holds the parsed rows and their validation errors, and ``judged`` adds the rejection reason,
    including duplicates. ``sound`` holds the valid rows before deduplication, and ``loaded`` the accepted rows.
    """
    parsed_relation = "parsed"
    if time_patterns:
        timestamp_exprs = ", ".join(
            _inferred_timestamp_sql(field, time_patterns)
            for field in ("start_time", "end_time")
        )
        parsed_relation = f"(SELECT * REPLACE ({timestamp_exprs}) FROM parsed AS own)"
    return f"""
        documents AS (
            SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS document
            FROM ({source_query})),
        entries AS MATERIALIZED (
            SELECT *, list_reverse(json_keys(document)) AS names,
                   list_reverse(json_extract(document, '$.*')) AS contents
            FROM documents),
        parsed AS MATERIALIZED (
            SELECT *, document IS NOT NULL AS is_object,
                   {_text("call_id")} AS call_id,
                   {_text("agent_id")} AS agent_id,
                   {_text("customer_phone")} AS customer_phone,
                   {_text("start_time")} AS sent_start_time,
                   {_text("end_time")} AS sent_end_time,
                   {_text("call_outcome")} AS call_outcome,
                   {_text("language")} AS language,
                   {_text("disposition_code")} AS disposition_code,
                   {_text("amount_promised")} AS sent_amount_promised,
                   {_text("retry_flag")} AS sent_retry_flag,
                   {strict_timestamp_sql("sent_start_time")} AS start_time,
                   {strict_timestamp_sql("sent_end_time")} AS end_time,
                   CASE WHEN {json_type_name(_field_value("amount_promised"))} = 'number'
                          OR regexp_full_match(sent_amount_promised, '-?[0-9]+([.][0-9]+)?')
                        THEN CAST(sent_amount_promised AS DOUBLE) END AS amount_promised,
                   CASE WHEN json_type({_field_value("retry_flag")}) = 'BOOLEAN'
                        THEN sent_retry_flag = 'true' END AS retry_flag,
                   [name FOR name IN ['call_id', 'agent_id', 'customer_phone', 'start_time', 'end_time',
                                      'call_outcome', 'language', 'disposition_code', 'retry_flag']
                    IF NOT list_contains(names, name)] AS missing_keys
            FROM entries),
        records AS (
            SELECT *,
                   CASE WHEN NOT is_object THEN 'malformed_json'
                        WHEN len(missing_keys) > 0 THEN 'missing_field: ' || array_to_string(missing_keys, ', ')
                        WHEN retry_flag IS NULL THEN 'bad_type: retry_flag must be boolean'
                        WHEN (call_outcome IN ({OUTCOMES})) IS NOT TRUE
                            THEN 'bad_type: invalid call_outcome ''' || coalesce(call_outcome, 'None') || ''''
                        WHEN (language IN ({LANGUAGES})) IS NOT TRUE
                            THEN 'bad_type: invalid language ''' || coalesce(language, 'None') || ''''
                        WHEN (disposition_code IN ({DISPOSITIONS})) IS NOT TRUE
                            THEN 'bad_type: invalid disposition_code '''
                                 || coalesce(disposition_code, 'None') || ''''
                   END AS form_defect,
                   CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'malformed_timestamp'
                        WHEN end_time < start_time THEN 'negative_duration'
                   END AS time_defect,
                   coalesce(form_defect, time_defect) AS defect
            FROM {parsed_relation}),
        judged AS MATERIALIZED (
            SELECT *,
                   CASE WHEN form_defect IS NULL
                         AND ingest_seq > min(ingest_seq) OVER (PARTITION BY delivery, call_id, form_defect)
                        THEN 'duplicate: call_id ' || coalesce(call_id, 'None') || ' already seen'
                        ELSE defect
                   END AS rejection_reason
            FROM records),
        sound AS (SELECT * FROM records WHERE defect IS NULL),
        loaded AS (SELECT * FROM judged WHERE rejection_reason IS NULL)
    """
