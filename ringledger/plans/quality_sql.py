"""DuckDB SQL equivalents of the ``quality`` queries."""

from ringledger.plans.inputs_sql import (
    DISPOSITIONS,
    LANGUAGES,
    ONE_RUN,
    OUTCOMES,
    RECORD_FIELDS_SQL,
    json_type_name,
    validation_ctes,
    seconds,
)

_FEED = f"WITH {validation_ctes(ONE_RUN)}"

EXTRACT_FIELDS = (
    f"{_FEED} SELECT ingest_seq, is_object, {RECORD_FIELDS_SQL} FROM records"
)

VALIDATE_CASCADE = f"{_FEED} SELECT ingest_seq, call_id, rejection_reason FROM judged"

CHECK_REQUIRED_KEYS = f"""{_FEED}
    SELECT ingest_seq, CAST(len(missing_keys) AS INTEGER) AS missing_count, defect AS rejection_reason
    FROM records WHERE defect LIKE 'missing_field%'
"""

CHECK_TYPES_AND_DOMAINS = f"""{_FEED},
    sent AS (
        SELECT ingest_seq, field_name, contents[list_position(names, field_name)] AS content,
               json_extract_string(content, '$') AS text
        FROM records, unnest(['retry_flag', 'call_outcome', 'language', 'disposition_code']) AS f(field_name)
        WHERE list_contains(names, field_name))
    SELECT ingest_seq, field_name, {json_type_name("content")} AS json_type,
           CASE field_name WHEN 'retry_flag' THEN 'bad_type: retry_flag must be boolean'
                ELSE 'bad_type: invalid ' || field_name || ' ''' || coalesce(text, 'None') || ''''
           END AS rejection_reason
    FROM sent
    WHERE CASE field_name WHEN 'retry_flag' THEN json_type(content) = 'BOOLEAN'
                          WHEN 'call_outcome' THEN text IN ({OUTCOMES})
                          WHEN 'language' THEN text IN ({LANGUAGES})
                          ELSE text IN ({DISPOSITIONS}) END IS NOT TRUE
"""

CHECK_JSON_TYPE = f"{CHECK_TYPES_AND_DOMAINS} AND field_name = 'retry_flag'"
CHECK_OUTCOME_DOMAIN = f"{CHECK_TYPES_AND_DOMAINS} AND field_name = 'call_outcome'"
CHECK_LANGUAGE_DOMAIN = f"{CHECK_TYPES_AND_DOMAINS} AND field_name = 'language'"
CHECK_DISPOSITION_DOMAIN = (
    f"{CHECK_TYPES_AND_DOMAINS} AND field_name = 'disposition_code'"
)

CHECK_CALL_TIMES = f"""{_FEED}
    SELECT ingest_seq, start_time, end_time, {seconds()} AS call_duration_seconds, time_defect AS rejection_reason
    FROM records WHERE is_object
"""

PARSE_TIMESTAMPS = f"""{_FEED}
    SELECT ingest_seq, sent_start_time, sent_end_time, start_time, end_time FROM records WHERE is_object
"""

REJECT_BAD_TIMESTAMPS = f"""{_FEED}
    SELECT ingest_seq, call_id, sent_start_time, sent_end_time, time_defect AS rejection_reason
    FROM records WHERE is_object AND time_defect = 'malformed_timestamp'
"""

REJECT_NEGATIVE_DURATION = f"""{_FEED}
    SELECT ingest_seq, call_id, {seconds()} AS call_duration_seconds, time_defect AS rejection_reason
    FROM records WHERE time_defect = 'negative_duration'
"""

DEDUP_KEEP_FIRST = f"""{_FEED}
    SELECT ingest_seq, call_id, row_number() OVER copies AS copy_number,
           min(ingest_seq) OVER copies AS kept_seq, copy_number > 1 AS is_duplicate
    FROM records WHERE form_defect IS NULL
    WINDOW copies AS (PARTITION BY call_id ORDER BY ingest_seq)
"""

DEDUP_KEEP_LATEST = f"""{_FEED}
    SELECT {RECORD_FIELDS_SQL}, ingest_seq, count(*) OVER (PARTITION BY call_id) AS copies
    FROM sound
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY start_time DESC, ingest_seq) = 1
"""

VALIDATE_TYPED_ROWS = f"""
    WITH checked AS (
        SELECT *,
               concat_ws(', ',
                   if(call_id IS NULL, 'call_id', NULL), if(agent_id IS NULL, 'agent_id', NULL),
                   if(customer_phone IS NULL, 'customer_phone', NULL), if(start_time IS NULL, 'start_time', NULL),
                   if(end_time IS NULL, 'end_time', NULL), if(call_outcome IS NULL, 'call_outcome', NULL),
                   if(language IS NULL, 'language', NULL), if(disposition_code IS NULL, 'disposition_code', NULL),
                   if(retry_flag IS NULL, 'retry_flag', NULL)) AS missing,
               CASE WHEN missing <> '' THEN 'missing_field: ' || missing
                    WHEN call_outcome NOT IN ({OUTCOMES})
                        THEN 'bad_type: invalid call_outcome ''' || call_outcome || ''''
                    WHEN language NOT IN ({LANGUAGES}) THEN 'bad_type: invalid language ''' || language || ''''
                    WHEN disposition_code NOT IN ({DISPOSITIONS})
                        THEN 'bad_type: invalid disposition_code ''' || disposition_code || ''''
                    WHEN end_time < start_time THEN 'negative_duration'
                    WHEN NOT regexp_full_match(customer_phone, '[0-9]{{10}}') THEN 'bad_phone'
                    WHEN amount_promised < 0 THEN 'negative_amount'
               END AS defect
        FROM call_backfills)
    SELECT backfill_seq,
           CASE WHEN defect IS NOT NULL THEN defect
                WHEN backfill_seq > min(backfill_seq) OVER (PARTITION BY batch_date, call_id, defect)
                    THEN 'duplicate: call_id ' || call_id || ' already seen'
           END AS rejection_reason
    FROM checked
"""

TABLE_QUALITY_TESTS = f"""
    WITH marked AS (
        SELECT *, count(call_id) OVER (PARTITION BY call_id) > 1 AS is_repeated,
               agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agent_shifts) AS is_stranger
        FROM call_backfills),
    results AS (
        SELECT unnest([
            ('not_null', 'call_id', count(*) - count(call_id)),
            ('not_null', 'agent_id', count(*) - count(agent_id)),
            ('not_null', 'customer_phone', count(*) - count(customer_phone)),
            ('not_null', 'start_time', count(*) - count(start_time)),
            ('not_null', 'end_time', count(*) - count(end_time)),
            ('not_null', 'call_outcome', count(*) - count(call_outcome)),
            ('not_null', 'language', count(*) - count(language)),
            ('not_null', 'disposition_code', count(*) - count(disposition_code)),
            ('not_null', 'retry_flag', count(*) - count(retry_flag)),
            ('unique', 'call_id', count(*) FILTER (is_repeated)),
            ('accepted_values', 'call_outcome', count(*) FILTER (call_outcome NOT IN ({OUTCOMES}))),
            ('accepted_values', 'language', count(*) FILTER (language NOT IN ({LANGUAGES}))),
            ('accepted_values', 'disposition_code', count(*) FILTER (disposition_code NOT IN ({DISPOSITIONS}))),
            ('relationship', 'agent_id', count(*) FILTER (is_stranger)),
            ('not_before_start', 'end_time', count(*) FILTER (end_time < start_time))
        ]) AS result
        FROM marked)
    SELECT result[1] AS test_name, result[2] AS column_name, result[3] AS failing_rows, result[3] = 0 AS passed
    FROM results
"""

REJECT_LOG = f"""{_FEED}
    SELECT ingest_seq, call_id, agent_id, customer_phone, sent_start_time AS start_time,
           sent_end_time AS end_time, call_outcome, language, disposition_code,
           sent_amount_promised AS amount_promised, sent_retry_flag AS retry_flag, rejection_reason,
           CASE rejection_reason WHEN 'negative_duration' THEN {seconds("j.start_time", "j.end_time")} END
               AS call_duration_seconds
    FROM judged AS j WHERE rejection_reason IS NOT NULL
    ORDER BY rejection_reason = 'negative_duration', rejection_reason = 'malformed_timestamp', ingest_seq
"""

REJECT_LOG_CSV = f"""
    SELECT ingest_seq, nullif(COLUMNS(* EXCLUDE (ingest_seq, call_duration_seconds)), ''), call_duration_seconds
    FROM ({REJECT_LOG})
"""
