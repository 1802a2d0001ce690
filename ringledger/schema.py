"""Call record schema: fields, allowed values and derived columns.

A raw record is *well-formed* if it is a JSON object with every required key, a boolean
``retry_flag`` and allowed values in its categorical fields. It is *valid* if, in addition, both
timestamps parse and the end time is not before the start time.
"""

from collections.abc import Mapping
from datetime import timedelta

RECORD_COLUMNS = {
    "call_id": "string",
    "agent_id": "string",
    "customer_phone": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "call_outcome": "string",
    "language": "string",
    "disposition_code": "string",
    "amount_promised": "double",
    "retry_flag": "boolean",
}

CALL_COLUMNS = {
    **RECORD_COLUMNS,
    "call_duration_seconds": "double",
    "call_hour": "int",
    "call_date": "date",
    "is_weekend": "boolean",
    "duration_bucket": "string",
    "is_amount_imputed": "boolean",
}

FIELDS = tuple(RECORD_COLUMNS)
REQUIRED_FIELDS = tuple(field for field in FIELDS if field != "amount_promised")
NON_KEY_FIELDS = tuple(field for field in FIELDS if field != "call_id")
TIME_FIELDS = ("start_time", "end_time")

# Allowed values for the three categorical fields. Matching is case- and whitespace-sensitive.
OUTCOMES = ("connected", "no_answer", "dropped", "callback_requested")
LANGUAGES = ("Hindi", "English", "Marathi")
DISPOSITIONS = ("SALE", "PROMISE_TO_PAY", "NOT_INTERESTED", "ESCALATED", "HANGUP")
ALLOWED_VALUES = {
    "call_outcome": OUTCOMES,
    "language": LANGUAGES,
    "disposition_code": DISPOSITIONS,
}

# Emitters send UTC timestamps; shifts and reports use local time.
UTC_OFFSET = timedelta(hours=5, minutes=30)

# Duration bucket labels, and the inclusive bounds of the "medium" bucket in seconds.
DURATION_BUCKETS = ("short", "medium", "long")
MEDIUM_SECONDS = (60, 300)


def ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
