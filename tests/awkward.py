"""Small synthetic source tables covering edge cases: ties, boundary values, nulls and one heavily skewed key."""

import json
import random
import re
from datetime import date, datetime, timedelta

from ringledger.schema import DISPOSITIONS, FIELDS, LANGUAGES, OUTCOMES
from tests.builders import ABSENT, DAY, call, line, record

# Local midnight before a Sunday on which daylight saving time starts in North America.
MIDNIGHT = datetime(2024, 3, 9, 18, 30)

IDS = [
    None,
    "",
    "c1",
    "C1 ",
    "None",
    "Ω",
    "\U0001f600",
    "Ａ",
    *(f"C{i}" for i in range(60)),
]
AGENTS = [None, "", "A1", "a1", "A1 ", "A2", 'A,"3"']
PHONES = [
    None,
    "",
    "0000000000",
    "0000000000",
    "0000000000",
    "0000000001",
    "0000000002",
    "+00 00",
    "0000000003\n",
]
SECONDS = [0, 0, 1, 59, 60, 300, 301, 1800, 3600, 86_400, 200_000]
AMOUNTS = [None, None, 0.0, -0.0, 0.01, 0.07, 1.15, -2.35, 12_345_678.9]

# Deliberately malformed values for the fields of a raw record.
BAD_VALUES = {
    "call_id": [7, ["C1"]],
    "customer_phone": [12345],
    "start_time": [
        "2024-02-30T10:00:00",
        "2024-03-09 10:00:00",
        " 2024-03-09T10:00:00Z",
        "2024-03-09",
        1700000000,
    ],
    "end_time": [
        "2020-01-01T00:00:00",
        "2024-03-20T24:00:00",
        "2024-03-20 10:00:00Z",
        "0000-01-01T00:00:00",
    ],
    "call_outcome": ["CONNECTED", " dropped ", "connected\n", True, ["other"]],
    "language": ["hindi", "Tamil", "Engliſh", 1],
    "disposition_code": ["sale", "100%s", "it's", {"code": 1}],
    "amount_promised": ["12.50", "1e3", "n/a", False, 12],
    "retry_flag": ["true", " false ", "TRUE", "1", 1, 0, 2],
}


def build_edge_case_tables():
    """Return rows for every source table, keyed by table name."""
    rng = random.Random(7)
    return {
        "call_history": [
            _random_call(rng, call_id)
            for call_id in [*IDS[1:], *(f"H{n}" for n in range(240))]
        ],
        "call_backfills": [
            _random_backfill(rng, backfill_seq) for backfill_seq in range(-100, 200)
        ],
        "raw_calls": [_line(rng, ingest_seq) for ingest_seq in range(-300, 900, 3)],
        "call_files": [
            _random_file(rng, file_id)
            for file_id in (-(2**63), *range(-11, 12), 2**63 - 1)
        ],
        "call_events": _random_events(rng),
        "agent_shifts": [_shift(rng, shift_id) for shift_id in range(25)],
        "partner_calls": [
            _random_partner_line(rng, ingest_seq) for ingest_seq in range(300)
        ],
        "ingestion_log": [
            {
                "id": 41,
                "run_timestamp": "earlier",
                "records_processed": 3,
                "records_rejected": 1,
                "records_loaded": 2,
            }
        ],
    }


def _random_timestamp(rng):
    half_hours = rng.choice([0, 1, 2, 4, 5, 16, 17, 47]) + 48 * rng.choice(
        [-15, 0, 0, 1, 2, 9]
    )
    return MIDNIGHT + timedelta(
        minutes=30 * half_hours, seconds=rng.choice([0, 0, 0, -1, 1])
    )


def _skewed_call_id(rng):
    return "C0" if rng.random() < 1 / 3 else rng.choice([*IDS, "N1", "N2", "N3"])


def _random_call(rng, call_id):
    return call(
        call_id,
        _random_timestamp(rng),
        rng.choice(SECONDS),
        agent_id=rng.choice(AGENTS),
        customer_phone=rng.choice(PHONES),
        call_outcome=rng.choice(OUTCOMES),
        language=rng.choice(LANGUAGES),
        disposition_code=rng.choice(DISPOSITIONS),
        amount_promised=rng.choice(AMOUNTS),
        retry_flag=rng.random() < 0.6,
    )


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _random_backfill(rng, backfill_seq):
    row = _random_call(rng, _skewed_call_id(rng))
    row["end_time"] += timedelta(seconds=rng.choice([0, 0, 0.5, -0.000001]))
    row["language"] = rng.choice([*LANGUAGES * 5, "", "hindi"])
    return {
        **_inject_nulls(rng, row),
        "backfill_seq": backfill_seq,
        "batch_date": DAY + timedelta(rng.randrange(3)),
    }


def _record(rng):
    fields = _random_call(rng, _skewed_call_id(rng))
    fields["amount_promised"] = rng.choice(AMOUNTS[:-1])
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
        field = rng.choice(FIELDS)
        fields[field] = rng.choice([ABSENT, None, *BAD_VALUES.get(field, [])])
    return record(**fields)


def _line(rng, ingest_seq):
    text = _record(rng)
    malformed = [
        None,
        "",
        "null",
        "{}",
        f"[{text}]",
        text[:-9],
        text[:-1] + ', "retry_flag": true, "x": {"y": 1}}',
    ]
    return line(
        ingest_seq,
        rng.choice(malformed) if rng.random() < 0.1 else text,
        emitter=rng.choice([None, "", "E1", "E1"]),
        batch_date=DAY + timedelta(rng.choice([0, 1, 5])),
        received_at=_random_timestamp(rng) + timedelta(microseconds=rng.randrange(2)),
    )


def _random_partner_line(rng, ingest_seq):
    """Build a partner row, usually in its batch's timestamp format. Most dates have an ambiguous day/month order."""
    row = _line(rng, ingest_seq)
    formats = [r"\3/\2/\1 \4", r"\1-\2-\3T\4.250", r"\1/\2/\3 \4"]
    ts_format = (
        rng.choice(formats)
        if rng.random() < 0.1
        else formats[row["batch_date"].day % 3]
    )
    return {
        **row,
        "payload": row["payload"]
        and re.sub(r"(\d{4})-(..)-(..)T(..:..:..)", ts_format, row["payload"]),
    }


def _random_file(rng, file_id):
    elements = [
        *(_record(rng) for _ in range(rng.randrange(12))),
        "null",
        "7",
        json.dumps(record()),
    ]
    content = "[\n" + ",\n".join(rng.sample(elements, len(elements) - 2)) + "\n]"
    edge_cases = {
        1: None,
        2: " ",
        3: "[]",
        4: content[:-3],
        5: record(),
        6: content + "]",
    }
    return {
        "file_id": file_id,
        "file_name": "same",
        "landed_at": MIDNIGHT,
        "content": edge_cases.get(file_id, content),
    }


def _random_events(rng):
    events = []
    for event_id in range(-50, 550):
        event_time = _random_timestamp(rng)
        fields = {
            **_random_call(rng, _skewed_call_id(rng)),
            "event_type": rng.choice(
                ["started", "started", "ended", "ended", "ended", "ENDED"]
            ),
            "event_time": event_time,
            "agent_id": rng.choice(["A1", "A1", "A1", ""]),
            "call_outcome": rng.choice(["dropped", "dropped", *OUTCOMES]),
        }
        delay = timedelta(seconds=rng.choice([-5, 0, 600, 600.000001, 400_000]))
        events.append(
            {
                **_inject_nulls(rng, fields),
                "event_id": event_id,
                "received_at": event_time + delay,
            }
        )
    return [*events, *rng.choices(events, k=60), *[events[0]] * 300]


def _shift(rng, shift_id):
    valid_from = date(2024, 3, 8) + timedelta(rng.randrange(4))
    return {
        "shift_id": shift_id,
        "agent_id": rng.choice(["A1", "A2", "", "idle"]),
        "shift_name": rng.choice(["day", "night"]),
        "valid_from": valid_from,
        "valid_to": rng.choice(
            [None, valid_from, valid_from + timedelta(1), valid_from - timedelta(1)]
        ),
        "start_hour": rng.choice([0, 1, 8, 23]),
        "length_hours": rng.choice([1, 2, 9, 24]),
    }
