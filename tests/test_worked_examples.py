"""Check queries against hand-computed results on small synthetic inputs covering ties, nulls and boundaries.

``NOON`` is 17:30 local time on Wednesday, 3 January 2024.
"""

from datetime import date, datetime, timedelta

import pytest

from ringledger.plans import feed, loads, operations, quality, reports
from tests.builders import ABSENT, DAY, at, call, line, record, write_tables
from tests.comparison import in_any_order, collect_rows

SECONDS_PER_DAY = 86_400
SECONDS_TO_MIDNIGHT = 6 * 3600 + 1800
NEXT_DAY = DAY + timedelta(1)
WEDNESDAY = date(2024, 1, 3)
THURSDAY = date(2024, 1, 4)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and compare the rows matching ``where`` to ``expected``, ignoring order."""

    def assert_query_result(query, expected, where="true", columns=(), **tables):
        result = query(spark, write_tables(tmp_path, **tables)).filter(where)
        assert in_any_order(collect_rows(result, *columns)) == in_any_order(expected)

    return assert_query_result


def lines(*payloads, first=0, **overrides):
    return [
        line(ingest_seq, payload, **overrides)
        for ingest_seq, payload in enumerate(payloads, first)
    ]


def build_customer_call(call_id, phone, start, seconds=0, **overrides):
    return call(call_id, at(start), seconds, customer_phone=phone, **overrides)


def test_callback_sla(check):
    callback = {"call_outcome": "callback_requested"}
    calls = [
        *[
            build_customer_call("A", "1", 0, 10, **callback),
            build_customer_call("A0", "1", 10),
        ],
        *[
            build_customer_call("A2", "1", 10 + SECONDS_PER_DAY),
            build_customer_call("A1", "1", 10 + SECONDS_PER_DAY),
        ],
        *[
            build_customer_call("B", "", 0, **callback),
            build_customer_call("B1", "", SECONDS_PER_DAY + 1),
        ],
        *[
            build_customer_call("C", "3", 9, **callback),
            build_customer_call("D", "4", 10, **callback),
            build_customer_call("E", None, 0, **callback),
        ],
    ]
    expected = [
        ("A", "1", "A1", 86_400.0, "met"),
        ("B", "", "B1", 86_401.0, "late"),
        ("C", "3", None, None, "missed"),
        ("D", "4", None, None, "open"),
    ]
    check(operations.callback_sla, expected, call_history=calls)


def test_retry_chains(check):
    calls = [
        build_customer_call(
            "A", "1", 0, 500, retry_flag=True, call_outcome="no_answer"
        ),
        build_customer_call("B", "1", 0, 10, retry_flag=True),
        build_customer_call("C", "1", 100, 10, retry_flag=True, call_outcome="dropped"),
        build_customer_call("D", "1", 100, 5, call_outcome="no_answer"),
        build_customer_call("E", None, 0),
    ]
    expected = [
        ("A", "1", 3, 2, "dropped", 500.0),
        ("D", "1", 1, None, "no_answer", 5.0),
    ]
    check(operations.retry_chains, expected, call_history=calls)


def test_shift_attribution(check):
    night_shift = {
        "agent_id": "A1",
        "shift_name": "night",
        "valid_from": WEDNESDAY,
        "valid_to": WEDNESDAY,
    }
    hours = {3: (22, 4), 2: (22, 4), 9: (23, 1)}
    shifts = [
        {
            **night_shift,
            "shift_id": shift_id,
            "start_hour": start,
            "length_hours": length,
        }
        for shift_id, (start, length) in hours.items()
    ]
    offsets = {"early": -7201, "first": -7200, "inner": -1, "last": 7199, "over": 7200}
    calls = [
        call(call_id, at(SECONDS_TO_MIDNIGHT + offset))
        for call_id, offset in offsets.items()
    ]
    expected = [
        ("early", "A1", None, None, None),
        ("first", "A1", 2, "night", WEDNESDAY),
        ("inner", "A1", 9, "night", WEDNESDAY),
        ("last", "A1", 2, "night", WEDNESDAY),
        ("over", "A1", None, None, None),
        ("nobody", None, None, None, None),
    ]
    calls.append(call("nobody", at(SECONDS_TO_MIDNIGHT), agent_id=None))
    check(
        operations.shift_attribution, expected, call_history=calls, agent_shifts=shifts
    )


def test_peak_concurrent_calls(check):
    intervals = [(0, 10), (10, 10), (5, 0), (15, SECONDS_TO_MIDNIGHT), (30, 10)]
    calls = [call(str(start), at(start), seconds) for start, seconds in intervals]
    expected = [
        (WEDNESDAY, 2, datetime(2024, 1, 3, 17, 30, 15)),
        (THURSDAY, 1, datetime(2024, 1, 4)),
    ]
    check(operations.peak_concurrent_calls, expected, call_history=calls)


def test_staffing_per_hour(check):
    # Erlang B blocking: at 0.5 erlangs, 1.27% with 3 lines and 0.16% with 4; at 1, 1.54% with 4 and 0.31% with 5.
    calls = [
        call("A", seconds=5400),
        call("B", seconds=0),
        call("C", seconds=0, language="English"),
    ]
    expected = [
        ("Hindi", datetime(2024, 1, 3, 17), 1, 1800.0, 4),
        ("Hindi", datetime(2024, 1, 3, 18), 1, 3600.0, 5),
    ]
    check(operations.staffing_per_hour, expected, call_history=calls)


def test_duration_percentiles(check):
    calls = [
        call(str(index), seconds=seconds)
        for index, seconds in enumerate([0, 0, 3, 4, 5, 6, 6, 8, 9, 10**5])
    ]
    expected = [
        ("Hindi", "connected", 10, 5.0, 9.0, 1e5, 1e5),
        ("Hindi", "dropped", 1, 7.0, 7.0, 7.0, 7.0),
    ]
    calls.append(call("X", seconds=7, call_outcome="dropped"))
    check(operations.duration_percentiles, expected, call_history=calls)


def test_agent_weekly_scorecard(check):
    monday = SECONDS_TO_MIDNIGHT + 4 * SECONDS_PER_DAY
    promise = {"disposition_code": "PROMISE_TO_PAY"}
    calls = [
        call("A", at(monday - 1), 10, amount_promised=-2.5, **promise),
        call("B", seconds=20, call_outcome="dropped", amount_promised=None, **promise),
        call("C", agent_id=None),
        *[call("D", at(monday)), call("E", at(monday), agent_id="A2")],
        call("F", at(monday + 7 * SECONDS_PER_DAY), agent_id=None),
    ]
    expected = [
        ("A1", date(2024, 1, 1), 2, 0.5, 15.0, -2.5, 1, None),
        (None, date(2024, 1, 1), 1, 1.0, 100.0, 0.0, 2, None),
        ("A1", date(2024, 1, 8), 1, 1.0, 100.0, 0.0, 1, -1),
        ("A2", date(2024, 1, 8), 1, 1.0, 100.0, 0.0, 1, None),
        (None, date(2024, 1, 15), 1, 1.0, 100.0, 0.0, 1, None),
    ]
    check(operations.agent_weekly_scorecard, expected, call_history=calls)


def test_customer_contact_summary(check):
    promise = {"disposition_code": "PROMISE_TO_PAY"}
    calls = [
        build_customer_call("A", "1", 0, **promise),
        build_customer_call(
            "B", "1", 5, agent_id=None, amount_promised=None, **promise
        ),
        build_customer_call("C", "1", 5, agent_id="a1", call_outcome="dropped"),
        *[
            build_customer_call("D", "", 0, agent_id=None),
            build_customer_call("E", None, 0),
        ],
    ]
    expected = [
        ("1", 3, 2, 2, at(0), at(5), "dropped", "B", None),
        ("", 1, 1, 0, at(0), at(0), "connected", None, None),
    ]
    check(operations.customer_contact_summary, expected, call_history=calls)


def test_approx_most_dialled_phones(check):
    phones = [*[None] * 500, *["hot"] * 95, *[""] * 5, *map(str, range(1900))]
    calls = [
        build_customer_call(str(index), phone, 0) for index, phone in enumerate(phones)
    ]
    check(
        operations.approx_most_dialled_phones,
        [("hot", 95), ("", 5)],
        call_history=calls,
    )


def test_promised_amounts_cube(check):
    february = at(SECONDS_TO_MIDNIGHT + 28 * SECONDS_PER_DAY)
    calls = [
        call("A", amount_promised=-3.0),
        call("B", amount_promised=0.0),
        call("C", february, amount_promised=None),
    ]
    metrics_by_month = {
        "2024-01": (2, 0, 1, -3.0, -1.5, -1.5),
        "2024-02": (1, 1, 0, 0.0, 0.0, None),
        None: (3, 1, 1, -3.0, -1.0, -1.5),
    }
    expected = [
        (month, language, disposition, *metrics)
        for month, metrics in metrics_by_month.items()
        for language in ("Hindi", None)
        for disposition in ("SALE", None)
    ]
    check(reports.promised_amounts_cube, expected, call_history=calls)


def test_rolling_connect_rate(check):
    calls = [
        call("A"),
        call("B", call_outcome="dropped"),
        call("C", at(7 * SECONDS_PER_DAY), language="English"),
    ]
    expected = [
        ("Hindi", WEDNESDAY, 2, 2, 1, 0.5),
        *[("Hindi", date(2024, 1, day), 0, 2, 1, 0.5) for day in range(4, 10)],
        ("Hindi", date(2024, 1, 10), 0, 0, 0, None),
        *[("English", date(2024, 1, day), 0, 0, 0, None) for day in range(3, 10)],
        ("English", date(2024, 1, 10), 1, 1, 1, 1.0),
    ]
    check(reports.rolling_connect_rate, expected, call_history=calls)


def test_run_summary(check):
    first_occurrences = [
        record("A"),
        record("B", amount_promised=None),
        record(None, seconds=-1),
    ]
    batch = lines(
        *first_occurrences,
        record("A", amount_promised=-1),
        record(None, amount_promised="4"),
        None,
    )
    expected = [(DAY, 6, 4, 2, 2, 1, 10.5, 3.0), (NEXT_DAY, 1, 0, 1, 0, 0, 10.5, 0.0)]
    check(
        feed.run_summary,
        expected,
        raw_calls=[*batch, line(9, record("A"), batch_date=NEXT_DAY)],
    )


def test_emitter_fault_spikes(check):
    fault_counts = {
        (None, DAY): (3, 10),
        (None, NEXT_DAY): (1, 10),
        ("E", DAY): (2, 10),
        ("E", NEXT_DAY): (1, 10),
    }
    fault_counts |= {
        ("few", DAY): (9, 9),
        ("few", NEXT_DAY): (0, 1),
        ("once", DAY): (10, 10),
    }
    rows = []
    for (emitter, day), (invalid, total) in fault_counts.items():
        rows += lines(
            *["{"] * invalid,
            *[record()] * (total - invalid),
            first=len(rows),
            emitter=emitter,
            batch_date=day,
        )
    expected = [
        *[(None, DAY, 10, 3, 0.3, 0.1, True), (None, NEXT_DAY, 10, 1, 0.1, 0.3, False)],
        *[("E", DAY, 10, 2, 0.2, 0.1, False), ("E", NEXT_DAY, 10, 1, 0.1, 0.2, False)],
        *[
            ("few", DAY, 9, 9, 1.0, 0.0, False),
            ("few", NEXT_DAY, 1, 0, 0.0, 1.0, False),
        ],
        ("once", DAY, 10, 10, 1.0, None, False),
    ]
    check(feed.emitter_fault_spikes, expected, raw_calls=rows)


def test_field_profile(check):
    rows = lines(
        '{"call_id": 1, "call_id": "1", "x": {"y": 1}}',
        '{"call_id": null}',
        "{}",
        "[]",
        None,
    )
    expected = [
        ("call_id", "string", 2, 50.0, 1, DAY, NEXT_DAY, True),
        ("call_id", "null", 1, 25.0, 1, DAY, DAY, True),
        ("x", "object", 1, 25.0, 1, DAY, DAY, False),
    ]
    rows.append(line(9, '{"call_id": ""}', emitter=None, batch_date=NEXT_DAY))
    check(feed.field_profile, expected, raw_calls=rows)


def test_duplicate_conflicts(check):
    rows = lines(
        *[
            record("A"),
            record("A", amount_promised="10.50", note="x"),
            record("A", seconds=-1),
            record("B"),
        ],
        *[record(None, amount_promised=None), record(None, amount_promised=ABSENT)],
    )
    rows.append(
        line(9, record(None, amount_promised=0, agent_id=None), batch_date=NEXT_DAY)
    )
    expected = [("A", 2, 1, 1, None), (None, 3, 2, 2, "agent_id, amount_promised")]
    check(feed.duplicate_conflicts, expected, raw_calls=rows)


def test_calls_lost_in_dedup(check):
    rows = lines(
        *[
            record("A", end_time=None),
            record("A", seconds=-1),
            record("A"),
            record("A"),
        ],
        *[
            record(None, seconds=-1),
            record(None),
            record("B", retry_flag=1),
            record("B"),
            record("C", seconds=-1),
        ],
    )
    expected = [
        ("A", 0, "malformed_timestamp", 2, 2),
        (None, 4, "negative_duration", 5, 1),
    ]
    check(feed.calls_lost_to_bad_first_copy, expected, raw_calls=rows)


def test_late_arrival_profile(check):
    rows = lines(
        record(),
        record(start=at(SECONDS_TO_MIDNIGHT), seconds=0),
        batch_date=WEDNESDAY,
        received_at=at(100.5),
    )
    rows += lines(
        record(),
        record(),
        record(seconds=40),
        record(seconds=-1),
        first=2,
        batch_date=THURSDAY,
    )
    expected = [
        (WEDNESDAY, WEDNESDAY, 0, 1, 0.5, 25.0),
        (THURSDAY, WEDNESDAY, 1, 3, -40.0, 100.0),
        (WEDNESDAY, THURSDAY, -1, 1, -23_299.5, 100.0),
    ]
    check(feed.late_arrival_profile, expected, raw_calls=rows)


def test_dedup_keep_latest(check):
    later_record = record("A", start=at(1), amount_promised=ABSENT)
    invalid_record = record("A", start=at(2), seconds=-1)
    rows = lines(
        record("A"),
        later_record,
        record("A", start=at(1)),
        invalid_record,
        record(None),
        record(None),
    )
    selected_columns = [
        "call_id",
        "start_time",
        "amount_promised",
        "ingest_seq",
        "copies",
    ]
    expected = [("A", at(1), None, 1, 3), (None, at(0), 10.5, 4, 2)]
    check(quality.dedup_keep_latest, expected, columns=selected_columns, raw_calls=rows)


def test_check_types_and_domains(check):
    rows = lines(
        '{"retry_flag": "true", "call_outcome": null, "language": 1e2}',
        '{"language": "Hind\\u0069"}',
        "[]",
    )
    expected = [
        (0, "retry_flag", "string", "bad_type: retry_flag must be boolean"),
        (0, "call_outcome", "null", "bad_type: invalid call_outcome 'None'"),
        (0, "language", "number", "bad_type: invalid language '1e2'"),
    ]
    check(quality.check_types_and_domains, expected, raw_calls=rows)


def build_backfill_rows(*calls):
    return [
        {"batch_date": DAY, "backfill_seq": backfill_seq, **row}
        for backfill_seq, row in enumerate(calls)
    ]


def test_backfill_changes(check):
    rows = build_backfill_rows(
        *[call("A", agent_id="older"), call("A", batch_date=NEXT_DAY)],
        call("A", agent_id="second", batch_date=NEXT_DAY),
        *[
            call("B", at(SECONDS_TO_MIDNIGHT), amount_promised=0.0),
            call(None, start_time=None),
        ],
    )
    expected = [
        ("A", "unchanged", None, WEDNESDAY, WEDNESDAY),
        ("B", "updated", "start_time, end_time, amount_promised", WEDNESDAY, THURSDAY),
        (None, "inserted", None, None, None),
    ]
    history = [call("A"), call("B", amount_promised=None), call("C")]
    check(loads.backfill_changes, expected, call_history=history, call_backfills=rows)


def test_table_quality_tests(check):
    rows = build_backfill_rows(
        *[call("A", seconds=0), call("A", seconds=-1, language="")],
        *[
            call(None, agent_id="a1"),
            call(None, agent_id=None, language=None, end_time=None),
        ],
    )
    expected = [
        *[
            ("not_null", column, 1, False)
            for column in ("agent_id", "language", "end_time")
        ],
        *[
            ("not_null", "call_id", 2, False),
            ("unique", "call_id", 2, False),
            ("relationship", "agent_id", 1, False),
        ],
        *[
            ("accepted_values", "language", 1, False),
            ("not_before_start", "end_time", 1, False),
        ],
    ]
    shifts = [{"agent_id": "A1"}] * 2
    check(
        quality.table_quality_tests,
        expected,
        "NOT passed",
        call_backfills=rows,
        agent_shifts=shifts,
    )
