"""Test raw record parsing. All malformed JSON here is synthetic."""

import json
import random

from ringledger.operators.json_values import explode_arrays
from ringledger.operators.records import parse_records
from ringledger.schema import REQUIRED_FIELDS
from tests.builders import ABSENT, columns, feed, record
from tests.comparison import collect_column, collect_rows


def parsed(spark, field, payloads):
    return dict(
        zip(
            payloads,
            collect_column(parse_records(feed(spark, payloads)), field),
            strict=True,
        )
    )


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def corrupt_text(text, rng):
    for _ in range(rng.choice([1, 1, 2, 3])):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *"\"'\\{}[],: \t0.eE-x/"])
            + text[offset + rng.randrange(3) :]
        )
    return text


def test_is_object_requires_exactly_one_strict_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1} ',
        '{"a": {"b": 1, "b": 2}}',
        '{"_error": 1, "_values": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        "{},",
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"call_id": "a\t, "b": 1}',
    ]
    invalid += [
        '{}],"more":[',
        '{}],"errors":[{"a":1}',
        '{},{}],"more":[{}',
        '{}],"_values":[{}',
        "{},null]}",
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert parsed(spark, "is_object", list(expected)) == expected


def test_fuzzed_lines_match_python_json_parser(spark):
    rng = random.Random(1)
    payloads = [
        corrupt_text(record(extra={"list": [1.5, "a\\b"]}), rng) for _ in range(20_000)
    ]
    actual = collect_rows(
        parse_records(feed(spark, payloads)),
        "payload",
        "is_object",
        "missing_keys",
        "retry_flag",
    )
    for payload, is_object, missing_keys, retry_flag in actual:
        value = strict_loads(payload)
        assert is_object == isinstance(value, dict), payload
        if is_object:
            assert (missing_keys or []) == [
                key for key in REQUIRED_FIELDS if key not in value
            ], payload
            assert retry_flag is (
                value["retry_flag"]
                if isinstance(value.get("retry_flag"), bool)
                else None
            ), payload


def test_fuzzed_arrays_match_python_json_parser(spark):
    rng = random.Random(2)
    valid_json = json.dumps(
        [{"a": None, "b": '" x'}, '{"a": 1}', None, 1.5, True, [""]], indent=1
    )
    contents = [corrupt_text(valid_json, rng) for _ in range(10_000)]
    documents_df = columns(spark, number=range(len(contents)), content=contents)
    actual = [[] for _ in contents]
    for doc_id, index, payload in collect_rows(
        explode_arrays(documents_df, "content"), "number", "record_index", "payload"
    ):
        actual[doc_id] = None if index < 0 else [*actual[doc_id], json.loads(payload)]
    for content, elements in zip(contents, actual, strict=True):
        value = strict_loads(content)
        assert elements == (value if isinstance(value, list) else None), content


def test_string_field_uses_last_top_level_value_of_exact_key(spark):
    expected = {
        '{"call_id": " a\\u0062\\n"}': " ab\n",
        '{"\\u0063all_id": 12}': "12",
        '{"call_id": [1, {"z": null, "a": true}]}': '[1,{"z":null,"a":true}]',
        '{"call_id": "first", "call_id": "last"}': "last",
        '{"call_id": "first", "call_id": null}': None,
        '{"Call_ID": "x", "meta": {"call_id": "y"}}': None,
    }
    assert parsed(spark, "call_id", list(expected)) == expected


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "1.10",
        "1.1",
        "-0",
        "0",
        "9876543210.0",
        "1e2",
        "1E+400",
        "-1e400",
        f"0.{'123' * 20}",
        "7" * 2000,
    ]
    literals += ['[1.10,{"a":-0,"b":"2.50, \\" 3.0]"}]']
    expected = {
        f'{{"note": "5.0,", "call_id": {text} , "x": 1.0}}': text for text in literals
    }
    assert parsed(spark, "call_id", [*expected, '{"call_id": "1.10"}']) == {
        **expected,
        '{"call_id": "1.10"}': "1.10",
    }
    elements_df = explode_arrays(
        columns(spark, content=[f"[{', '.join(literals)}]"]), "content"
    )
    assert collect_column(elements_df, "payload") == literals


def test_file_content_cannot_escape_json_wrapper(spark):
    contents = [
        '[{"a":1}]],"x":[',
        '[{"a":1}],[]],"x":[[]',
        "[1],[2]",
        "[01]",
        "[1.]",
        "[{1:2}]",
    ]
    assert (
        collect_column(
            explode_arrays(columns(spark, content=contents), "content"), "record_index"
        )
        == [-1] * 6
    )


def test_deeply_nested_or_long_extra_values_do_not_affect_validation(spark):
    extras = ["[" * 5000 + "]" * 5000, "1" * 5000]
    records = [record(agent_id=None), record(agent_id=None, language=ABSENT)]
    payloads = [
        f'{{"extra": {extra}, {text[1:]}' for extra in extras for text in records
    ]
    actual = collect_rows(
        parse_records(feed(spark, payloads)), "is_object", "missing_keys"
    )
    assert actual == [(True, []), (True, ["language"])] * 2


def test_retry_flag_accepts_only_json_booleans(spark):
    expected = {
        '{"retry_flag": true}': True,
        '{"retry_flag": false, "note": "false"}': False,
        '{"retry_flag": "true", "retry_flag": true}': True,
        '{"retry_flag": true, "retry_flag": "true"}': None,
        '{"retry_flag": "tru\\u0065"}': None,
        '{"retry_flag": 1}': None,
    }
    assert parsed(spark, "retry_flag", list(expected)) == expected


def test_amount_accepts_only_finite_numbers_or_decimal_strings(spark):
    values = {
        "12": 12.0,
        "-0.5": -0.5,
        "1e3": 1000.0,
        "123456789.25": 123456789.25,
        '"-12.50"': -12.5,
        '"007"': 7.0,
    }
    values |= dict.fromkeys(
        [
            '"1e3"',
            '"1.0E21"',
            '" 1"',
            '"1,000"',
            '"1."',
            '"NaN"',
            '"१२"',
            '""',
            "true",
            "[1]",
        ]
    )
    values |= dict.fromkeys(["1e400", "-1e400", "9" * 400, f'"{"9" * 400}"'])
    expected = {
        f'{{"amount_promised": {text}}}': amount for text, amount in values.items()
    }
    assert parsed(spark, "amount_promised", list(expected)) == expected


def test_null_value_is_not_a_missing_key(spark):
    payload = record(
        language=ABSENT, agent_id=ABSENT, customer_phone=None, amount_promised=ABSENT
    )
    assert parsed(spark, "missing_keys", [payload]) == {
        payload: ["agent_id", "language"]
    }


def test_very_long_value_is_not_truncated(spark):
    phone = "9" * 21_000_000
    assert collect_column(
        parse_records(feed(spark, [record(customer_phone=phone)])), "customer_phone"
    ) == [phone]
