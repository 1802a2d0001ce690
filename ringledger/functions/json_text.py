"""Expressions over raw JSON that recover what a typed read loses: missing keys and original value types.

Parsed as strings, the JSON values ``true`` and ``"true"`` are identical. ``mark_strings`` inserts a space
after every quote. Outside strings this is insignificant whitespace, and inside them it becomes the
first character, so the first character of any value parsed from marked text identifies its type.

Spark also normalizes numbers that it reads as strings: ``1.10`` becomes ``1.1``. ``quote_numbers`` wraps
them in strings, and ``unquote_numbers`` restores their original representation.
"""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Randomly generated on every run so that it does not collide with input data. It never appears in output.
SENTINEL = f"_{token_hex(8)}"

# From the end of the previous match: skip non-numeric text and complete strings, then capture one valid number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document with a space, without changing whether the JSON is valid."""
    return F.replace(text, F.lit('"'), F.lit('" '))


def quote_numbers(text: Column) -> Column:
    """Wrap the numbers in a JSON object or array in sentinel-prefixed strings, without changing its validity."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{SENTINEL}$2"')


def unquote_numbers(value: Column) -> Column:
    """Restore the numbers in a value parsed as a string from the output of ``quote_numbers``."""
    return F.regexp_replace(
        F.replace(value, F.lit(f'"{SENTINEL}'), F.lit(SENTINEL)),
        f'{SENTINEL}([^"]*+)"?',
        "$1",
    )


def marked_type(value: Column) -> Column:
    """Return the JSON type name of a value parsed as a string from the output of ``mark_strings``."""
    type_map = F.create_map(
        *[F.lit(text) for pair in _TYPE_BY_FIRST_CHARACTER.items() for text in pair]
    )
    first_char = F.coalesce(F.substring(value, 1, 1), F.lit("n"))
    return F.coalesce(type_map[first_char], F.lit("number"))


def field_type(text: Column, key: str) -> Column:
    """Return the JSON type name of an object's field. This reparses the JSON, so avoid it on large inputs."""
    marked_key = f" {key}"
    return marked_type(
        F.from_json(mark_strings(text), f"`{marked_key}` string", STRICT_JSON)[
            marked_key
        ]
    )


def missing_keys(text: Column, keys: Sequence[str]) -> Column:
    """Return the keys missing from a JSON object, in the given order. A key with a null value counts as present."""
    # json_object_keys fails on deeply nested or very long values. Fall back to a slower parse with nulls replaced.
    null_filled = F.replace(text, F.lit("null"), F.lit("true"))
    parsed = F.from_json(
        null_filled, ", ".join(f"`{key}` string" for key in keys), STRICT_JSON
    )
    present = F.coalesce(
        F.json_object_keys(text),
        F.json_object_keys(F.to_json(parsed, {"ignoreNullFields": "true"})),
    )
    return F.array_except(F.lit(list(keys)), present)


def json_object(columns: Sequence[str]) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string."""
    json_array = F.to_json(F.array(text))
    return json_array.substr(F.lit(2), F.length(json_array) - 2)
