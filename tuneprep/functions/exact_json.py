"""Fallback parser for the few JSON documents that Spark cannot parse faithfully.

Spark's parser rejects valid JSON that exceeds its limits on nesting depth, number length and key
length, and it reformats numbers. This parser has no such limits and returns non-string values
verbatim. Callers pass null for documents that need no fallback, so those never leave the JVM.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tuneprep.session import ship_package

_JSON_WHITESPACE = " \t\r\n"
_TOKEN_PATTERN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null|[][{}:,])"
)
_VALUE_START_CHARS = '"[{-0123456789tfn'
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def parse_exact_records(text: Column, keys: Sequence[str]) -> Column:
    """Parse a file into ``status`` and ``records``, as in ``operators.parsing.parse_uploads``."""

    def parse(content: str) -> dict:
        status, objects = read_objects(content, keys)
        records = [
            {key: _to_field_value(raw_value) for key, raw_value in obj.items()}
            for obj in objects
        ]
        return {"status": status, "records": records}

    records_type = pa.list_(pa.struct(dict.fromkeys(keys, pa.string())))
    return _apply_parser_udf(
        text, parse, pa.struct({"status": pa.string(), "records": records_type})
    )


def parse_exact_tagged_values(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object into the format returned by ``strict_json.parse_tagged_values``.

    Return null unless the text is exactly one JSON object.
    """

    def parse(content: str) -> dict | None:
        status, objects = read_objects(content, keys)
        if status != "single_object":
            return None
        return {
            k: "'" + _to_field_value(v) if v[0] == '"' else v
            for k, v in objects[0].items()
        }

    return _apply_parser_udf(text, parse, pa.struct(dict.fromkeys(keys, pa.string())))


def read_objects(text: str, keys: Sequence[str]) -> tuple[str, list[dict[str, str]]]:
    """Parse the first JSON value and return the status and each record's raw JSON for ``keys``."""
    text = text.strip(_JSON_WHITESPACE)
    if not text:
        return "empty", []
    field_depth = 1 if text[0] == "{" else 2
    objects = []
    only_objects = True
    bracket_stack = []
    expected_chars = _VALUE_START_CHARS
    expects_key = False
    key = None
    value_start = 0
    pos = 0
    while (token := _TOKEN_PATTERN.match(text, pos)) and (
        first_char := token[1][0]
    ) in expected_chars:
        pos, depth = token.end(), len(bracket_stack)
        if first_char in ",:":
            expects_key = first_char == "," and bracket_stack[-1] == "}"
            expected_chars = '"' if expects_key else _VALUE_START_CHARS
            continue
        if first_char == '"' and expects_key:
            key = json.loads(token[1]) if depth == field_depth else key
            expected_chars = ":"
            continue

        if first_char in "}]":
            bracket_stack.pop()
        elif depth == field_depth:
            value_start = token.start(1)
        elif depth == field_depth - 1 or (depth == 0 and first_char != "["):
            only_objects &= first_char == "{"
            objects.append({})
        if first_char in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[first_char])
            expects_key = first_char == "{"
            expected_chars = '"}' if expects_key else _VALUE_START_CHARS + "]"
        elif bracket_stack:
            expected_chars = "," + bracket_stack[-1]
            if len(bracket_stack) == field_depth and key in keys:
                objects[-1][key] = text[value_start:pos]
        elif not only_objects:
            return "not_records", []
        else:
            return (
                "trailing"
                if pos < len(text)
                else ("single_object", "ok")[field_depth - 1]
            ), objects
    return "malformed", []


def _to_field_value(raw_value: str) -> str | None:
    """Decode a raw JSON string or null, and return any other value verbatim.

    Unpaired surrogates cannot be encoded as UTF-8 and become ``?``, as they do in the JVM.
    """
    if raw_value.startswith('"'):
        return json.loads(raw_value).encode(errors="replace").decode()
    return None if raw_value == "null" else raw_value


def _apply_parser_udf(
    text: Column, parse: Callable[[str], Mapping | None], return_type: pa.DataType
) -> Column:
    ship_package(SparkSession.active())

    @F.arrow_udf(from_arrow_type(return_type))
    def parse_exact_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else parse(text) for text in texts.to_pylist()],
            return_type,
        )

    return parse_exact_json(F.make_valid_utf8(text))
