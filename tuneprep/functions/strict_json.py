"""Strict JSON parsing. By default, Spark accepts single quotes, NaN and trailing text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default, a string longer than 20 million characters marks its line or file as malformed.
    "maxStringLen": str(2**31 - 1),
}

_PARSE_ERROR_FIELD = "_parse_error"
_STRING_PATTERN = r'"((?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+)"'
_NON_STRING_PATTERN = r'(?s)\A(?:-?\d[\d.E-]*+|"?-?Infinity"?|\[.*]|\{.*})\z'
_KEY_BEFORE_NON_STRING_PATTERN = r'[^\\]"\s*+:\s*+[-\d\[{]'


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that is not JSON whitespace, or an empty string if none exists."""
    return F.regexp_extract(text, r"(?s)^[ \t\r\n]*+(.?)", 1)


def parse_single_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless it is exactly one valid JSON value.

    The text is checked twice, wrapped in an array and in an object. Trailing content cannot be
    valid in both, and the array check is only a cheap scan. Valid JSON that exceeds the parser's
    limits also returns null, so rejected input must be rechecked with ``exact_json``.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.when(
        is_single_value, _parse_first_object(wrapped, f"value {data_type}")["value"]
    )


def may_be_reserialized(records: Column, keys: Sequence[str], text: Column) -> Column:
    """Return whether any record field may have been parsed from a JSON number, array or object.

    ``from_json`` reserializes these values: 3.10 as 3.1, -0 as 0, or 12345678.5 as 1.23456785E7.
    """

    def may_have_non_string_field(record: Column) -> Column:
        return F.exists(
            F.array(*(record[key] for key in keys)),
            lambda v: v.rlike(_NON_STRING_PATTERN),
        )

    is_candidate = F.coalesce(
        F.exists(records, may_have_non_string_field), F.lit(False)
    )
    return is_candidate & text.rlike(_KEY_BEFORE_NON_STRING_PATTERN)


def parse_tagged_values(text: Column, keys: Sequence[str]) -> Column:
    """Parse a valid JSON object for use with :func:`string_value` and :func:`boolean_value`.

    Spark reads both ``7`` and ``"7"`` as the string 7. To distinguish them, every JSON string,
    including keys, is tagged with a leading apostrophe before parsing.
    """
    tagged_json = F.regexp_replace(text, _STRING_PATTERN, '"\'$1"')
    parsed = F.from_json(
        tagged_json, ", ".join(f"`'{key}` string" for key in keys), STRICT_OPTIONS
    )
    return parsed.cast(StructType([StructField(key, StringType()) for key in keys]))


def string_value(tagged_value: Column) -> Column:
    """Return the untagged value if it was a JSON string, otherwise null."""
    return F.when(tagged_value.startswith("'"), F.substr(tagged_value, F.lit(2)))


def boolean_value(tagged_value: Column) -> Column:
    """Return the value if it was a JSON boolean, otherwise null."""
    return F.when(tagged_value.isin("true", "false"), tagged_value == "true")


def _parse_first_object(text: Column, schema_ddl: str) -> Column:
    """Parse the leading JSON object, returning null instead of a partial result on error."""
    options = {**STRICT_OPTIONS, "columnNameOfCorruptRecord": _PARSE_ERROR_FIELD}
    parsed = F.from_json(text, f"{schema_ddl}, {_PARSE_ERROR_FIELD} string", options)
    return F.get(
        F.filter(F.array(parsed), lambda value: value[_PARSE_ERROR_FIELD].isNull()), 0
    )
