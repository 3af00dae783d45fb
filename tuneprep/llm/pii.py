"""PII detection and redaction using only built-in Spark functions.

A regex finds candidate spans, a checksum or format check validates them, and context words around
each span raise or lower its score. All patterns run in linear time and without recursion, even on
arbitrarily long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.llm.expressions import (
    bind,
    extract_matches,
    merge_spans,
    sanitize_text,
    prefix_sums,
    with_struct_fields,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is a product or technical identifier, not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "isbn",
    "serial",
    "sku",
    "checksum",
    "commit",
)

# Countries whose IBAN length is a multiple of four, keyed by that length (ISO 13616 registry).
IBAN_COUNTRIES_BY_LENGTH = {
    16: ("BE",),
    20: ("AT", "BA", "EE", "KZ", "LT", "LU", "MN", "XK"),
    24: ("AD", "CZ", "ES", "MD", "PK", "RO", "SA", "SE", "SK", "TN", "VG"),
    28: ("AL", "AZ", "BY", "CY", "DO", "GT", "HU", "LB", "NI", "PL", "SV"),
    32: ("LC",),
}

_PII_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``score`` is the base score of a validated match, before context adjustments. ``needs`` is a
    prefilter pattern that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context_words: Sequence[str]
    confirm: Callable[[Column], Column] = lambda _: F.lit(True)
    needs: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Return whether a string has 13 to 19 digits ending in a valid Luhn check digit."""

    def is_valid(digits: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            value = digit.cast("int") * (1 + position % 2)
            return F.when(value > 9, value - 9).otherwise(value)

        terms = F.transform(extract_matches(F.reverse(digits), "."), weight_digit)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(number), is_valid)


def passes_mod_97(account: Column) -> Column:
    """Return whether a string has a valid IBAN length and check digits (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_digit = remainder * 10 + code - 48
        as_letter = remainder * 100 + code - 55
        return F.when(code < ord("A"), as_digit).otherwise(as_letter) % 97

    def is_valid(compact: Column) -> Column:
        rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
        remainder = F.aggregate(
            extract_matches(rotated, "."), F.lit(0), update_remainder
        )
        return F.length(compact).between(15, 34) & (remainder == 1)

    return bind(F.replace(account, F.lit(" ")), is_valid)


def _build_iban_pattern() -> str:
    """Build the IBAN regex. If no short final group marks the end, the country sets the length."""
    group = "(?: [A-Z0-9]{4})"
    full_group_patterns = (
        f"(?<=(?:{'|'.join(countries)})..){group}{{{length // 4 - 1}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    layouts = [
        "[A-Z0-9]{11,30}",
        *full_group_patterns,
        group + "{2,7}(?: [A-Z0-9]{1,3})?",
    ]
    return r"\b[A-Z]{2}[0-9]{2}(?:" + "|".join(layouts) + r")\b"


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    octets = F.split(address, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


# The first five are detected without context; the last three need a nearby context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "mailto", "contact"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("ip", "address", "host", "client", "server"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "payment"),
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("phone", "telephone", "tel", "mobile", "call", "fax"),
        lambda number: F.length(_extract_digits(number)).between(9, 15),
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        0.9,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        lambda number: ~number.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("phone", "telephone", "tel", "mobile", "call", "fax"),
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        0.3,
        ("token", "secret", "password", "key", "apikey", "bearer"),
        lambda word: (F.length(_extract_digits(word)) >= 3) & word.rlike("[A-Za-z]"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``(start, end, kind, score)`` of each PII match.

    Spans are ordered by recognizer, then by start. Offsets are in code points, and the end is
    exclusive. Each recognizer takes the leftmost non-overlapping matches; a match that fails
    validation is dropped without retrying its substrings. Spans of different kinds may overlap.

    Null or empty text has no spans. Duplicate rows get identical spans, and an existing ``spans``
    column is overwritten. Text is never truncated, and empty input returns no rows.
    """

    def find_spans(text: Column) -> Column:
        prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))
        no_spans = F.array().cast(_PII_SPANS_TYPE)

        def run_recognizers(hits: Column) -> Column:
            span_arrays = (
                F.when(
                    hits[prefilters.index(r.needs)], _find_validated_spans(text, r)
                ).otherwise(no_spans)
                for r in recognizers
            )
            return F.filter(
                F.concat(no_spans, *span_arrays),
                lambda span: span["score"] >= min_score,
            )

        return bind(F.array(*map(text.rlike, prefilters)), run_recognizers)

    return with_struct_fields(
        docs, F.struct(bind(sanitize_text("text"), find_spans).alias("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Null stays null.

    Overlapping spans are merged and take the kind of the first span.
    """

    def replace_spans(encoded: Column, merged: Column) -> Column:
        def render_gap_and_label(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.concat(_slice_fixed_width(encoded, prev_end, span["start"]), label)

        tail = _slice_fixed_width(
            encoded, F.element_at(merged, -1)["end"], F.shiftright(F.length(encoded), 2)
        )
        return F.concat(
            F.array_join(F.transform(merged, render_gap_and_label), ""), tail
        )

    redacted = bind(
        _encode_fixed_width(sanitize_text(text)),
        lambda encoded: bind(
            merge_spans(spans), lambda merged: replace_spans(encoded, merged)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for valid matches. Offsets are prefix sums of match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidates = F.zip_with(
            matches,
            F.slice(prefix_sums(strides), 2, F.size(matches)),
            lambda match, end: F.when(
                recognizer.confirm(match),
                F.struct((end - F.length(match)).alias("start"), end.alias("end")),
            ),
        )
        return bind(
            _encode_fixed_width(text),
            lambda encoded: F.transform(
                F.filter(candidates, lambda span: span.isNotNull()),
                lambda span: _score_span(
                    encoded, span["start"], span["end"], recognizer
                ),
            ),
        )

    return bind(
        extract_matches(text, recognizer.pattern),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            F.array().cast(_PII_SPANS_TYPE)
        ),
    )


def _score_span(
    encoded: Column, start: Column, end: Column, recognizer: Recognizer
) -> Column:
    def adjust_score(context: Column) -> Column:
        def has_any(words: Sequence[str]) -> Column:
            quoted = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
            return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{quoted})(?!\p{{L}})").cast(
                "int"
            )

        bonus = POSITIVE_CONTEXT_BONUS * has_any(recognizer.context_words)
        penalty = NEGATIVE_CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 4)

    before = _slice_fixed_width(
        encoded, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
    )
    score = bind(
        F.concat_ws(" ", before, _slice_fixed_width(encoded, end, end + CONTEXT_CHARS)),
        adjust_score,
    )
    kind = F.lit(recognizer.kind).alias("kind")
    return F.struct(start.alias("start"), end.alias("end"), kind, score.alias("score"))


def _encode_fixed_width(text: Column) -> Column:
    """Encode as UTF-32 (four bytes per code point) so slicing need not scan the preceding text."""
    return F.encode(text, "UTF-32")


def _slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode a slice of UTF-32 text. A BOM is prepended because decoding strips a leading one."""
    slice_bytes = F.substring(encoded, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")
