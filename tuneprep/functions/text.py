"""Column expressions for word counts, blank checks and stop sequences.

This module intentionally uses two definitions of whitespace. Cleaning trims only ASCII spaces, so
tabs and newlines count as content. Word splitting uses the same delimiters as ``str.split``:
Unicode whitespace and the four information separators (U+001C to U+001F).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative

_SEPARATORS = r"\p{IsWhite_Space}\x1C-\x1F"
_SEPARATOR = f"[{_SEPARATORS}]"
_WORD_CHARACTER = f"[^{_SEPARATORS}]"


def has_content(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty after trimming spaces. Never null."""
    return F.isnotnull(text) & (F.trim(text) != "")


def has_word(text: Column | str) -> Column:
    """Return whether the text contains at least one word. Never null."""
    return F.coalesce(F.rlike(text, F.lit(_WORD_CHARACTER)), F.lit(False))


def word_count(text: Column | str) -> Column:
    """Count words as a cheap proxy for the token count. Return 0 for null input."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{_WORD_CHARACTER}+")), F.lit(0))


def exceeds_words(text: Column | str, limit: int) -> Column:
    """Evaluate ``word_count(text) > limit`` without counting every word.

    Most texts have too few bytes to exceed the limit and skip the regex entirely. For the rest,
    the scan stops at the first word past the limit.
    """
    require_non_negative(limit=limit)
    over_limit_pattern = f"^{_SEPARATOR}*+(?:{_WORD_CHARACTER}++{_SEPARATOR}++){{{limit}}}+{_WORD_CHARACTER}"
    return (
        F.isnotnull(text)
        & (F.octet_length(text) > 2 * limit)
        & F.rlike(text, F.lit(over_limit_pattern))
    )


def truncate_at_stop(text: Column, stop: Column | str) -> Column:
    """Truncate the text before the first literal occurrence of ``stop``.

    ``stop`` is either a string literal or a column of per-row stop sequences. The text is returned
    unchanged if ``stop`` is null, empty or not found.
    """
    stop = F.lit(stop)
    truncated = F.call_function("substring_index", text, stop, F.lit(1))
    return F.when(stop != "", truncated).otherwise(text)
