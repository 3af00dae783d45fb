"""Tokenize text and enforce the context length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import CONTEXT_LENGTH
from tuneprep.functions.tokens import encode, token_count
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.layout import with_column_once


def tokenize(
    df: DataFrame, vocabulary: Vocabulary, col: str = "text", parse_special: bool = True
) -> DataFrame:
    """Add the untruncated token IDs as ``input_ids`` and the token count as ``n_tokens``."""
    encoded_df = df.withColumn("input_ids", encode(col, vocabulary, parse_special))
    return encoded_df.withColumn("n_tokens", F.array_size("input_ids"))


def count_tokens(df: DataFrame, vocabulary: Vocabulary, col: str = "text") -> DataFrame:
    """Add only ``n_tokens``. Downstream filters on this column do not re-tokenize the text."""
    return with_column_once(df, "n_tokens", token_count(col, vocabulary))


def truncate_tokens(
    df: DataFrame, col: str = "input_ids", max_len: int = CONTEXT_LENGTH
) -> DataFrame:
    """Truncate to ``max_len`` tokens and add a ``truncated`` flag. Truncated rows lose their EOS token."""
    require_positive(max_len=max_len)
    return df.withColumns(
        {col: F.slice(col, 1, max_len), "truncated": F.array_size(col) > max_len}
    )


def filter_by_context_length(
    df: DataFrame,
    vocabulary: Vocabulary,
    col: str = "text",
    max_len: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Add ``n_tokens`` and keep only the rows with at most ``max_len`` tokens."""
    require_positive(max_len=max_len)
    return count_tokens(df, vocabulary, col).filter(F.col("n_tokens") <= max_len)
