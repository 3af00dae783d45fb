"""Exact token totals, quantiles and truncation losses from one pass over the corpus.

Documents are counted by token length. The histogram is tiny, since n distinct lengths require
about n^2 / 2 tokens, and every statistic is derived from its suffix sums without re-tokenizing.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative
from tuneprep.functions.tokens import token_count
from tuneprep.llm.tables import store
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.running import add_running_totals


def token_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a histogram of ``text`` lengths, with one row per distinct ``n_tokens``.

    * ``documents`` counts the documents of that length.
    * ``longer_documents`` and ``longer_tokens`` count the longer documents and their tokens.
    * ``share_within`` is the fraction of documents that fit in a context of that length.
    * ``truncated_total`` is the corpus token count after truncating documents to that length.
    * ``total_documents`` and ``total_tokens`` are the same in every row.

    No special tokens are added, and special-token strings are encoded as ordinary text. Null text
    has length 0, duplicate rows are each counted, and other columns are ignored. Long texts are
    encoded in full, and empty input returns no rows.
    """
    length = token_count(F.coalesce("text", F.lit("")), vocabulary, parse_special=False)
    lengths = docs.select(length.cast("long").alias("n_tokens"))
    counts = store(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "lengths"
    )

    n_tokens = F.col("n_tokens")
    n_docs = F.col("documents")
    counts = counts.withColumns(
        {"tokens": n_tokens * n_docs, "longest_first": -n_tokens}
    )
    total_documents, total_tokens = (
        F.lit(total).cast("long")
        for total in counts.agg(F.sum(n_docs), F.sum("tokens")).first()
    )
    sum_cols = {"documents_from": "documents", "tokens_from": "tokens"}
    longer_documents = F.col("documents_from") - n_docs
    longer_tokens = F.col("tokens_from") - F.col("tokens")
    return add_running_totals(counts, "longest_first", sum_cols).select(
        n_tokens,
        n_docs,
        longer_documents.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("share_within"),
        (total_tokens - longer_tokens + n_tokens * longer_documents).alias(
            "truncated_total"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return exact token length quantiles as ``(share, n_tokens)``.

    ``n_tokens`` is the smallest observed length that fits at least ``share`` of the documents.
    """
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError(f"shares must lie between 0 and 1, got {shares!r}")
    decimal_shares = F.array(*(F.lit(Decimal(str(share))) for share in shares)).cast(
        "array<decimal(13,12)>"
    )
    cumulative_docs = F.col("total_documents") - F.col("longer_documents")
    return (
        histogram.withColumn("share", F.explode(decimal_shares))
        .filter(cumulative_docs >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_documents, kept_tokens, lost_tokens)`` for each limit.

    Each row is derived from the suffix sums at the smallest length above the limit.
    """
    require_non_negative(limit=min(limits, default=0))
    limit = F.col("context_limit")
    n_tokens = F.col("n_tokens")
    n_docs = F.col("documents")

    def sum_above_limit(suffix_sum: Column) -> Column:
        return F.max(F.when(n_tokens > limit, suffix_sum).otherwise(0))

    n_truncated = sum_above_limit(F.col("longer_documents") + n_docs)
    lost_tokens = (
        sum_above_limit(F.col("longer_tokens") + n_tokens * n_docs)
        - limit * n_truncated
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            n_truncated.alias("truncated_documents"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
