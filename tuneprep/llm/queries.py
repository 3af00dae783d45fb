"""Queries that run each operator with its production settings, given ``(spark, sf_dir)``.

``sf_dir`` is a directory with the Parquet tables ``documents (doc_id, text, source)``,
``labels (doc_id, quality)`` and ``benchmark (item_id, text)``. Texts, spans and lists are reported
as digests so that results are cheap to store and compare; the operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.llm.decontamination import find_contamination
from tuneprep.llm.jaccard import JaccardSettings, find_near_duplicate_groups
from tuneprep.llm.kneser_ney import score_texts, train_language_model
from tuneprep.llm.licenses import scan_licenses, train_license_model
from tuneprep.llm.mixing import assign_round_robin_weights, plan_mix
from tuneprep.llm.pii import detect_pii
from tuneprep.llm.quality import apply_quality_rules, learn_quality_rules
from tuneprep.llm.substrings import remove_repeated_passages
from tuneprep.llm.tables import read_documents, read_input
from tuneprep.llm.token_counts import token_length_histogram
from tuneprep.queries.inputs import vocabulary

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    settings = JaccardSettings(shingle_words=3, threshold=0.9)
    return find_near_duplicate_groups(read_documents(spark, sf_dir), settings)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(
        read_input(spark, sf_dir, "documents"), window=20
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license that each document declares, if any."""
    scanned = scan_licenses(read_documents(spark, sf_dir), train_license_model(spark))
    return scanned.withColumn("families", F.array_join("families", ","))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus, split by id hash."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_documents(spark, sf_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~F.col("held_out")), order=3)
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's statistics and filter result, using rules learned from ``labels``."""
    docs = read_documents(spark, sf_dir)
    rules = learn_quality_rules(docs, read_input(spark, sf_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(docs, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with ``benchmark`` and the items it matches."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    return find_contamination(read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the token length histogram, with truncation totals for each context length."""
    return token_length_histogram(read_documents(spark, sf_dir), vocabulary(spark))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source", "text")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)).taken()
