"""Corpus pipeline: filter, deduplicate, decontaminate, redact and mix raw documents for training.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the previous stage's output, and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage preserves its input columns, regardless of name, and returns empty output for empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.llm.decontamination import find_contamination
from tuneprep.llm.jaccard import find_near_duplicate_groups
from tuneprep.llm.mixing import assign_round_robin_weights, plan_mix
from tuneprep.llm.pii import detect_pii, redact
from tuneprep.llm.quality import apply_quality_rules, learn_quality_rules
from tuneprep.llm.queries import SOURCE_WEIGHT_CYCLE
from tuneprep.llm.tables import (
    Workspace,
    deduplicate_by_doc_id,
    read_documents,
    read_input,
    store,
)
from tuneprep.operators.layout import with_column_once


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keep duplicates."""
    rules = learn_quality_rules(docs, read_input(spark, sf_dir, "labels"))
    return _filter_by_operator(
        docs, lambda df: apply_quality_rules(df, rules), F.col("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Rows are also deduplicated by non-null ID. Rows with a null ID or no words are never grouped.
    """
    groups = find_near_duplicate_groups(docs)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = deduplicate_by_doc_id(docs).join(canonical_ids, "doc_id")
    return docs.filter(F.isnull("doc_id")).unionByName(deduplicated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Keep null texts and duplicate rows."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), is_clean
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its type and recompute ``n_chars`` for redacted texts.

    No rows are dropped, and null texts remain null.
    """
    with_spans = detect_pii(_pack_row_struct(docs))
    redacted = with_column_once(
        with_spans, "text", redact(F.col("text"), F.col("spans"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per occurrence in the mix.

    Adds or overwrites ``epoch`` and ``mix_offset``. Null counts as a separate source, texts with no
    words are excluded, and duplicate rows are treated as separate documents.
    """
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).arrange()


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_pii),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace() as workspace:
        for name, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a struct so operators cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    return operator(_pack_row_struct(docs)).filter(condition).select("row.*")
