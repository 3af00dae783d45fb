"""Queries for tokenization and token-count statistics."""

from pyspark.sql import DataFrame, SparkSession

from tuneprep.defaults import EOS_TOKEN, STOP_TEXT
from tuneprep.models import token_estimator
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators import cleaning, formatting, token_statistics, tokens
from tuneprep.operators.splits import filter_split
from tuneprep.queries.inputs import (
    get_tokenizer_path,
    prepare_records,
    load_training_texts,
    vocabulary,
    load_repartitioned_table,
)
from tuneprep.sources.tables import load_table


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the full training text of every raw record."""
    records_df = load_repartitioned_table(spark, sf_dir, "instruction_records")
    texts_df = formatting.format_training_text(records_df, EOS_TOKEN)
    return tokens.tokenize(texts_df, vocabulary(spark)).select(
        "record_id", "input_ids", "n_tokens"
    )


def compare_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare token counts and context overflows per source across three base model vocabularies."""
    multilingual_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    vocabularies = {
        "byte_bpe_50k": Vocabulary.load(
            spark, get_tokenizer_path("byte_bpe_50k.tiktoken")
        ),
        "byte_bpe_multi_50k": Vocabulary.load(
            spark, multilingual_path, special_tokens=[STOP_TEXT]
        ),
        "piece_bpe_32k": Vocabulary.load(
            spark, get_tokenizer_path("piece_bpe_32k.model"), "</s>"
        ),
    }
    records_df = prepare_records(
        load_repartitioned_table(spark, sf_dir, "instruction_records")
    )
    return token_statistics.compare_vocabularies(records_df, vocabularies)


def tokenize_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize every rendered prompt, treating a user-supplied EOS marker as plain text."""
    prompts_df = formatting.add_inference_prompt(
        load_repartitioned_table(spark, sf_dir, "prompts")
    )
    tokenized_df = tokens.tokenize(
        prompts_df, vocabulary(spark), "prompt", parse_special=False
    )
    return tokenized_df.select("prompt_id", "input_ids", "n_tokens")


def truncate_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate each document's token ids to the context length, keeping the original token count."""
    tokenized_df = tokens.tokenize(
        load_repartitioned_table(spark, sf_dir, "documents"), vocabulary(spark)
    )
    return tokens.truncate_tokens(tokenized_df).select(
        "doc_id", "input_ids", "n_tokens", "truncated"
    )


def filter_by_context_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned records that fit within the context length, regardless of word count."""
    filtered_df = tokens.filter_by_context_length(
        _load_cleaned_texts(spark, sf_dir), vocabulary(spark)
    )
    return filtered_df.select("record_id", "n_tokens", "output_len")


def context_overflow_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the results of the word limit and the context length limit for each source."""
    token_counts_df = tokens.count_tokens(
        _load_cleaned_texts(spark, sf_dir), vocabulary(spark)
    )
    return token_statistics.audit_context_overflow(token_counts_df)


def word_limit_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the examples and tokens retained at each candidate word limit."""
    token_counts_df = tokens.count_tokens(
        _load_cleaned_texts(spark, sf_dir), vocabulary(spark)
    )
    return token_statistics.sweep_word_limits(token_counts_df)


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token length histograms of the filtered records' fields and training text."""
    return token_statistics.compute_token_length_histogram(
        load_training_texts(spark, sf_dir), vocabulary(spark)
    )


def token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens and optimizer steps per epoch for each split."""
    return token_statistics.compute_token_budget(_load_token_counts(spark, sf_dir))


def approx_token_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the context length the filtered records need."""
    return token_statistics.estimate_token_quantiles(_load_token_counts(spark, sf_dir))


def estimate_token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the tokens per training epoch by tokenizing a 5% sample of the records."""
    train_df = filter_split(
        prepare_records(load_table(spark, sf_dir, "instruction_records")), "train"
    )
    texts_df = formatting.append_end_marker(train_df, EOS_TOKEN)
    return token_statistics.estimate_token_budget(
        texts_df, vocabulary(spark), "record_id"
    )


def fit_token_estimator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a tokens-per-word coefficient for each field and report the error on the test split."""
    return token_estimator.fit_token_estimator(_load_token_counts(spark, sf_dir))


def _load_cleaned_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    cleaned_df = cleaning.clean_records(
        load_repartitioned_table(spark, sf_dir, "instruction_records")
    )
    return formatting.format_training_text(
        cleaning.add_length_features(cleaned_df), EOS_TOKEN
    )


def _load_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tokens.count_tokens(load_training_texts(spark, sf_dir), vocabulary(spark))
