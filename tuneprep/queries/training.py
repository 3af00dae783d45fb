"""Queries for building and batching training sets, and for training and evaluating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.defaults import CONTEXT_LENGTH, HELD_OUT_SPLITS
from tuneprep.models import pair_counts
from tuneprep.models.factor_model import FactorModel
from tuneprep.operators import batches
from tuneprep.operators.splits import filter_split
from tuneprep.operators.tokens import count_tokens, tokenize, truncate_tokens
from tuneprep.plans import training
from tuneprep.queries.inputs import (
    prepare_records,
    pretrained_model,
    load_training_texts,
    vocabulary,
    load_repartitioned_table,
    write_prepared_splits,
)
from tuneprep.queries.sql import STAGES_SQL
from tuneprep.sources import scratch
from tuneprep.sources.tables import load_table

ASSIGN_BATCHES_SQL = f"""{STAGES_SQL},
epochs AS (SELECT unnest([0, 1, 2]) AS epoch, record_id FROM prepared WHERE split = 'train'),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY epoch ORDER BY md5(concat_ws(':', 42, epoch, record_id)), record_id
    ) - 1 AS position
    FROM epochs)
SELECT *, position // 2 AS batch, position // 8 AS step FROM ordered
"""


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every training record a position, batch and optimizer step in each of three epochs."""
    train_df = filter_split(
        prepare_records(load_table(spark, sf_dir, "instruction_records")), "train"
    )
    keys_df = scratch.materialize(train_df.select("record_id"), "train-keys")
    return batches.assign_batches(keys_df, "record_id", epochs=3)


def build_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch of token sequences from all complete raw records."""
    records_df = load_table(spark, sf_dir, "instruction_records")
    output = scratch.create_scratch_folder(spark, "training-set")
    return training.build_training_set(records_df, vocabulary(spark), output)


def build_training_set_from_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the splits, then build one shuffled epoch of token sequences from ``train/``."""
    root = write_prepared_splits(spark, sf_dir, "record_id")
    output = scratch.create_scratch_folder(spark, "training-set")
    return training.build_training_set_from_split(
        spark, root, vocabulary(spark), output
    )


def training_step_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens per optimizer step for one epoch over the train split."""
    token_counts_df = count_tokens(
        filter_split(load_training_texts(spark, sf_dir), "train"), vocabulary(spark)
    )
    lengths_df = token_counts_df.select(
        "record_id", F.least("n_tokens", F.lit(CONTEXT_LENGTH)).alias("used")
    )
    batched_df = batches.assign_batches(
        scratch.materialize(lengths_df, "train-lengths"), "record_id"
    )
    return batches.compute_tokens_per_step(batched_df, "used")


def fit_next_token_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bigram counts and next-token probabilities on the train split."""
    output = scratch.create_scratch_folder(spark, "next-token-model")
    return training.fit_next_token_model(_load_train_sequences(spark, sf_dir), output)


def heldout_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the bigram model's improvement in loss on the train and held-out splits."""
    sequences_df = _tokenize_and_truncate(load_training_texts(spark, sf_dir))
    return pair_counts.compute_heldout_loss(sequences_df, vocabulary(spark).size)


def train_low_rank_adapter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a rank-16 adapter on the full train split, using its unigram frequencies as the base."""
    sequences_df = _load_train_sequences(spark, sf_dir)
    output = scratch.create_scratch_folder(spark, "adapter")
    return training.train_low_rank_adapter(sequences_df, vocabulary(spark), output)


def finetune_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the pretrained model for one epoch on the train split and merge its rank-16 adapters."""
    output = scratch.create_scratch_folder(spark, "tuned")
    return finetune_on_train_split(
        spark, sf_dir, pretrained_model(spark, sf_dir), output
    )


def evaluate_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pretrained model's loss on each validation and test record."""
    records_df = prepare_records(
        load_repartitioned_table(spark, sf_dir, "instruction_records")
    )
    held_out_df = records_df.filter(F.col("split").isin(*HELD_OUT_SPLITS))
    texts_df = held_out_df.select("record_id", "split", "text")
    model = pretrained_model(spark, sf_dir)
    output = scratch.create_scratch_folder(spark, "evaluation")
    return training.evaluate_model(texts_df, model, vocabulary(spark), output)


def finetune_on_train_split(
    spark: SparkSession, sf_dir: str, base_model: FactorModel, output: str
) -> DataFrame:
    """Batch the train split, fine-tune ``base_model`` on it and save the result under ``output``."""
    train_df = filter_split(
        prepare_records(load_table(spark, sf_dir, "instruction_records")), "train"
    )
    with scratch.temporary_folder(spark, "training-set") as folder:
        training_set_df = training.build_training_set(
            train_df, vocabulary(spark), folder
        )
        return training.finetune_language_model(training_set_df, base_model, output)


def _tokenize_and_truncate(texts_df: DataFrame) -> DataFrame:
    return truncate_tokens(tokenize(texts_df, vocabulary(texts_df.sparkSession)))


def _load_train_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tokenize_and_truncate(
        filter_split(load_training_texts(spark, sf_dir), "train")
    )
