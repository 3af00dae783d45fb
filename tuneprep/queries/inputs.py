"""Shared helpers for loading and preparing query inputs."""

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tuneprep.defaults import EOS_TOKEN
from tuneprep.models.factor_model import FactorModel
from tuneprep.models.slot_model import SlotModel, load_slot_model
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.cleaning import clean_and_filter_records
from tuneprep.operators.formatting import (
    add_prompt_text,
    append_end_marker,
    select_training_columns,
)
from tuneprep.operators.layout import repartition_if_small
from tuneprep.operators.splits import stable_split
from tuneprep.sources import datasets, filesystem, scratch
from tuneprep.sources.tables import load_table

VOCABULARY_CONFIG_KEY = "spark.tuneprep.vocabulary"


def load_repartitioned_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table, repartitioning it if small so that expensive per-row work uses all cores."""
    table = load_table(spark, sf_dir, name)
    return repartition_if_small(table, table.columns[0])


def prepare_records(records: DataFrame) -> DataFrame:
    """Clean and filter records, adding word counts, ``text`` and a content-based ``split``."""
    return add_prompt_text(stable_split(clean_and_filter_records(records)))


def load_training_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and prepare the instruction records, appending the EOS token to each ``text``."""
    return append_end_marker(
        prepare_records(load_repartitioned_table(spark, sf_dir, "instruction_records")),
        EOS_TOKEN,
    )


def write_prepared_splits(spark: SparkSession, sf_dir: str, *extra_columns: str) -> str:
    """Write the prepared splits, including ``extra_columns``, and return their root folder."""
    root = scratch.create_scratch_folder(spark, "dataset")
    records = prepare_records(
        load_repartitioned_table(spark, sf_dir, "instruction_records")
    )
    datasets.write_splits(
        select_training_columns(records, keep=["split", *extra_columns]), root
    )
    return root


def vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary at ``spark.tuneprep.vocabulary``, or the installed byte-level BPE."""
    path = spark.conf.get(VOCABULARY_CONFIG_KEY, None) or get_tokenizer_path(
        "byte_bpe_50k.tiktoken"
    )
    return _load_vocabulary(spark, path)


def get_tokenizer_path(name: str) -> str:
    """Return the URI of a vocabulary file in the local folder set by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return "file:" + filesystem.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def get_slot_model(spark: SparkSession, sf_dir: str, weight_set: str) -> SlotModel:
    """Load the model for ``weight_set`` from the ``model_weights`` table."""
    weights = load_table(spark, sf_dir, "model_weights")
    return load_slot_model(weights, weight_set, vocabulary(spark).eos_id)


def pretrained_model(spark: SparkSession, sf_dir: str) -> FactorModel:
    """Load the model from the ``pretrained_model`` table."""
    table = load_table(spark, sf_dir, "pretrained_model")
    return FactorModel.from_table(table, vocabulary(spark).eos_id)


@lru_cache(maxsize=1)
def _load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    return Vocabulary.load(spark, path)
