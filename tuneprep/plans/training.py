"""Jobs for building training sets and for training, saving and evaluating models."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep import defaults
from tuneprep.defaults import ADAPTER_RANK, CONTEXT_LENGTH, PREVIEW_CHARS
from tuneprep.models import adapters, evaluation, pair_counts
from tuneprep.models.factor_model import FactorModel
from tuneprep.models.finetuning import Tuning, finetune
from tuneprep.models.optimizer import Schedule
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.batches import assign_batches
from tuneprep.operators.formatting import append_end_marker, format_training_text
from tuneprep.operators.tokens import tokenize, truncate_tokens
from tuneprep.sources import filesystem, scratch
from tuneprep.sources.datasets import read_split
from tuneprep.sources.tables import read_table, save_table

MODEL_FOLDER = "model"
LOSS_CURVE_FOLDER = "loss_curve"
LOSSES_FOLDER = "losses"
LOSS_REPORT_FOLDER = "loss_report"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchingConfig:
    """Batch size, gradient accumulation steps, number of epochs and shuffle seed."""

    batch_size: int = defaults.BATCH_SIZE
    accumulation: int = defaults.ACCUMULATION
    epochs: int = 1
    seed: int = defaults.SEED


def build_training_set(
    records: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    key: str = "record_id",
    max_len: int = CONTEXT_LENGTH,
    batching: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Format, shuffle and tokenize records; overwrite and return the table at ``output``.

    No cleaning is applied beyond dropping records with a null instruction or output. With multiple
    epochs, each record has one row per ``epoch``.
    """
    complete_records = records.filter(
        F.isnotnull("instruction") & F.isnotnull("output")
    )
    texts = format_training_text(complete_records, vocabulary.eos_token)
    return _write_training_set(texts, vocabulary, output, key, max_len, batching)


def build_training_set_from_split(
    spark: SparkSession,
    root: str,
    vocabulary: Vocabulary,
    output: str,
    split: str = "train",
    key: str = "record_id",
    max_len: int = CONTEXT_LENGTH,
    batching: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Like :func:`build_training_set`, but read only the key and text of a prepared split.

    The preparation job does not write a key column. A missing key is derived from the text, so
    preparing the same records again produces the same order.
    """
    records = read_split(spark, root, split)
    if key not in records.columns:
        records = _add_content_key(records, key)
    texts = append_end_marker(records.select(key, "text"), vocabulary.eos_token)
    return _write_training_set(texts, vocabulary, output, key, max_len, batching)


def fit_next_token_model(sequences: DataFrame, output: str) -> DataFrame:
    """Fit the count-based model on ``input_ids``; overwrite and return the table at ``output``."""
    return save_table(pair_counts.fit_next_token_model(sequences), output)


def train_low_rank_adapter(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    rank: int = ADAPTER_RANK,
    schedule: Schedule = adapters.DEFAULT_ADAPTER_SCHEDULE,
) -> DataFrame:
    """Train an adapter on ``input_ids``; save and return it as a ``token, down, up`` table."""
    model, token_ids = adapters.train_low_rank_adapter(
        sequences, vocabulary, rank, schedule
    )
    return save_table(
        model.to_table(sequences.sparkSession, token_ids).drop("bias"), output
    )


def finetune_language_model(
    training_set: DataFrame,
    base_model: FactorModel,
    output: str,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune ``base_model`` with one optimizer step per ``step`` of a saved training set.

    The merged model has the same shape as ``base_model``. It is written to ``model/`` and returned
    as a table. The per-step loss is written to ``loss_curve/``.
    """
    merged_model, loss_curve = finetune(training_set, base_model, tuning)
    save_table(loss_curve, filesystem.join(output, LOSS_CURVE_FOLDER))
    return save_table(
        merged_model.to_table(loss_curve.sparkSession),
        filesystem.join(output, MODEL_FOLDER),
    )


def load_saved_model(spark: SparkSession, path: str, eos_id: int) -> FactorModel:
    """Load a model of any rank from a ``token, bias, down, up`` table or fine-tuning output."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no model has been saved at {path}")
    model_subfolder = filesystem.join(path, MODEL_FOLDER)
    table_path = model_subfolder if filesystem.exists(spark, model_subfolder) else path
    return FactorModel.from_table(
        read_table(spark, table_path, "pretrained_model"), eos_id
    )


def evaluate_model(
    texts: DataFrame,
    model: FactorModel,
    vocabulary: Vocabulary,
    output: str,
    max_len: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Score prepared records, replacing ``text`` with ``pairs`` and ``loss``.

    Requires a ``split`` column. Scored rows are written to ``losses/`` and returned. Each split's
    loss over all its token pairs and its perplexity are written to ``loss_report/`` as JSON.
    """
    texts_with_eos = append_end_marker(texts, vocabulary.eos_token)
    sequences = truncate_tokens(tokenize(texts_with_eos, vocabulary), max_len=max_len)
    with scratch.temporary_materialization(
        sequences.drop("text", "n_tokens", "truncated"), "sequences"
    ) as staged:
        scored = evaluation.add_loss(staged, model).drop("input_ids")
        losses = save_table(scored, filesystem.join(output, LOSSES_FOLDER))
    report = evaluation.build_loss_report(losses).repartition(1)
    report.write.mode("overwrite").json(filesystem.join(output, LOSS_REPORT_FOLDER))
    return losses


def _add_content_key(texts: DataFrame, key: str) -> DataFrame:
    """Derive a unique key from each text's SHA-256 hash and its index among duplicates."""
    text_counts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    numbered = text_counts.select(
        "text", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return numbered.select(
        F.concat_ws("-", F.sha2("text", 256), "copy").alias(key), "text"
    )


def _write_training_set(
    texts: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    key: str,
    max_len: int,
    batching: BatchingConfig,
) -> DataFrame:
    """Batch, tokenize and save. Tokenizing last avoids recomputing or shuffling the tokens."""
    example = texts.select(F.substring("text", 1, PREVIEW_CHARS)).first()
    if example:
        log.info("A formatted example begins:\n%s", example[0])
    batch_columns = ["epoch"] * (batching.epochs > 1) + ["position", "batch", "step"]
    training_set = (
        assign_batches(texts.select(key, "text"), key, **asdict(batching))
        .transform(tokenize, vocabulary)
        .transform(truncate_tokens, max_len=max_len)
        .select(key, "input_ids", "n_tokens", "truncated", *batch_columns)
    )
    return save_table(training_set, output)
