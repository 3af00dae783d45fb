"""Batch generation and batch serving jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import CONTEXT_LENGTH, STOP_TEXT
from tuneprep.functions.prompts import with_system_prompt
from tuneprep.models.sampling import (
    GREEDY,
    DEFAULT_SAMPLING,
    NextTokenModel,
    SamplingConfig,
)
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators import requests
from tuneprep.operators.chats import encode_open_chats
from tuneprep.operators.completions import add_response, get_latest_responses
from tuneprep.operators.formatting import add_inference_prompt
from tuneprep.operators.generation import batch_generate, encode_prompts
from tuneprep.operators.layout import repartition_by_key
from tuneprep.sources.json_files import read_requests
from tuneprep.sources.tables import filter_new_rows, save_table

_RESUMED_SCHEMA = "prompt_id bigint, response string, reused boolean"


def generate_completions(
    prompts: DataFrame,
    model: NextTokenModel,
    vocabulary: Vocabulary,
    output: str,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    max_len: int = CONTEXT_LENGTH,
    system: str | None = None,
    stop: str | None = None,
) -> DataFrame:
    """Complete every prompt that has an instruction; overwrite and return the table at ``output``.

    ``system`` is prepended to every prompt, and completions are truncated before ``stop``.
    """
    encoded_df = encode_prompts(prompts, vocabulary, max_len, system=system)
    generated_df = batch_generate(encoded_df, model, "prompt_id", sampling)
    completions_df = add_response(generated_df, vocabulary, stop).select(
        "prompt_id",
        F.array_size("input_ids").alias("prompt_tokens"),
        "new_ids",
        F.col("response").alias("completion"),
    )
    return save_table(completions_df, output)


def resume_generation(
    prompts: DataFrame,
    previous_outputs_df: DataFrame,
    model: NextTokenModel,
    vocabulary: Vocabulary,
    table: str,
    sampling: SamplingConfig = GREEDY,
    stop: str = STOP_TEXT,
    max_len: int = CONTEXT_LENGTH,
    system: str | None = None,
) -> DataFrame:
    """Ensure ``table`` has one row for every prompt with an instruction, and return the table.

    Responses from ``previous_outputs_df`` are appended first and flagged as ``reused``. The model
    then runs only on the remaining prompts. Writes are append-only, so this job can itself be
    interrupted and resumed.
    """
    valid_prompts_df = prompts.filter(F.col("instruction").isNotNull())

    def append_responses(responses_df: DataFrame, reused: bool) -> None:
        output_df = responses_df.select(
            "prompt_id", "response", F.lit(reused).alias("reused")
        )
        output_df.write.mode("append").parquet(table)

    pending_df = filter_new_rows(valid_prompts_df, table, "prompt_id")
    latest_responses_df = get_latest_responses(previous_outputs_df, vocabulary, stop)
    append_responses(
        latest_responses_df.join(pending_df, "prompt_id", "left_semi"), reused=True
    )

    pending_df = repartition_by_key(
        filter_new_rows(valid_prompts_df, table, "prompt_id"), "prompt_id"
    )
    encoded_df = encode_prompts(pending_df, vocabulary, max_len, system=system)
    generated_df = batch_generate(encoded_df, model, "prompt_id", sampling)
    append_responses(add_response(generated_df, vocabulary, stop), reused=False)
    return prompts.sparkSession.read.schema(_RESUMED_SCHEMA).parquet(table)


def export_generation_requests(
    prompts: DataFrame, model: str, output: str
) -> DataFrame:
    """Overwrite ``output`` with one JSON request line per prompt, and return the parsed requests."""
    rendered_df = add_inference_prompt(prompts.filter(F.col("instruction").isNotNull()))
    lines_df = requests.build_generation_requests(rendered_df, model).select("request")
    lines_df.write.mode("overwrite").text(output)
    return read_requests(prompts.sparkSession, output)


def answer_requests(
    request_log_df: DataFrame,
    served_models_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    output: str,
) -> DataFrame:
    """Deduplicate and answer logged requests; overwrite and return the table at ``output``.

    The table is partitioned by status: ``status=ok/`` for responses, plus one per rejection reason.
    """
    validated_df = repartition_by_key(
        requests.validate_requests(request_log_df, served_models_df), "request_id"
    )
    return save_table(
        requests.answer_requests(validated_df, models, vocabulary), output, ["status"]
    )


def build_serving_models(
    served_models_df: DataFrame, base_model: NextTokenModel, tuned_model: NextTokenModel
) -> tuple[DataFrame, dict[str, NextTokenModel]]:
    """Return serving settings and models, mapping every weight set except ``tuned`` to the base model."""
    weight_set = F.when(F.col("weight_set") == "tuned", "tuned").otherwise("base")
    return served_models_df.withColumn("weight_set", weight_set), {
        "base": base_model,
        "tuned": tuned_model,
    }


def compare_served_models(
    prompts: DataFrame,
    served_models_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    output: str,
) -> DataFrame:
    """Run every prompt through every served model; overwrite and return the table at ``output``."""
    rendered_df = add_inference_prompt(prompts.filter(F.col("instruction").isNotNull()))
    pairs_df = requests.cross_join_served_models(
        rendered_df.select("prompt_id", "prompt"), served_models_df
    )
    inputs_df = pairs_df.withColumn(
        "text", with_system_prompt(F.col("system_prompt"), F.col("prompt"))
    )
    key_cols = ["prompt_id", "model"]
    encoded_df = requests.encode_within_context(inputs_df, vocabulary)
    responses_df = requests.generate_responses(encoded_df, models, vocabulary, key_cols)
    result_cols = ["prompt_tokens", "truncated", "new_ids", "response", "stopped"]
    return save_table(responses_df.select(*key_cols, *result_cols), output)


def answer_open_chats(
    turns_df: DataFrame,
    served_models_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    output: str,
) -> DataFrame:
    """Reply to unanswered chats with every served model; overwrite and return the table at ``output``."""
    key_cols = ["conv_id", "model"]
    encoded_df = encode_open_chats(turns_df, served_models_df, vocabulary)
    responses_df = requests.generate_responses(
        repartition_by_key(encoded_df, "conv_id"), models, vocabulary, key_cols
    )
    result_cols = ["turns_used", "prompt_tokens", "new_ids", "response"]
    return save_table(responses_df.select(*key_cols, *result_cols), output)
