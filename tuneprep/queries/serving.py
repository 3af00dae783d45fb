"""Queries for building, validating, auditing and answering model server requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.models.slot_model import SlotModel, load_slot_models
from tuneprep.operators import requests
from tuneprep.operators.formatting import add_inference_prompt
from tuneprep.plans import generation as jobs
from tuneprep.plans.training import load_saved_model
from tuneprep.queries.inputs import (
    pretrained_model,
    vocabulary,
    load_repartitioned_table,
)
from tuneprep.queries.sql import INFERENCE_PROMPT_SQL
from tuneprep.queries.training import finetune_on_train_split
from tuneprep.sources import scratch
from tuneprep.sources.tables import load_table

TUNED_MODEL_NAME = "helper-tuned"


def generation_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a JSON request for each prompt with an instruction, keyed by ``prompt_id``."""
    prompts = load_table(spark, sf_dir, "prompts").filter(
        F.col("instruction").isNotNull()
    )
    request_bodies = requests.build_generation_requests(
        add_inference_prompt(prompts), TUNED_MODEL_NAME
    )
    return request_bodies.select("prompt_id", "request")


EXPORT_GENERATION_REQUESTS_SQL = f"""
SELECT '{TUNED_MODEL_NAME}' AS model, {INFERENCE_PROMPT_SQL} AS prompt, false AS stream
FROM prompts WHERE instruction IS NOT NULL
"""


def export_generation_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write request files for all prompts and return the requests as a server would parse them."""
    prompts = load_table(spark, sf_dir, "prompts")
    output = scratch.create_scratch_folder(spark, "requests")
    return jobs.export_generation_requests(prompts, TUNED_MODEL_NAME, output)


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each logged request and return it with its validation status."""
    validated = requests.validate_requests(*_load_serving_tables(spark, sf_dir))
    return validated.select("request_id", "status", "model", "prompt", "stream")


def request_context_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report prompt token counts and requests exceeding the context length per served model."""
    request_log, served_models = _load_serving_tables(spark, sf_dir)
    validated = requests.validate_requests(request_log, served_models)
    return requests.audit_request_lengths(validated, served_models, vocabulary(spark))


def answer_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a response to each logged request using the requested model's settings."""
    request_log = load_table(spark, sf_dir, "request_log")
    output = scratch.create_scratch_folder(spark, "answers")
    return jobs.answer_requests(
        request_log, *_load_serving_models(spark, sf_dir), vocabulary(spark), output
    )


def compare_served_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each prompt through every served model to test their settings before release."""
    prompts = load_repartitioned_table(spark, sf_dir, "prompts")
    output = scratch.create_scratch_folder(spark, "trials")
    return jobs.compare_served_models(
        prompts, *_load_serving_models(spark, sf_dir), vocabulary(spark), output
    )


def answer_open_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a reply from every served model for each conversation ending in a user turn."""
    turns = load_table(spark, sf_dir, "conversations")
    output = scratch.create_scratch_folder(spark, "replies")
    return jobs.answer_open_chats(
        turns, *_load_serving_models(spark, sf_dir), vocabulary(spark), output
    )


def answer_with_tuned_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune and save the pretrained model, then reload it to answer the logged requests."""
    base_model = pretrained_model(spark, sf_dir)
    model_path = scratch.create_scratch_folder(spark, "tuned")
    finetune_on_train_split(spark, sf_dir, base_model, model_path)
    request_log, served_models = _load_serving_tables(spark, sf_dir)
    serving_args = jobs.build_serving_models(
        served_models,
        base_model,
        load_saved_model(spark, model_path, base_model.eos_id),
    )
    output = scratch.create_scratch_folder(spark, "answers")
    return jobs.answer_requests(request_log, *serving_args, vocabulary(spark), output)


def _load_serving_models(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, dict[str, SlotModel]]:
    models = load_slot_models(
        load_table(spark, sf_dir, "model_weights"), vocabulary(spark).eos_id
    )
    return load_table(spark, sf_dir, "served_models"), models


def _load_serving_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "request_log"), load_table(
        spark, sf_dir, "served_models"
    )
