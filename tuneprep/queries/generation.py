"""Queries for generating completions and analyzing the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.models.sampling import GREEDY
from tuneprep.operators import completions, generation
from tuneprep.operators.formatting import add_inference_prompt
from tuneprep.operators.splits import filter_split
from tuneprep.plans import generation as jobs
from tuneprep.queries.inputs import (
    prepare_records,
    get_slot_model,
    vocabulary,
    load_repartitioned_table,
)
from tuneprep.queries.sql import INFERENCE_PROMPT_SQL
from tuneprep.sources import scratch
from tuneprep.sources.tables import load_table

FORMAT_INFERENCE_PROMPT_SQL = (
    f"SELECT prompt_id, {INFERENCE_PROMPT_SQL} AS prompt FROM prompts"
)


def format_inference_prompt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each prompt with the training template, up to the start of the response."""
    return add_inference_prompt(load_table(spark, sf_dir, "prompts")).select(
        "prompt_id", "prompt"
    )


def batch_generate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend each prompt's token IDs with the tuned model, using greedy decoding."""
    tuned_model = get_slot_model(spark, sf_dir, "tuned")
    generated = generation.batch_generate(
        _load_encoded_prompts(spark, sf_dir), tuned_model, "prompt_id", GREEDY
    )
    return generated.select(
        "prompt_id", "output_ids", F.array_size("new_ids").alias("new_tokens")
    )


def generate_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a completion for each prompt from the tuned model."""
    prompts = load_repartitioned_table(spark, sf_dir, "prompts")
    tuned_model = get_slot_model(spark, sf_dir, "tuned")
    output = scratch.create_scratch_folder(spark, "completions")
    return jobs.generate_completions(prompts, tuned_model, vocabulary(spark), output)


def compare_base_and_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prompt's base and tuned completions and the position where they diverge."""
    base_model, tuned_model = (
        get_slot_model(spark, sf_dir, name) for name in ("base", "tuned")
    )
    encoded = _load_encoded_prompts(spark, sf_dir)
    return generation.compare_models(
        encoded, base_model, tuned_model, vocabulary(spark), "prompt_id"
    )


def generate_for_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tuned model's response and the expected response for each test example."""
    test_records = filter_split(
        prepare_records(load_repartitioned_table(spark, sf_dir, "instruction_records")),
        "test",
    )
    encoded = generation.encode_prompts(test_records, vocabulary(spark))
    tuned_model = get_slot_model(spark, sf_dir, "tuned")
    return generation.answer_examples(
        encoded, tuned_model, vocabulary(spark), "record_id"
    )


def resume_generation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a response for each prompt, reusing existing responses and generating the rest."""
    return jobs.resume_generation(
        load_table(spark, sf_dir, "prompts"),
        load_table(spark, sf_dir, "model_outputs"),
        get_slot_model(spark, sf_dir, "tuned"),
        vocabulary(spark),
        scratch.create_scratch_folder(spark, "responses"),
    )


def decode_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the tokens generated by each attempt, excluding the prompt."""
    return _load_decoded_attempts(spark, sf_dir).select(
        "output_id", "new_tokens", "completion"
    )


def cut_at_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate each attempt's completion at the stop sequence."""
    responses = completions.add_response(
        _load_decoded_attempts(spark, sf_dir), vocabulary(spark)
    )
    return responses.select("output_id", "response", "stopped")


def collect_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prompt with its latest valid response, or nulls if it has none."""
    prompts, outputs = (
        load_table(spark, sf_dir, name) for name in ("prompts", "model_outputs")
    )
    return completions.collect_completions(prompts, outputs, vocabulary(spark))


def completion_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize attempt outcomes and completion lengths for each model."""
    outputs = load_table(spark, sf_dir, "model_outputs")
    return completions.compute_completion_stats(outputs, vocabulary(spark))


def _load_encoded_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return generation.encode_prompts(
        load_repartitioned_table(spark, sf_dir, "prompts"), vocabulary(spark)
    )


def _load_decoded_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    outputs = load_table(spark, sf_dir, "model_outputs")
    return completions.decode_attempts(outputs, vocabulary(spark))
