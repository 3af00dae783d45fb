"""Build, validate and answer JSON generation requests in batch.

``requests_df`` has ``request_id`` and ``body`` columns; a request may be delivered more than once.
``served_models_df`` has one row of settings per model name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative
from tuneprep.defaults import MAX_NEW_TOKENS, SEED
from tuneprep.functions.draws import derive_row_seed
from tuneprep.functions.exact_json import parse_exact_tagged_values
from tuneprep.functions.prompts import with_system_prompt
from tuneprep.functions.strict_json import (
    boolean_value,
    parse_tagged_values,
    parse_single_value,
    string_value,
)
from tuneprep.functions.text import has_content
from tuneprep.functions.tokens import generate_continuation, encode
from tuneprep.models.sampling import NextTokenModel
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.completions import add_response
from tuneprep.operators.layout import (
    broadcast_if_small,
    repartition_by_key,
    with_column_once,
)
from tuneprep.operators.tokens import count_tokens

MAX_SERVED_MODELS = 10_000


def build_generation_requests(
    df: DataFrame, model: str, col: str = "prompt"
) -> DataFrame:
    """Add ``request``, a single-line JSON request for a non-streaming response from ``model``."""
    request = F.struct(
        F.lit(model).alias("model"),
        F.col(col).alias("prompt"),
        F.lit(False).alias("stream"),
    )
    return df.withColumn("request", F.to_json(request))


def validate_requests(requests_df: DataFrame, served_models_df: DataFrame) -> DataFrame:
    """Deduplicate and parse requests, then add their model settings and a validation ``status``.

    ``model``, ``prompt`` and ``stream`` are null if missing from the body or of the wrong JSON type.
    The status is ``malformed``, ``unknown_model``, ``no_prompt`` or ``ok``. For ``ok`` rows, ``text``
    is the model input: the model's system prompt, if any, a blank line and the prompt.
    """
    body, fields = F.col("body"), F.col("fields")
    is_object = parse_single_value(body, "struct<model string>").isNotNull()
    keys = ["model", "prompt", "stream"]
    deduplicated_df = requests_df.select("request_id", "body").dropDuplicates(
        ["request_id"]
    )
    jvm_parsed_df = with_column_once(
        deduplicated_df, "fields", F.when(is_object, parse_tagged_values(body, keys))
    )
    fallback_fields = parse_exact_tagged_values(F.when(fields.isNull(), body), keys)
    parsed_df = with_column_once(
        jvm_parsed_df, "fields", F.coalesce(fields, fallback_fields)
    ).select(
        "request_id",
        fields.isNull().alias("malformed"),
        string_value(fields["model"]).alias("model"),
        string_value(fields["prompt"]).alias("prompt"),
        boolean_value(fields["stream"]).alias("stream"),
    )

    settings_df = broadcast_if_small(served_models_df.withColumn("served", F.lit(True)))
    status = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("served").isNull(), "unknown_model")
        .when(~has_content("prompt"), "no_prompt")
        .otherwise("ok")
    )
    text = with_system_prompt(F.col("system_prompt"), F.col("prompt"))
    return (
        parsed_df.join(settings_df, "model", "left")
        .withColumn("status", status)
        .withColumn("text", F.when(F.col("status") == "ok", text))
        .drop("malformed", "served")
    )


def answer_requests(
    validated_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    max_new_tokens: int = MAX_NEW_TOKENS,
    seed: int = SEED,
) -> DataFrame:
    """Generate responses for :func:`validate_requests` rows using ``models``, keyed by weight set.

    Each request uses its own model's context length, temperature and stop string, in a single pass.
    Rejected requests are retained, with nulls in every column after ``status``.
    """
    encoded_df = encode_within_context(validated_df, vocabulary)
    responses_df = generate_responses(
        encoded_df, models, vocabulary, ["request_id"], max_new_tokens, seed
    )
    return responses_df.select(
        "request_id", "status", "prompt_tokens", "new_ids", "response"
    )


def cross_join_served_models(
    df: DataFrame, served_models_df: DataFrame, max_models: int = MAX_SERVED_MODELS
) -> DataFrame:
    """Cross join ``df`` with the served model settings; raise if there are over ``max_models`` models."""
    if served_models_df.count() > max_models:
        raise ValueError(f"more than {max_models} served models")
    settings = served_models_df.agg(F.collect_list(F.struct("*"))).scalar()
    return df.withColumn("_settings", settings).select(
        *df.columns, F.inline("_settings")
    )


def encode_within_context(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` as ``input_ids``, truncate to ``num_ctx`` tokens and add a ``truncated`` flag."""
    input_ids = F.col("input_ids")
    max_len = F.col("num_ctx")
    truncation_cols = {
        "input_ids": F.slice(input_ids, 1, max_len),
        "truncated": F.array_size(input_ids) > max_len,
    }
    return df.withColumn("input_ids", encode("text", vocabulary)).withColumns(
        truncation_cols
    )


def generate_responses(
    encoded_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    key_cols: Sequence[str],
    max_new_tokens: int = MAX_NEW_TOKENS,
    seed: int = SEED,
) -> DataFrame:
    """Generate from ``input_ids`` using each row's ``weight_set``, ``temperature`` and ``stop_text``.

    Adds ``prompt_tokens``, ``new_ids``, ``response`` and ``stopped``. Each row's sampling seed is
    derived from ``seed`` and ``key_cols``.
    """
    require_non_negative(max_new_tokens=max_new_tokens)
    new_ids = generate_continuation(
        F.col("input_ids"),
        models,
        F.col("weight_set"),
        F.col("temperature"),
        derive_row_seed(seed, "generate", *key_cols),
        max_new_tokens,
    )
    token_counts_df = encoded_df.withColumn("prompt_tokens", F.array_size("input_ids"))
    generated_df = with_column_once(token_counts_df, "new_ids", new_ids)
    return add_response(generated_df, vocabulary, F.col("stop_text"))


def audit_request_lengths(
    validated_df: DataFrame, served_models_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Summarize prompt token counts and context overflows of valid requests for each served model."""
    accepted_df = repartition_by_key(
        validated_df.filter(F.col("status") == "ok"), "request_id"
    )
    usage_df = (
        count_tokens(accepted_df, vocabulary)
        .groupBy("model")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("n_tokens") > F.col("num_ctx")).alias("over_context"),
            F.sum("n_tokens").alias("total_tokens"),
            F.max("n_tokens").alias("max_tokens"),
        )
    )
    all_models_df = served_models_df.select("model").join(usage_df, "model", "left")
    return all_models_df.fillna(0, ["requests", "over_context", "total_tokens"])
