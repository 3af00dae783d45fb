"""Batch inference over a table of prompts. Rows are independent, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import CONTEXT_LENGTH, MAX_NEW_TOKENS
from tuneprep.functions.draws import derive_row_seed
from tuneprep.functions.prompts import (
    DEFAULT_TEMPLATE,
    PromptTemplate,
    with_system_prompt,
)
from tuneprep.functions.text import word_count
from tuneprep.functions.tokens import (
    generate_continuation,
    decode,
    shared_prefix_length,
)
from tuneprep.models.sampling import (
    GREEDY,
    DEFAULT_SAMPLING,
    NextTokenModel,
    SamplingConfig,
)
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.formatting import add_inference_prompt
from tuneprep.operators.layout import with_column_once
from tuneprep.operators.tokens import tokenize, truncate_tokens
from tuneprep.session import ship_package


def encode_prompts(
    prompts: DataFrame,
    vocabulary: Vocabulary,
    max_len: int = CONTEXT_LENGTH,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    system: str | None = None,
) -> DataFrame:
    """Render and tokenize prompts into ``input_ids``. Rows with a null instruction are dropped."""
    rendered = add_inference_prompt(
        prompts.filter(F.col("instruction").isNotNull()), template
    )
    rendered = rendered.withColumn(
        "prompt", with_system_prompt(F.lit(system), F.col("prompt"))
    )
    return truncate_tokens(tokenize(rendered, vocabulary, "prompt"), max_len=max_len)


def batch_generate(
    df: DataFrame,
    model: NextTokenModel,
    key: str,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    col: str = "input_ids",
) -> DataFrame:
    """Add the generated tokens as ``new_ids`` and the prompt plus those tokens as ``output_ids``.

    Sampling is deterministic given the seed and the row's ``key``, so task retries reproduce the
    same output and identical prompts with different keys are sampled independently.
    """
    ship_package(df.sparkSession)
    seed = derive_row_seed(sampling.seed, "generate", key)
    generated = with_column_once(
        df, "new_ids", _generate_new_ids(F.col(col), model, sampling, seed)
    )
    return generated.withColumn("output_ids", F.concat(col, "new_ids"))


def add_completions(
    encoded_df: DataFrame,
    model: NextTokenModel,
    vocabulary: Vocabulary,
    key: str,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Run :func:`batch_generate` and decode the generated tokens into ``completion``."""
    generated = batch_generate(encoded_df, model, key, sampling)
    return generated.withColumn("completion", decode("new_ids", vocabulary))


def compare_models(
    encoded_df: DataFrame,
    base_model: NextTokenModel,
    tuned_model: NextTokenModel,
    vocabulary: Vocabulary,
    key: str,
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> DataFrame:
    """Compare base and tuned completions, using greedy decoding so only the weights differ."""
    greedy = SamplingConfig(max_new_tokens, temperature=0.0)
    prompt_ids = F.col("input_ids")
    new_ids_by_model = F.struct(
        _generate_new_ids(prompt_ids, base_model, greedy, F.lit(0)).alias("base"),
        _generate_new_ids(prompt_ids, tuned_model, greedy, F.lit(0)).alias("tuned"),
    )
    generated = with_column_once(encoded_df, "both", new_ids_by_model).select(
        key, "both.*"
    )
    return generated.select(
        key,
        decode("base", vocabulary).alias("base_completion"),
        decode("tuned", vocabulary).alias("tuned_completion"),
        shared_prefix_length("base", "tuned").alias("shared_tokens"),
        (F.col("base") == F.col("tuned")).alias("same"),
    )


def answer_examples(
    encoded_df: DataFrame,
    model: NextTokenModel,
    vocabulary: Vocabulary,
    key: str,
    sampling: SamplingConfig = GREEDY,
) -> DataFrame:
    """Return the model's completion with each example's expected ``output``, for evaluation."""
    last_id = F.try_element_at("new_ids", F.lit(-1))
    return add_completions(encoded_df, model, vocabulary, key, sampling).select(
        key,
        F.col("output").alias("expected"),
        "completion",
        word_count("output").alias("expected_len"),
        word_count("completion").alias("completion_len"),
        last_id.eqNullSafe(model.eos_id).alias("finished"),
    )


def _generate_new_ids(
    ids: Column, model: NextTokenModel, sampling: SamplingConfig, seed: Column
) -> Column:
    temperature = F.lit(float(sampling.temperature))
    return generate_continuation(
        ids, {"": model}, F.lit(""), temperature, seed, sampling.max_new_tokens
    )
