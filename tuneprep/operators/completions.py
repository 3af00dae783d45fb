"""Decode and summarize raw model outputs.

An *attempt* is identified by ``output_id``; its row may be delivered more than once. It is *usable*
if it has both ``input_ids`` and ``output_ids``. Prompt tokens are stripped before any shuffle, and
only attempts that contribute to the result are decoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import MAX_NEW_TOKENS, STOP_TEXT
from tuneprep.functions.text import truncate_at_stop, word_count
from tuneprep.functions.tokens import decode, ids_after_prompt, ids_before
from tuneprep.models.vocabulary import Vocabulary


def strip_prompt(outputs: DataFrame) -> DataFrame:
    """Replace ``input_ids`` and ``output_ids`` with ``new_ids`` (null for unusable attempts)."""
    new_ids = ids_after_prompt("input_ids", "output_ids")
    return outputs.withColumn("new_ids", new_ids).drop("input_ids", "output_ids")


def decode_completion(
    df: DataFrame, vocabulary: Vocabulary, skip_special: bool = True
) -> DataFrame:
    """Add the length of ``new_ids`` as ``new_tokens`` and the decoded text as ``completion``."""
    return df.withColumns(
        {
            "new_tokens": F.array_size("new_ids"),
            "completion": decode("new_ids", vocabulary, skip_special),
        }
    )


def decode_attempts(outputs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Deduplicate by ``output_id`` and add ``new_ids``, ``new_tokens`` and ``completion``."""
    return decode_completion(
        strip_prompt(outputs).dropDuplicates(["output_id"]), vocabulary
    )


def add_response(
    df: DataFrame, vocabulary: Vocabulary, stop: Column | str | None = STOP_TEXT
) -> DataFrame:
    """Decode ``new_ids`` up to the stop string as ``response`` and add a ``stopped`` flag.

    Decoding skips special tokens, so a stop string that is a special token is matched by ID.
    The EOS token is not matched when ``stop`` is a column: that form is used for sequences
    generated by this package, which already end at EOS.
    """
    if isinstance(stop, Column):
        special_ids = {
            t: i for t, i in vocabulary.special_ids.items() if t != vocabulary.eos_token
        }
        token_to_id = F.create_map(
            *(F.lit(part) for item in special_ids.items() for part in item)
        )
        stop_id = F.try_element_at(token_to_id.cast("map<string,int>"), stop)
    else:
        stop_id = F.lit(vocabulary.special_ids.get(stop))
    response_ids = ids_before(F.col("new_ids"), stop_id)
    text = F.col("_said")
    response = truncate_at_stop(F.col("_said"), F.lit(stop).cast("string"))
    stopped = (response != text) | (
        F.array_size(response_ids) < F.array_size("new_ids")
    )
    decoded = df.withColumn("_said", decode(response_ids, vocabulary))
    return decoded.withColumns({"response": response, "stopped": stopped}).drop("_said")


def get_latest_responses(
    outputs: DataFrame, vocabulary: Vocabulary, stop: str = STOP_TEXT
) -> DataFrame:
    """Return the latest usable attempt and its ``response`` for each prompt that has one."""
    usable = strip_prompt(
        outputs.dropna(subset=["prompt_id", "input_ids", "output_ids"])
    )
    latest = (
        usable.groupBy("prompt_id")
        .agg(_latest_usable_attempt())
        .select("prompt_id", "latest.*")
    )
    responses = add_response(latest, vocabulary, stop)
    return responses.select(
        "prompt_id", "output_id", "model", "finished_at", "response"
    )


def collect_completions(
    prompts: DataFrame,
    outputs: DataFrame,
    vocabulary: Vocabulary,
    stop: str = STOP_TEXT,
) -> DataFrame:
    """Return every prompt with its number of ``attempts`` and its latest usable attempt, if any.

    Attempts are aggregated to one row per prompt before the join, so heavily retried prompts do
    not cause skew.
    """
    attempts_by_prompt = (
        strip_prompt(outputs)
        .groupBy("prompt_id")
        .agg(F.count_distinct("output_id").alias("attempts"), _latest_usable_attempt())
    )
    joined = (
        prompts.select("prompt_id")
        .join(attempts_by_prompt, "prompt_id", "left")
        .select(
            "prompt_id", F.coalesce("attempts", F.lit(0)).alias("attempts"), "latest.*"
        )
    )
    responses = add_response(joined, vocabulary, stop)
    return responses.select("prompt_id", "attempts", "output_id", "model", "response")


def compute_completion_stats(
    outputs: DataFrame,
    vocabulary: Vocabulary,
    stop: str = STOP_TEXT,
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> DataFrame:
    """Aggregate attempt counts and lengths by model and finish reason (``finish``)."""
    finish_reason = (
        F.when(F.col("new_ids").isNull(), "failed")
        .when(F.col("stopped"), "stop")
        .when(F.array_contains("new_ids", vocabulary.eos_id), "eos")
        .when(F.col("new_tokens") >= max_new_tokens, "length")
        .otherwise("other")
    )
    n_words = F.when(F.col("response").isNotNull(), word_count("response"))
    return (
        add_response(decode_attempts(outputs, vocabulary), vocabulary, stop)
        .groupBy("model", finish_reason.alias("finish"))
        .agg(
            F.count("*").alias("outputs"),
            F.sum("new_tokens").alias("new_tokens"),
            F.avg(n_words).alias("mean_words"),
        )
    )


def _latest_usable_attempt() -> Column:
    """Select the latest usable attempt by ``finished_at``, with ties to the higher ``output_id``."""
    attempt = F.struct("finished_at", "output_id", "model", "new_ids")
    return F.max(F.when(F.col("new_ids").isNotNull(), attempt)).alias("latest")
