"""Build model inputs from conversation history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneprep.functions.tokens import encode
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.requests import cross_join_served_models

ASSISTANT_PREFIX = "assistant:"

_NUM_SALT_BUCKETS = 256


def encode_open_chats(
    turns: DataFrame, served_models: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build ``input_ids`` for each served model and each conversation ending in a user turn.

    The input consists of the system prompt, the latest ``turns_used`` turns that fit the context
    window (at least one) and the assistant prefix. Incomplete rows are dropped, and duplicate turns
    are deduplicated by keeping the minimum by role and text.

    A context window cannot hold more turns than tokens. Older turns are dropped while the data is
    still salted across partitions, so no task collects an unbounded conversation and only turns
    that might be used are tokenized.
    """
    max_turns = served_models.agg(F.max("num_ctx")).first()[0] or 0
    recency_window = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    salted = (
        turns.dropna(subset=["turn", "role", "text"])
        .withColumn("salt", F.pmod(F.hash("turn"), F.lit(_NUM_SALT_BUCKETS)))
        .repartition("conv_id", "salt")
        .groupBy("conv_id", "salt", "turn")
        .agg(F.min(F.struct("role", "text")).alias("said"))
        .withColumn(
            "age", F.row_number().over(recency_window.partitionBy("conv_id", "salt"))
        )
        .filter(F.col("age") <= max_turns)
    )
    turn_text = F.concat("said.role", F.lit(": "), "said.text", F.lit("\n\n"))
    histories = (
        salted.withColumn("age", F.row_number().over(recency_window))
        .withColumn("last_role", F.first("said.role").over(recency_window))
        .filter((F.col("age") <= max_turns) & (F.col("last_role") == "user"))
        .select(
            "conv_id",
            F.struct("age", encode(turn_text, vocabulary).alias("ids")).alias("turn"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn"))["ids"].alias("history"))
    )

    system_ids = encode(F.concat("system_prompt", F.lit("\n\n")), vocabulary)
    models = served_models.withColumn("system_ids", F.coalesce(system_ids, F.array()))
    assistant_prefix_ids = F.lit(
        [int(i) for i in vocabulary.encode([ASSISTANT_PREFIX])[0]]
    )
    token_budget = (
        F.col("num_ctx") - F.size("system_ids") - F.size(assistant_prefix_ids)
    )
    history_ids = F.flatten(F.reverse(F.slice("history", 1, F.col("turns_used"))))
    return (
        cross_join_served_models(histories, models)
        .withColumn(
            "turns_used",
            F.greatest(_truncate_history(F.col("history"), token_budget), F.lit(1)),
        )
        .withColumn(
            "input_ids",
            F.slice(
                F.concat("system_ids", history_ids, assistant_prefix_ids),
                1,
                F.col("num_ctx"),
            ),
        )
        .drop("history", "system_ids")
    )


def _truncate_history(history: Column, token_budget: Column) -> Column:
    def accumulate_turn(acc: Column, ids: Column) -> Column:
        remaining = acc["room"] - F.size(ids)
        turn_count = acc["turns"] + (remaining >= 0).cast("int")
        return F.struct(remaining.alias("room"), turn_count.alias("turns"))

    initial = F.struct(
        token_budget.cast("bigint").alias("room"), F.lit(0).alias("turns")
    )
    return F.aggregate(history, initial, accumulate_turn)["turns"]
