"""Convert chat logs to instruction records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN_BITS = 10
_NUM_SALT_BUCKETS = 4096


def conversations_to_records(turns: DataFrame) -> DataFrame:
    """Return one record per user turn: ``conv_id, turn, instruction, input, output``.

    The output is the assistant's next turn and the input is the conversation's first system turn;
    either may be null. Rows with the same turn and role are deduplicated to the minimum text.

    User turns are paired with replies by aggregating on turn, so no task holds a whole
    conversation. The join with the system turn is salted by turn range to spread out long
    conversations; short ones have a single salt value and add no overhead.
    """
    valid_turns = turns.dropna(subset=["turn", "role", "text"])
    role = F.col("role")
    user_turn = F.when(role == "user", F.col("turn")).otherwise(
        F.try_subtract("turn", F.lit(1))
    )
    pairs = (
        valid_turns.filter(role.isin("user", "assistant"))
        .groupBy("conv_id", user_turn.alias("turn"))
        .agg(
            F.min(F.when(role == "user", F.col("text"))).alias("instruction"),
            F.min(F.when(role == "assistant", F.col("text"))).alias("output"),
        )
        .filter(F.col("instruction").isNotNull())
    )
    system_prompts = (
        valid_turns.filter(role.isin("user", "system"))
        .groupBy("conv_id")
        .agg(
            F.min(F.when(role == "system", F.struct("turn", "text")))["text"].alias(
                "input"
            ),
            F.collect_set(F.when(role == "user", _salt())).alias("salts"),
        )
        .filter(F.col("input").isNotNull())
        .select("conv_id", F.explode("salts").alias("salt"), "input")
    )
    joined = pairs.withColumn("salt", _salt()).join(
        system_prompts, ["conv_id", "salt"], "left"
    )
    return joined.select("conv_id", "turn", "instruction", "input", "output")


def _salt() -> Column:
    return F.pmod(F.hash(F.shiftright("turn", _TURN_BITS)), F.lit(_NUM_SALT_BUCKETS))
