"""Mix sources to target weights with weighted fair queueing, using built-in Spark functions.

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish time
is the cumulative size of its queue, including itself, divided by the source's target. When sorted
by finish time, every prefix of the mix matches the target proportions to within one document per
source, so the mix can be truncated at the budget. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative, require_positive
from tuneprep.defaults import SEED
from tuneprep.llm.expressions import WORD_PATTERN
from tuneprep.llm.tables import with_running_sum, store
from tuneprep.operators.layout import broadcast_if_small


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix, created by :func:`plan_mix`.

    ``documents`` has every row of ``corpus`` with its ``size``, ``source_size`` and ``target``.
    ``schedule`` has one row each time a document is sampled, with its zero-based ``epoch`` and its
    ``mix_offset``, the cumulative size of all preceding rows.
    """

    corpus: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for every input row."""
        sampled_sizes = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        sampled_size = F.coalesce("taken", F.lit(0)).alias("taken")
        joined = self.documents.join(sampled_sizes, "row", "left")
        return joined.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source"
        )

    def arrange(self) -> DataFrame:
        """Return the sampled corpus rows in mix order, with ``epoch`` and ``mix_offset``."""
        # A single key of a primitive type lets the join reuse the deduplication shuffle.
        join_key = F.concat_ws(" ", "content", "doc_id").alias("key")
        rows = self.corpus.select("doc_id", _row_hash(), F.struct("*").alias("columns"))
        deduplicated = rows.select(join_key, "columns").dropDuplicates(["key"])
        scheduled = deduplicated.join(
            self.schedule.select(join_key, "epoch", "mix_offset"), "key"
        )
        columns = F.col("columns")
        for name in ("epoch", "mix_offset"):
            columns = columns.withField(name, F.col(name))
        return (
            scheduled.select(columns.alias("columns"))
            .select("columns.*")
            .orderBy("mix_offset")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = SEED,
) -> MixPlan:
    """Sample and order ``docs (doc_id, source, text)`` according to ``weights (source, weight)``.

    ``size`` defaults to a document's word count, and ``budget`` defaults to the sum of all sizes.
    A source's target is its weighted share of the budget, capped at ``max_epochs`` times its size;
    any excess is redistributed to the other sources by weight. The mix ends with the document that
    brings it closest to the budget. It depends on the seed, but not on partitioning or retries.

    Null is treated as a separate source. Sources without a positive weight and documents without a
    positive size are never sampled. Multiple weights for a source are summed. Duplicate rows and
    rows with a null id are regular documents. Ties in finish time are broken by source. Other
    columns, regardless of name, are only used to distinguish rows. Texts are never truncated, and
    empty input produces an empty mix.
    """
    require_positive(max_epochs=max_epochs)
    require_non_negative(budget=budget or 0)
    size = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = store(
        docs.select("doc_id", "source", _row_hash(), size, row_id), "sizes"
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter(F.col("weight") > 0)
    valid_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        _join_by_source(source_sizes, valid_weights).fillna({"weight": 0.0}), "sources"
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _with_targets(sources, budget, max_epochs).drop("weight")
    documents = _join_by_source(doc_sizes, broadcast_if_small(targets))

    epochs = F.least(F.ceil(F.col("target") / F.col("source_size")), F.lit(max_epochs))
    queued = (
        documents.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs.cast("int") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "content"))
        .drop("source_size")
    )
    sort_keys = ["epoch", "draw", "doc_id", "size", "row"]
    queued = with_running_sum(
        queued, "served", F.col("size"), sort_keys, per=["source"]
    )
    finish_times = queued.withColumn("finish", F.col("served") / F.col("target")).drop(
        "draw", "target"
    )
    ordered = with_running_sum(
        finish_times, "mixed", F.col("size"), ["finish", "source", "served"]
    )
    schedule = ordered.filter(2 * F.col("mixed") - F.col("size") <= 2 * budget)
    offset = (F.col("mixed") - F.col("size")).alias("mix_offset")
    output_columns = ["row", "doc_id", "source", "content", "size", "epoch"]
    return MixPlan(docs, documents, schedule.select(*output_columns, offset))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in source code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_running_sum(sources, "rank", F.lit(1), ["unnamed", "source"])
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target``, raising the allocation per unit weight until no more sources are capped."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    rate = 0.0
    while True:
        capped = cap <= rate * weight
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))
        ).first()
        next_rate = (
            (budget - (allocated or 0)) / uncapped_weight if uncapped_weight else rate
        )
        if next_rate <= rate:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), rate * weight)
            )
        rate = next_rate


def _join_by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed = right.withColumnRenamed("source", "of_source")
    join_condition = F.col("source").eqNullSafe(F.col("of_source"))
    return left.join(renamed, join_condition, "left").drop("of_source")


def _row_hash() -> Column:
    """Hash the whole row to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.to_json(F.struct("*").dropFields("text")), "text").alias(
        "content"
    )
