"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or blank
text has only the end token. There is no pruning: every n-gram is counted in Spark and stored in a
per-order table of sorted hashes, which workers memory-map.

Lower orders use continuation counts: the number of *distinct* longer n-grams that end in a given
n-gram. To compute them without shuffling any words, orders are built from highest to lowest, with
one pass over the texts each. An n-gram that occurs c times adds 1/c per occurrence, summing to 1.
"""

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.llm.blocks import estimate_num_buckets
from tuneprep.llm.expressions import with_struct_fields
from tuneprep.llm.hash_tables import Entries, HashTable, sum_by_key
from tuneprep.llm.words import Words, iter_chunk_slices, extend_hashes, mix64
from tuneprep.session import ship_package
from tuneprep.sources import filesystem, scratch

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _END = mix64(np.array([1, 2]))
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"
_MANIFEST_FILENAME = "model.json"
_MAX_MANIFEST_BYTES = 2**20


@dataclass(frozen=True)
class _Order:
    """Counts and discounts for the n-grams of one order.

    The table's first column is the n-gram count. Below the highest order, this is the continuation
    count (distinct preceding words), and two more columns describe the n-gram as a context: the
    sums of its continuations' counts and discounts. For unigrams, the last column is the raw count.
    """

    table: HashTable
    discounts: tuple[float, float, float]
    distinct: int
    total: int
    discounted: float

    @classmethod
    def measure(cls, spark: SparkSession, table: HashTable) -> "_Order":
        count = F.round("count").cast("long")
        n_keys = F.col("keys")
        conditions = [count == 1, count == 2, count == 3, count == 4, count > 0]
        sums = [F.sum(F.when(cond, n_keys)) for cond in conditions] + [
            F.sum(count * n_keys)
        ]
        row = table.value_counts(spark, ["count"]).agg(*sums).first()
        n1, n2, n3, n4, distinct, total = (value or 0 for value in row)
        discounts = estimate_discounts(n1, n2, n3, n4)
        discount_mass = float(np.dot(discounts, [n1, n2, distinct - n1 - n2]))
        return cls(table, discounts, distinct, total, discount_mass)

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, metadata: dict) -> "_Order":
        name, shard_bits, width = metadata["table"]
        table = HashTable.open(spark, filesystem.join(folder, name), shard_bits, width)
        return cls(
            **metadata | {"table": table, "discounts": tuple(metadata["discounts"])}
        )

    def describe(self) -> dict:
        return vars(self) | {
            "table": [self.table.name, self.table.shard_bits, self.table.width]
        }

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0, *self.discounts]).take(
            np.minimum(counts, 3).astype(np.int64)
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, with ``orders`` ascending from unigrams."""

    orders: tuple[_Order, ...]

    @property
    def train_tokens(self) -> int:
        return self.orders[-1].total

    @property
    def vocabulary_size(self) -> int:
        return self.orders[0].distinct


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    text_bytes_per_task: int = 8 * 2**20,
    folder: str | None = None,
) -> KneserNeyModel:
    """Train a model on the n-grams of the ``text`` column, without deduplicating rows.

    Empty input yields an empty vocabulary, and the unknown token gets probability 1. The model
    outlives the Spark application only if saved to ``folder``, which must not already contain one.
    """
    require_positive(order=order)
    spark = docs.sparkSession
    folder = folder or scratch.create_scratch_folder(spark, "language-model")
    manifest_path = filesystem.join(folder, _MANIFEST_FILENAME)
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} holds a model already")
    ship_package(spark)
    texts = docs.select(F.col("text").cast("string"))
    num_shards = estimate_num_buckets(texts, text_bytes_per_task)
    higher: tuple[_Order, ...] = ()
    for length in range(order, 0, -1):
        dtypes = [np.float64] * 4 if length == 1 else [np.float32] * 3
        entries_fn = partial(_build_ngram_entries, length=length, higher=higher)
        table = sum_by_key(
            texts, entries_fn, dtypes if higher else [np.uint32], num_shards, folder
        )
        higher = (_Order.measure(spark, table), *higher)
    filesystem.write_bytes(
        spark, manifest_path, json.dumps([o.describe() for o in higher]).encode()
    )
    return KneserNeyModel(higher)


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model that was saved or moved to ``folder``. Its training must have completed."""
    manifest = filesystem.read_bytes(
        spark, filesystem.join(folder, _MANIFEST_FILENAME), _MAX_MANIFEST_BYTES
    )
    ship_package(spark)
    return KneserNeyModel(
        tuple(_Order.restore(spark, folder, o) for o in json.loads(manifest))
    )


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``unigram_score`` to every row.

    ``score`` is the log10 probability of the whole text. Out-of-vocabulary words map to a single
    unknown token. ``unigram_score`` is a baseline from a unigram model with add-one smoothing.
    Null and duplicate rows are scored normally, and existing columns with these names are replaced.
    Identical texts get the same score, texts are not truncated, and empty input returns no rows.
    """

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_chunk(texts[rows], model) for rows in iter_chunk_slices(texts)]
        )

    scored = with_struct_fields(docs, score_batch(F.col("text").cast("string")))
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each token, and each text's start offset.

    Each text begins with one start token, which represents a full start-of-text context and is
    not predicted.
    """
    words = Words.of(texts, lower=True)
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    starts = bounds[:-1]
    tokens = np.full(bounds[-1], _END)
    is_word = np.ones(len(tokens), bool)
    is_word[starts] = is_word[bounds[1:] - 1] = False
    tokens[is_word], tokens[starts] = words.hashes, _START
    ngrams = [tokens]
    for _ in range(order - 1):
        ngrams.append(extend_hashes(np.roll(ngrams[-1], 1), tokens))
        ngrams[-1][starts] = _START
    return ngrams, starts


def _build_ngram_entries(
    texts: pa.Array, length: int, higher: tuple[_Order, ...]
) -> Entries:
    """Return the key and count contributions of the ``length``-gram ending at each token."""
    ngrams, starts = _hash_ngrams(texts, length + len(higher))
    occurrences = np.ones(len(ngrams[0]))
    occurrences[starts] = 0
    if not higher:
        return ngrams[-1], [occurrences]

    weight = occurrences
    for order, keys in zip(higher[::-1], ngrams[::-1], strict=False):
        counts = np.maximum(np.rint(order.table.lookup(keys)[0]), 1)
        weight = weight / counts
    context_stats = [
        np.roll(weight * counts, -1),
        np.roll(weight * higher[0].discount(counts), -1),
    ]
    return ngrams[length - 1], [
        weight,
        *context_stats,
        *([occurrences] if length == 1 else []),
    ]


def _score_chunk(texts: pa.Array, model: KneserNeyModel) -> pa.StructArray:
    ngrams, starts = _hash_ngrams(texts, len(model.orders))
    unigrams = model.orders[0]
    uniform_prob = 1 / (model.vocabulary_size + 1)

    columns = unigrams.table.lookup(ngrams[0])
    occurrences = columns[-1]
    counts = np.rint(columns[0])
    mass = counts - unigrams.discount(counts) + unigrams.discounted * uniform_prob
    probs = (
        mass / unigrams.total if unigrams.total else np.full(len(mass), uniform_prob)
    )
    for order, keys in zip(model.orders[1:], ngrams[1:], strict=True):
        total = np.roll(np.rint(columns[1]), 1)
        discount_mass = np.roll(columns[2], 1)
        columns = order.table.lookup(keys)
        counts = np.rint(columns[0])
        mass = counts - order.discount(counts) + discount_mass * probs
        probs = np.divide(mass, total, out=probs, where=total > 0)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    add_one_probs = (occurrences + 1) / (model.train_tokens + model.vocabulary_size + 1)
    fields = {
        "n_tokens": sum_per_text(np.ones(len(probs), np.int64)),
        "n_known": sum_per_text((occurrences > 0).astype(np.int64)),
        "unigram_score": sum_per_text(np.log10(add_one_probs)),
        "score": sum_per_text(np.log10(probs)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
