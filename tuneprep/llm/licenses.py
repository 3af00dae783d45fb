"""Detect license notices with a paragraph classifier, using only built-in Spark functions.

A logistic regression on unigrams and bigrams labels each paragraph with a license family or as
unknown. Its probabilities are calibrated on held-out examples. A prediction is confirmed if the
paragraph is also similar to one of that family's standard notices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.llm import logistic
from tuneprep.llm.expressions import bind, extract_matches, sanitize_text
from tuneprep.llm.license_notices import NOTICES, UNKNOWN, generate_example_paragraphs
from tuneprep.llm.tables import create_local_df

# A line break ends a paragraph unless it wraps a sentence (no ".!?" before it, lowercase after it).
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?![ \t#*/]*+\p{Ll}))"
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
)
STOP_WORDS += ("of", "on", "or", "that", "the", "this", "to", "was", "with")

_BIAS_FEATURE = ""
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LicenseModel:
    """A classifier in two small tables: ``weights (gram, weights)`` and
    ``templates (family, templates)``.

    Weight arrays follow the order of ``families``. ``words`` is the vocabulary of the n-grams.
    """

    families: tuple[str, ...]
    words: tuple[str, ...]
    weights: DataFrame
    templates: DataFrame


def train_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 20_000,
    max_features: int = 20_000,
) -> LicenseModel:
    """Fit the classifier on ``examples (text, family)``, which default to augmented notices.

    At most ``max_examples`` rows are sampled by hash; a null family is treated as unknown. The
    features are the n-grams of the notices plus the ``max_features`` most frequent in the sample.
    About a fifth of the distinct texts are held out for calibration.
    """
    require_positive(max_examples=max_examples, max_features=max_features)
    schema = "text string, family string"
    if examples is None:
        examples = create_local_df(spark, generate_example_paragraphs(notices), schema)
    grams = bind(_words(sanitize_text("text")), _grams).alias("grams")
    notice_rows = (
        {"text": text, "family": name} for name in notices for text in notices[name]
    )
    templates = create_local_df(spark, notice_rows, schema).select("family", grams)

    labeled = examples.select(
        "text", F.coalesce("family", F.lit(UNKNOWN)).alias("family")
    )
    sample = labeled.orderBy(F.xxhash64("text", "family")).limit(max_examples)
    held_out = (F.pmod(F.hash("text"), F.lit(_HOLDOUT_INTERVAL)) == 0).alias("held_out")
    sample = sample.select("family", grams, held_out)
    counts = sample.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    top_grams = (
        counts.orderBy(F.desc("count"), "gram").limit(max_features).select("gram")
    )
    feature_rows = top_grams.union(templates.select(F.explode("grams"))).collect()
    features = sorted({_BIAS_FEATURE, *(row.gram for row in feature_rows)})

    families, weights = _fit_classifier(sample.collect(), features)
    rows = (
        {"gram": g, "weights": w}
        for g, w in zip(features, weights.T.tolist(), strict=True)
    )
    return LicenseModel(
        families,
        tuple(sorted({word for gram in features for word in gram.split()})),
        create_local_df(spark, rows, "gram string, weights array<double>"),
        templates.groupBy("family").agg(
            F.collect_list(_filter_bigrams(F.col("grams"))).alias("templates")
        ),
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``(doc_id, paragraph, family, probability, similarity, confirmed)`` per likely notice.

    ``paragraph`` is a zero-based index. A paragraph is unknown, and omitted, if all its words are
    out of vocabulary or no family reaches ``min_probability``. ``similarity`` is the bigram overlap
    coefficient with the family's closest notice: shared bigrams over the size of the smaller set.

    Null and empty texts have no paragraphs, and duplicate rows are reported once. A null id is
    treated as a regular id. Ties between families are broken by name. Other columns are ignored.
    Every paragraph is classified regardless of text length, and empty input returns no rows.
    """
    exploded = F.posexplode(F.split(sanitize_text("text"), PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )

    def extract_grams_if_in_vocab(words: Column) -> Column:
        return F.when(
            F.exists(words, lambda word: word.isin(*model.words)),
            F.array(_grams(words)),
        )

    paragraphs = docs.select("doc_id", exploded).select(
        "doc_id",
        "paragraph",
        F.xxhash64("text").alias("wording"),
        F.explode(bind(_words(F.col("text")), extract_grams_if_in_vocab)).alias(
            "grams"
        ),
    )
    features = paragraphs.withColumn(
        "n_pairs", F.size(_filter_bigrams(F.col("grams")))
    ).select(
        "doc_id", "paragraph", "wording", "n_pairs", F.explode("grams").alias("gram")
    )
    n_copies = F.count_if(F.col("gram") == _BIAS_FEATURE)
    logits = [F.sum(F.col("weights")[i]) / n_copies for i in range(len(model.families))]
    scored = (
        features.join(F.broadcast(model.weights), "gram")
        .groupBy("doc_id", "paragraph", "wording", "n_pairs")
        .agg(F.array(*logits).alias("logits"), F.collect_set("gram").alias("known"))
    )

    max_logit = F.array_max("logits")
    family = F.element_at(
        F.lit(list(model.families)), F.array_position("logits", max_logit).cast("int")
    )
    probability = 1 / F.aggregate(
        "logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
    )

    def compute_similarity(template: Column) -> Column:
        min_size = F.least(F.size(template), F.greatest("n_pairs", F.lit(3)))
        return F.try_divide(F.size(F.array_intersect("known", template)), min_size)

    similarity = F.coalesce(
        F.array_max(F.transform("templates", compute_similarity)), F.lit(0.0)
    )
    return (
        scored.withColumns({"family": family, "probability": probability})
        .filter(
            (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
        )
        .join(F.broadcast(model.templates), "family", "left")
        .select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            similarity.alias("similarity"),
        )
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **thresholds: float
) -> DataFrame:
    """Aggregate paragraph predictions into one row per distinct ``doc_id``, including null.

    ``license``, ``probability`` and ``similarity`` come from the most probable confirmed notice, or
    are ``unknown`` and null if there is none. ``families`` lists all confirmed families, and
    ``n_unconfirmed`` counts predictions that matched no template and are worth reviewing.
    See :func:`classify_paragraphs`.
    """
    confirmed = F.col("confirmed")
    detections = (
        classify_paragraphs(docs, model, **thresholds)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.max(
                F.when(confirmed, F.struct("probability", "similarity", "family"))
            ).alias("best"),
            F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    doc_ids = docs.select("doc_id").distinct()
    return doc_ids.join(
        detections, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        F.coalesce("families", F.array()).alias("families"),
        F.coalesce("n_unconfirmed", F.lit(0)).alias("n_unconfirmed"),
    )


def _fit_classifier(
    rows: Sequence, features: Sequence[str]
) -> tuple[tuple[str, ...], np.ndarray]:
    """Fit the classifier and return the families (unknown first) and their calibrated weights."""
    families = (UNKNOWN, *sorted({row.family for row in rows} - {UNKNOWN}))
    gram_index = {gram: i for i, gram in enumerate(features)}

    def build_split(held_out: bool) -> tuple[logistic.SparseRows, np.ndarray]:
        split = [row for row in rows if row.held_out == held_out]
        matrix = [
            [gram_index[gram] for gram in row.grams if gram in gram_index]
            for row in split
        ]
        labels = np.array([families.index(row.family) for row in split], np.int64)
        return logistic.SparseRows(matrix, len(features)), labels

    (train, train_labels), (holdout, holdout_labels) = build_split(False), build_split(
        True
    )
    if not train.height:
        raise ValueError("there are too few examples to train on")
    weights = logistic.fit_weights(train, train_labels, len(families))
    scale, shift = logistic.calibrate(holdout.times(weights), holdout_labels, shifted=0)
    weights *= scale
    weights[0, gram_index[_BIAS_FEATURE]] += shift
    return families, weights


def _words(text: Column) -> Column:
    words = F.transform(
        extract_matches(text, r"[\p{L}\p{N}]+"), lambda word: F.lower(word)
    )
    return F.filter(words, lambda word: ~word.isin(*STOP_WORDS))


def _grams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, plus the bias feature."""
    bigrams = F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    return F.array_distinct(F.concat(F.array(F.lit(_BIAS_FEATURE)), words, bigrams))


def _filter_bigrams(grams: Column) -> Column:
    return F.filter(grams, lambda gram: gram.contains(" "))
