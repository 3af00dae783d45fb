"""Quality filtering with two fixed base rules and a decision list learned from labels.

Statistics and rules are evaluated as row-level Spark expressions, so filtering needs no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import SEED
from tuneprep.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tuneprep.llm.expressions import (
    WORD_PATTERN,
    bind,
    extract_matches,
    sanitize_text,
    with_struct_fields,
)
from tuneprep.sources import filesystem

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_MAX_RULES_BYTES = 2**20


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns computed over the full ``text``. All are 0 for null text.

    * ``n_words``: runs of characters other than ASCII whitespace
    * ``word_chars``: code points in those words
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words in a five-word window that occurs more than once in the text
    """

    def compute_counts(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ),
        }
        return F.struct(
            *(F.zeroifnull(n).cast("long").alias(name) for name, n in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        return bind(
            extract_matches(text, WORD_PATTERN),
            lambda words: compute_counts(text, words),
        )

    return with_struct_fields(docs, bind(sanitize_text("text"), split_and_count))


def quality_features() -> dict[str, Column]:
    """Return the feature expressions available to rules.

    They require the columns from :func:`add_text_statistics`. Only features in use are computed.
    """
    text = F.coalesce("text", F.lit(""))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def char_ratio(pattern: str) -> Column:
        return ratio(F.regexp_count(text, F.lit(pattern)), F.col("word_chars"))

    n_words = F.col("n_words")
    n_lines = F.size(F.split(text, "\n"))
    return {
        "n_words": n_words.cast("double"),
        "mean_word_length": ratio(F.col("word_chars"), n_words),
        "words_per_line": ratio(n_words, n_lines),
        "symbols_per_word": ratio(F.col("n_symbols"), n_words),
        "repeated_line_share": ratio(F.col("n_dup_lines"), n_lines),
        "repeated_word_share": ratio(F.col("n_repeat_words"), n_words),
        "upper_case_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{Nd}"),
        "punctuation_share": char_ratio(r"\p{P}"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = SEED
) -> list[Rule]:
    """Learn rules that reject low-quality documents missed by the base rules.

    ``labels (doc_id, quality)`` marks low quality with 0. Rules are fitted on at most
    ``max_examples`` labelled documents, sampled by a hash of the id. Null ids and labels are
    ignored, an id with several labels uses the lowest, and duplicate rows count once. Returns no
    rules if there are too few low-quality examples.
    """
    require_positive(max_examples=max_examples)
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("double")) == 0).alias("bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    features = quality_features()
    rows = (
        add_text_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .filter(F.isnull(_first_failed_base_rule()))
        .select(
            "doc_id", "bad", *(value.alias(name) for name, value in features.items())
        )
        .distinct()
        .orderBy(sample_key, "doc_id", *features)
        .limit(max_examples)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in features}
    return learn_rules(examples, np.array([row.bad for row in rows], bool), seed=seed)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rejected_by`` and ``kept`` to every row.

    The base rules run first and reject text with fewer than ten words, or with over 20% of its
    words in repeated windows. Text exactly at a base threshold passes, and null or empty text is
    too short. ``rejected_by`` describes the first matching rule.
    Duplicate rows get the same result, and existing output columns are overwritten.
    Text is never truncated, and empty input returns no rows.
    """
    reason = F.coalesce(
        _first_failed_base_rule(), first_matching_rule(rules, quality_features())
    )
    result = F.struct(
        F.isnotnull(_first_failed_base_rule()).alias("base_failed"),
        reason.alias("rejected_by"),
    )
    evaluated = with_struct_fields(add_text_statistics(docs), result)
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def save_quality_rules(spark: SparkSession, rules: Sequence[Rule], path: str) -> None:
    """Write the rules, in order, to a JSON file that can be reviewed and edited."""
    filesystem.write_bytes(
        spark, path, json.dumps(list(map(asdict, rules)), indent=2).encode()
    )


def load_quality_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read saved rules. Each needs one or more ``conditions`` on :func:`quality_features`."""
    rules, features = [], quality_features().keys()
    for rule_dict in json.loads(filesystem.read_bytes(spark, path, _MAX_RULES_BYTES)):
        conditions = tuple(
            Condition(**condition) for condition in rule_dict.pop("conditions")
        )
        rule_features = [condition.feature for condition in conditions]
        if not rule_features or set(rule_features) - features:
            raise ValueError(
                f"a rule must test some of {', '.join(features)}; got {rule_features}"
            )
        rules.append(Rule(conditions, **rule_dict))
    return rules


def _first_failed_base_rule() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated windows. The sort is skipped if no window repeats."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def equals_adjacent(entry: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)["window"]
            after = F.get(sorted_windows, i + 1)["window"]
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_windows, equals_adjacent)["place"])

    def count_covered(positions: Column) -> Column:
        def count_newly_covered(position: Column, i: Column) -> Column:
            return F.least(position - F.get(positions, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(positions, count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("place"))
        )
        positions = bind(F.sort_array(indexed), find_duplicate_positions)
        return F.when(
            _count_duplicates(ngrams) > 0, bind(positions, count_covered)
        ).otherwise(0)

    return bind(windows, count_repeated)
