"""Corpus curation CLI: ``python -m tuneprep.llm COMMAND --input URI --output URI``.

Filter commands write every row, partitioned by the filter result, so rejected rows can be inspected
and accepted rows can be used as the next command's input.
"""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tuneprep.commands import VOCABULARY_OPTIONS, CommandLine, load_vocabulary_from_args
from tuneprep.defaults import SEED
from tuneprep.llm import jaccard, kneser_ney, licenses, pii, quality
from tuneprep.llm.chat import format_conversations
from tuneprep.llm.decontamination import find_contamination
from tuneprep.llm.jaccard import JaccardSettings
from tuneprep.llm.mixing import plan_mix
from tuneprep.llm.substrings import remove_repeated_passages
from tuneprep.llm.token_counts import token_length_histogram
from tuneprep.sources import filesystem
from tuneprep.sources.tables import save_table

log = logging.getLogger(__name__)

_OPTIONS = {
    **VOCABULARY_OPTIONS,
    "labels": {
        "required": True,
        "help": "Parquet table (doc_id, quality); 0 marks a bad text",
    },
    "rules": {"required": True, "help": "output of learn-rules"},
    "shingle-words": {
        "type": int,
        "default": JaccardSettings.shingle_words,
        "help": "per n-gram",
    },
    "threshold": {
        "type": float,
        "default": JaccardSettings.threshold,
        "help": "least similarity",
    },
    "passage-words": {
        "type": int,
        "default": 50,
        "help": "shortest repeat that is removed",
    },
    "benchmark": {"required": True, "help": "Parquet table (item_id, text)"},
    "match-words": {
        "type": int,
        "default": 13,
        "help": "shortest part of an item that counts",
    },
    "min-score": {
        "type": float,
        "default": pii.MIN_SCORE,
        "help": "of a span that is redacted",
    },
    "examples": {
        "help": "Parquet table (text, family) to learn from instead of standard notices"
    },
    "order": {"type": int, "default": 3, "help": "words in the longest n-gram"},
    "model": {"required": True, "help": "output of train-ngrams"},
    "weights": {"required": True, "help": "Parquet table (source, weight)"},
    "budget": {
        "type": int,
        "help": "words in the mix; by default as many as in the input",
    },
    "max-epochs": {
        "type": int,
        "default": 3,
        "help": "how often a document may be taken",
    },
    "seed": {"type": int, "default": SEED, "help": "seed of all random choices"},
}


def _learn_rules(spark: SparkSession, args: Namespace) -> None:
    """Learn quality rules from labelled documents and save them as editable JSON."""
    docs, labels = map(spark.read.parquet, (args.input, args.labels))
    rules = quality.learn_quality_rules(docs, labels, seed=args.seed)
    for rule in rules:
        log.info(
            "reject if %s (%d examples, precision %.2f)",
            rule,
            rule.support,
            rule.precision,
        )
    quality.save_quality_rules(spark, rules, args.output)


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Partition documents into kept=true and kept=false, recording the rejecting rule."""
    rules = quality.load_quality_rules(spark, args.rules)
    classified = quality.apply_quality_rules(spark.read.parquet(args.input), rules)
    save_table(classified, args.output, ["kept"])


def _group_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Assign each document to a group of exact and near duplicates."""
    settings = JaccardSettings(args.shingle_words, args.threshold)
    save_table(
        jaccard.find_near_duplicate_groups(spark.read.parquet(args.input), settings),
        args.output,
    )


def _find_duplicate_pairs(spark: SparkSession, args: Namespace) -> None:
    """Write all pairs of similar texts and the number of pairs per document."""
    settings = JaccardSettings(args.shingle_words, args.threshold)
    pairs, members = jaccard.find_similar_sets(spark.read.parquet(args.input), settings)
    save_table(pairs, filesystem.join(args.output, "links"))
    save_table(
        jaccard.count_links(pairs, members), filesystem.join(args.output, "members")
    )


def _deduplicate_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that occurred earlier in the corpus."""
    docs = spark.read.parquet(args.input)
    save_table(remove_repeated_passages(docs, args.passage_words), args.output)


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Partition documents into contaminated=true and contaminated=false, listing matched items."""
    docs, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    save_table(
        find_contamination(docs, benchmark, args.match_words),
        args.output,
        ["contaminated"],
    )


def _redact(spark: SparkSession, args: Namespace) -> None:
    """Replace PII with its entity type and record its spans in the original text."""
    annotated = pii.detect_pii(spark.read.parquet(args.input), min_score=args.min_score)
    save_table(
        annotated.withColumn("text", pii.redact(F.col("text"), F.col("spans"))),
        args.output,
    )


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Detect the license declared in each document."""
    examples = spark.read.parquet(args.examples) if args.examples else None
    model = licenses.train_license_model(spark, examples)
    save_table(
        licenses.scan_licenses(spark.read.parquet(args.input), model), args.output
    )


def _train_ngrams(spark: SparkSession, args: Namespace) -> None:
    """Train a Kneser-Ney language model and save it to a new directory."""
    kneser_ney.train_language_model(
        spark.read.parquet(args.input), args.order, folder=args.output
    )


def _score_perplexity(spark: SparkSession, args: Namespace) -> None:
    """Add each document's perplexity under a saved language model."""
    model = kneser_ney.load_language_model(spark, args.model)
    save_table(
        kneser_ney.score_texts(spark.read.parquet(args.input), model), args.output
    )


def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Compute a histogram of document token lengths, with retention at each context length."""
    docs = spark.read.parquet(args.input)
    vocabulary = load_vocabulary_from_args(spark, args)
    save_table(token_length_histogram(docs, vocabulary), args.output)


def _format_chats(spark: SparkSession, args: Namespace) -> None:
    """Encode conversations, with a loss mask on the assistant's turns."""
    turns = spark.read.parquet(args.input)
    vocabulary = load_vocabulary_from_args(spark, args)
    save_table(format_conversations(turns, vocabulary), args.output)


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Sample and order documents for training according to the source weights."""
    docs, weights = map(spark.read.parquet, (args.input, args.weights))
    mix = plan_mix(docs, weights, args.budget, args.max_epochs, seed=args.seed)
    save_table(mix.arrange(), args.output)


_COMMANDS = {
    "learn-rules": (_learn_rules, ["labels", "seed"]),
    "filter": (_filter, ["rules"]),
    "group-copies": (_group_duplicates, ["shingle-words", "threshold"]),
    "link-copies": (_find_duplicate_pairs, ["shingle-words", "threshold"]),
    "cut-repeats": (_deduplicate_passages, ["passage-words"]),
    "decontaminate": (_decontaminate, ["benchmark", "match-words"]),
    "redact": (_redact, ["min-score"]),
    "scan-licenses": (_scan_licenses, ["examples"]),
    "train-ngrams": (_train_ngrams, ["order"]),
    "perplexity": (_score_perplexity, ["model"]),
    "count-tokens": (_count_tokens, [*VOCABULARY_OPTIONS]),
    "format-chats": (_format_chats, [*VOCABULARY_OPTIONS]),
    "mix": (_mix, ["weights", "budget", "max-epochs", "seed"]),
}

_COMMAND_LINE = CommandLine(
    "tuneprep.llm", "Corpus curation jobs on Spark.", _COMMANDS, _OPTIONS
)
run, main = _COMMAND_LINE.run, _COMMAND_LINE.main
