"""Command-line interface: ``python -m tuneprep COMMAND --input URI --output URI``."""

import pkgutil
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneprep import defaults
from tuneprep.commands import VOCABULARY_OPTIONS, CommandLine, load_vocabulary_from_args
from tuneprep.models.finetuning import Tuning
from tuneprep.models.sampling import NextTokenModel, SamplingConfig
from tuneprep.models.slot_model import load_slot_model, load_slot_models
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.parsing import validate_uploads
from tuneprep.operators.splits import random_split, split_by_instruction, stable_split
from tuneprep.plans import generation, prepare, training, uploads
from tuneprep.session import create_session
from tuneprep.sources import filesystem
from tuneprep.sources.datasets import read_splits
from tuneprep.sources.json_files import read_uploads
from tuneprep.sources.tables import read_table, save_table, stream_table
from tuneprep.streaming import monitoring, preparation, serving

_SPLITTERS = {
    "random": random_split,
    "content": stable_split,
    "instruction": split_by_instruction,
}

_OPTIONS = {
    "split-by": {"choices": _SPLITTERS, "help": "what decides a record's split"},
    "max-words": {
        "type": int,
        "default": defaults.MAX_OUTPUT_WORDS,
        "help": "longest output kept",
    },
    "strict": {"action": "store_true", "help": "fail on a malformed file"},
    "compact": {
        "action": "store_true",
        "help": "then compact, and list the unused folders",
    },
    "split": {"choices": defaults.SPLITS, "default": "train", "help": "split to read"},
    **VOCABULARY_OPTIONS,
    "batch-size": {
        "type": int,
        "default": defaults.BATCH_SIZE,
        "help": "records per batch",
    },
    "accumulation": {
        "type": int,
        "default": defaults.ACCUMULATION,
        "help": "batches per step",
    },
    "epochs": {"type": int, "default": 1, "help": "passes over the records"},
    "rank": {"type": int, "default": Tuning.rank, "help": "of the adapters"},
    "alpha": {
        "type": float,
        "default": Tuning.alpha,
        "help": "adapters count alpha / rank times",
    },
    "learning-rate": {
        "type": float,
        "default": Tuning.learning_rate,
        "help": "after the warm-up",
    },
    "warmup-steps": {
        "type": int,
        "default": Tuning.warmup_steps,
        "help": "of the learning rate",
    },
    "weight-decay": {
        "type": float,
        "default": Tuning.weight_decay,
        "help": "of the adapters",
    },
    "sync-steps": {
        "type": int,
        "default": Tuning.sync_steps,
        "help": "steps between averagings",
    },
    "workers": {"type": int, "help": "tasks that train side by side"},
    "system-prompt": {"help": "text to put before every prompt"},
    "stop": {"default": defaults.STOP_TEXT, "help": "string that ends a response"},
    "tuned-model": {
        "help": "output of finetune, for the weight set tuned; --weights is its base"
    },
    "context-length": {
        "type": int,
        "default": defaults.CONTEXT_LENGTH,
        "help": "in tokens",
    },
    "weights": {"required": True, "help": "Parquet table of model weights"},
    "weight-set": {
        "default": "tuned",
        "help": "model to use, if the weights hold several",
    },
    "temperature": {
        "type": float,
        "default": defaults.TEMPERATURE,
        "help": "0 does not sample",
    },
    "max-new-tokens": {
        "type": int,
        "default": defaults.MAX_NEW_TOKENS,
        "help": "per prompt",
    },
    "seed": {
        "type": int,
        "default": defaults.SEED,
        "help": "seed of all random choices",
    },
    "delivered": {
        "required": True,
        "help": "Parquet table of the stopped run's outputs",
    },
    "model": {"required": True, "help": "model name to put in the requests"},
    "served-models": {"required": True, "help": "Parquet table of model settings"},
    "name": {
        "required": True,
        "help": "a function in tuneprep.queries, like splits.split_profile",
    },
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "interval": {"help": 'keep running, with a batch every e.g. "1 minute"'},
    "files-per-batch": {
        "type": int,
        "default": defaults.FILES_PER_BATCH,
        "help": "at most",
    },
}
_VOCABULARY_ARGS = [*VOCABULARY_OPTIONS]
_BATCHING_ARGS = ("batch-size", "accumulation", "epochs", "seed")
_SCHEDULE_ARGS = ("learning-rate", "warmup-steps", "weight-decay")
_TUNING_ARGS = ("rank", "alpha", *_SCHEDULE_ARGS, "sync-steps", "workers", "seed")
_SAMPLING_ARGS = ("temperature", "max-new-tokens", "seed")
_PROMPT_ARGS = ("context-length", "system-prompt", "stop")
_GENERATION_ARGS = (
    *_VOCABULARY_ARGS,
    "weights",
    "weight-set",
    *_SAMPLING_ARGS,
    *_PROMPT_ARGS,
)
_SERVING_ARGS = (*_VOCABULARY_ARGS, "weights", "tuned-model", "served-models")
_STREAM_ARGS = ("checkpoint", "interval", "files-per-batch")


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build dataset splits (random by default) and a statistics report from JSON array files."""
    splitter = _SPLITTERS[args.split_by or "random"]
    prepare.prepare_dataset(spark, args.input, args.output, splitter, args.max_words)


def _prepare_lines(spark: SparkSession, args: Namespace) -> None:
    """Build dataset splits (by content by default) and a statistics report from JSON Lines."""
    splitter = _SPLITTERS[args.split_by or "content"]
    prepare.prepare_dataset_from_lines(
        spark, args.input, args.output, splitter, args.max_words
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Report the parse status and record counts of each JSON array file."""
    save_table(
        validate_uploads(read_uploads(spark, args.input), args.strict), args.output
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON array files to JSON Lines."""
    uploads.convert_arrays_to_lines(read_uploads(spark, args.input), args.output)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new and changed JSON array files into stored splits."""
    uploads.refresh_splits(read_uploads(spark, args.input), args.output, args.max_words)
    if args.compact:
        print(*uploads.compact_refreshed_splits(spark, args.output), sep="\n")


def _write_rejected_records(spark: SparkSession, args: Namespace) -> None:
    """Write the records rejected during preparation, unchanged, with their rejection reason."""
    records = read_table(spark, args.input, "instruction_records")
    prepare.export_rejected_records(records, args.output, args.max_words)


def _build_training_set(spark: SparkSession, args: Namespace) -> None:
    """Build tokenized, shuffled batches from one split of a prepared dataset."""
    training.build_training_set_from_split(
        spark,
        args.input,
        load_vocabulary_from_args(spark, args),
        args.output,
        args.split,
        max_len=args.context_length,
        batching=training.BatchingConfig(**_extract_settings(args, _BATCHING_ARGS)),
    )


def _finetune(spark: SparkSession, args: Namespace) -> None:
    """Fine-tune a factor model on a training set and save the merged model."""
    base_model = training.load_saved_model(
        spark, args.weights, load_vocabulary_from_args(spark, args).eos_id
    )
    tuning = Tuning(**_extract_settings(args, _TUNING_ARGS))
    training.finetune_language_model(
        spark.read.parquet(args.input), base_model, args.output, tuning
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compute a saved model's loss on the validation and test splits of a prepared dataset."""
    vocabulary = load_vocabulary_from_args(spark, args)
    records = read_splits(spark, args.input)
    model = training.load_saved_model(spark, args.weights, vocabulary.eos_id)
    held_out = records.filter(records["split"].isin(*defaults.HELD_OUT_SPLITS))
    training.evaluate_model(
        held_out, model, vocabulary, args.output, args.context_length
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate completions for a table of prompts."""
    prompts = read_table(spark, args.input, "prompts")
    vocabulary = load_vocabulary_from_args(spark, args)
    model = _model(spark, args, vocabulary)
    generation.generate_completions(
        prompts, model, vocabulary, args.output, **_build_generation_kwargs(args)
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted run, generating completions only for prompts without a response."""
    prompts = read_table(spark, args.input, "prompts")
    vocabulary = load_vocabulary_from_args(spark, args)
    outputs = read_table(spark, args.delivered, "model_outputs")
    model = _model(spark, args, vocabulary)
    settings = _build_generation_kwargs(args)
    generation.resume_generation(
        prompts, outputs, model, vocabulary, args.output, **settings
    )


def _export_requests(spark: SparkSession, args: Namespace) -> None:
    """Write a JSON request for each row of a table of prompts."""
    prompts = read_table(spark, args.input, "prompts")
    generation.export_generation_requests(prompts, args.model, args.output)


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Generate responses for a table of logged requests."""
    requests = read_table(spark, args.input, "request_log")
    generation.answer_requests(
        requests, *_load_serving_inputs(spark, args), args.output
    )


def _compare_served_models(spark: SparkSession, args: Namespace) -> None:
    """Generate responses for a table of prompts with every served model."""
    prompts = read_table(spark, args.input, "prompts")
    generation.compare_served_models(
        prompts, *_load_serving_inputs(spark, args), args.output
    )


def _answer_chats(spark: SparkSession, args: Namespace) -> None:
    """Generate responses for conversations that end with a user turn."""
    turns = read_table(spark, args.input, "conversations")
    generation.answer_open_chats(turns, *_load_serving_inputs(spark, args), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables, save the result and show the first rows."""
    query = pkgutil.resolve_name(f"tuneprep.queries.{args.name}")
    save_table(query(spark, args.input), args.output).show()


def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Append incoming JSON lines to the split directories."""
    preparation.stream_prepare_dataset(
        _read_input_stream(spark, args, "raw_json_lines"),
        *_get_sink_args(args),
        args.max_words,
    ).awaitTermination()


def _stream_tokenize(spark: SparkSession, args: Namespace) -> None:
    """Tokenize incoming records."""
    records = _read_input_stream(spark, args, "instruction_records")
    preparation.stream_tokenize_records(
        records,
        load_vocabulary_from_args(spark, args),
        *_get_sink_args(args),
        args.max_words,
        args.context_length,
    ).awaitTermination()


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Update the statistics report as records arrive."""
    records = _read_input_stream(spark, args, "instruction_records")
    monitoring.stream_eda_report(
        records, *_get_sink_args(args), args.max_words
    ).awaitTermination()


def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Count incoming records by day and source."""
    records = _read_input_stream(spark, args, "instruction_records")
    monitoring.stream_stage_counts(
        records, *_get_sink_args(args), args.max_words
    ).awaitTermination()


def _stream_answer(spark: SparkSession, args: Namespace) -> None:
    """Respond to each incoming request once."""
    requests = _read_input_stream(spark, args, "request_log")
    serving.stream_answer_requests(
        requests, *_load_serving_inputs(spark, args), *_get_sink_args(args)
    ).awaitTermination()


def _stream_completions(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest response for each prompt as model outputs arrive."""
    outputs = _read_input_stream(spark, args, "model_outputs")
    serving.stream_latest_completions(
        outputs,
        load_vocabulary_from_args(spark, args),
        *_get_sink_args(args),
        args.stop,
    ).awaitTermination()


_COMMANDS = {
    "prepare": (_prepare, ["split-by", "max-words"]),
    "prepare-lines": (_prepare_lines, ["split-by", "max-words"]),
    "validate": (_validate, ["strict"]),
    "convert": (_convert, []),
    "refresh": (_refresh, ["compact", "max-words"]),
    "rejected": (_write_rejected_records, ["max-words"]),
    "training-set": (
        _build_training_set,
        [*_VOCABULARY_ARGS, "split", "context-length", *_BATCHING_ARGS],
    ),
    "finetune": (_finetune, [*_VOCABULARY_ARGS, "weights", *_TUNING_ARGS]),
    "evaluate": (_evaluate, [*_VOCABULARY_ARGS, "weights", "context-length"]),
    "generate": (_generate, _GENERATION_ARGS),
    "resume": (_resume, [*_GENERATION_ARGS, "delivered"]),
    "export-requests": (_export_requests, ["model"]),
    "answer": (_answer, _SERVING_ARGS),
    "compare-served": (_compare_served_models, _SERVING_ARGS),
    "answer-chats": (_answer_chats, _SERVING_ARGS),
    "query": (_query, ["name"]),
    "stream-prepare": (_stream_prepare, [*_STREAM_ARGS, "max-words"]),
    "stream-tokenize": (
        _stream_tokenize,
        [*_STREAM_ARGS, *_VOCABULARY_ARGS, "max-words", "context-length"],
    ),
    "stream-report": (_stream_report, [*_STREAM_ARGS, "max-words"]),
    "stream-counts": (_stream_counts, [*_STREAM_ARGS, "max-words"]),
    "stream-answer": (_stream_answer, [*_STREAM_ARGS, *_SERVING_ARGS]),
    "stream-completions": (
        _stream_completions,
        [*_STREAM_ARGS, *_VOCABULARY_ARGS, "stop"],
    ),
}

_COMMAND_LINE = CommandLine(
    "tuneprep", "Instruction-tuning jobs on Spark.", _COMMANDS, _OPTIONS
)
run, main = _COMMAND_LINE.run, _COMMAND_LINE.main


def _extract_settings(args: Namespace, options: Sequence[str]) -> dict:
    names = (option.replace("-", "_") for option in options)
    return {name: getattr(args, name) for name in names}


def _is_slot_model_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``--weights`` points to a slot model table, not a saved factor model."""
    is_finetune_output = filesystem.exists(
        spark, filesystem.join(path, training.MODEL_FOLDER)
    )
    return not is_finetune_output and "slot" in spark.read.parquet(path).columns


def _model(
    spark: SparkSession, args: Namespace, vocabulary: Vocabulary
) -> NextTokenModel:
    if _is_slot_model_table(spark, args.weights):
        return load_slot_model(
            spark.read.parquet(args.weights), args.weight_set, vocabulary.eos_id
        )
    return training.load_saved_model(spark, args.weights, vocabulary.eos_id)


def _build_generation_kwargs(args: Namespace) -> dict:
    return {
        "sampling": SamplingConfig(**_extract_settings(args, _SAMPLING_ARGS)),
        "max_len": args.context_length,
        "system": args.system_prompt,
        "stop": args.stop,
    }


def _load_serving_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, dict, Vocabulary]:
    vocabulary = load_vocabulary_from_args(spark, args)
    served_models = read_table(spark, args.served_models, "served_models")
    if not args.tuned_model and _is_slot_model_table(spark, args.weights):
        weights = read_table(spark, args.weights, "model_weights")
        return served_models, load_slot_models(weights, vocabulary.eos_id), vocabulary
    paths = args.weights, args.tuned_model or args.weights
    base_model, tuned_model = (
        training.load_saved_model(spark, path, vocabulary.eos_id) for path in paths
    )
    return (
        *generation.build_serving_models(served_models, base_model, tuned_model),
        vocabulary,
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_table(spark, args.input, table_name, args.files_per_batch)


def _get_sink_args(args: Namespace) -> tuple[str, str, str | None]:
    return args.output, args.checkpoint, args.interval
