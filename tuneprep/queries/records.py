"""Queries for the individual cleaning, word count and formatting steps."""

from pyspark.sql import DataFrame, SparkSession

from tuneprep.defaults import EOS_TOKEN
from tuneprep.functions import text
from tuneprep.operators import cleaning, formatting
from tuneprep.operators.conversations import conversations_to_records
from tuneprep.plans.prepare import export_rejected_records
from tuneprep.queries.inputs import prepare_records
from tuneprep.queries.sql import (
    LENGTHS_SQL,
    INFERENCE_PROMPT_SQL,
    STAGES_SQL,
    preparation_sql,
    word_count_sql,
)
from tuneprep.schemas import FIELDS, LENGTH_COLUMNS
from tuneprep.sources import scratch
from tuneprep.sources.tables import load_table

DROP_BLANK_REQUIRED_SQL = """
SELECT record_id, instruction, input, output FROM instruction_records
WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''
"""


def drop_blank_required(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop records with a null or blank instruction or output, leaving the rest unchanged."""
    return cleaning.drop_blank_required(_load_records(spark, sf_dir))


TRIM_FIELDS_SQL = """
SELECT record_id, trim(instruction, ' ') AS instruction, trim(input, ' ') AS input,
       trim(output, ' ') AS output
FROM instruction_records
"""


def trim_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each record's fields."""
    return cleaning.trim_fields(_load_records(spark, sf_dir))


FILL_MISSING_INPUT_SQL = """
SELECT record_id, instruction, coalesce(input, '') AS input, output FROM instruction_records
"""


def fill_missing_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace null inputs with empty strings."""
    return cleaning.fill_missing_input(_load_records(spark, sf_dir))


CLEAN_RECORDS_SQL = (
    f"{STAGES_SQL} SELECT record_id, instruction, input, output FROM cleaned"
)


def clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop incomplete records, trim fields and fill missing inputs."""
    return cleaning.clean_records(_load_records(spark, sf_dir))


WORD_COUNT_SQL = f"SELECT doc_id, {word_count_sql('text')} AS words FROM documents"


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document."""
    documents = load_table(spark, sf_dir, "documents")
    return documents.select("doc_id", text.word_count("text").alias("words"))


ADD_LENGTH_FEATURES_SQL = f"SELECT record_id, {LENGTHS_SQL} FROM instruction_records"


def add_length_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the instruction, input and output word counts for each raw record."""
    return cleaning.add_length_features(_load_records(spark, sf_dir)).select(
        "record_id", *LENGTH_COLUMNS
    )


FILTER_MAX_LENGTH_SQL = f"""{STAGES_SQL}
SELECT record_id, instruction, input, output, instruction_len, input_len, output_len FROM kept
"""


def filter_max_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned records whose output is within the word limit, with their word counts."""
    return cleaning.clean_and_filter_records(_load_records(spark, sf_dir))


REJECTED_RECORDS_SQL = f"""{STAGES_SQL}
SELECT record_id, source,
       CASE WHEN coalesce(trim(instruction, ' '), '') = '' THEN 'blank_instruction'
            WHEN coalesce(trim(output, ' '), '') = '' THEN 'blank_output'
            ELSE 'too_long' END AS reason,
       {word_count_sql("output")} AS output_len
FROM instruction_records ANTI JOIN kept USING (record_id)
"""


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export full rejected records for upstream correction and return the rejection reasons."""
    records = load_table(spark, sf_dir, "instruction_records")
    rejected = export_rejected_records(
        records, scratch.create_scratch_folder(spark, "rejected")
    )
    return rejected.select("record_id", "source", "reason", "output_len")


FORMAT_PROMPT_SQL = f"""{STAGES_SQL}
SELECT record_id, instruction, input, output, text, instruction_len, input_len, output_len
FROM prepared
"""


def format_prompt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each valid record with the appropriate prompt template."""
    formatted = formatting.add_prompt_text(filter_max_length(spark, sf_dir))
    return formatting.select_training_columns(formatted, keep=["record_id"])


SELECT_TRAINING_COLUMNS_SQL = f"""{STAGES_SQL}
SELECT instruction, input, output, text, instruction_len, input_len, output_len FROM prepared
"""


def select_training_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return prepared records with only the seven training columns stored in each split."""
    return formatting.select_training_columns(
        prepare_records(_load_records(spark, sf_dir))
    )


FORMAT_TRAINING_TEXT_SQL = f"""
SELECT record_id, {INFERENCE_PROMPT_SQL} || output || '<|endoftext|>' AS text FROM instruction_records
"""


def format_training_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format raw records as training text with an EOS token; incomplete records yield null."""
    formatted = formatting.format_training_text(_load_records(spark, sf_dir), EOS_TOKEN)
    return formatted.select("record_id", "text")


PREVIEW_TEXT_SQL = f"""
SELECT record_id, substring(text, 1, 300) AS preview FROM ({FORMAT_TRAINING_TEXT_SQL})
WHERE text IS NOT NULL ORDER BY record_id LIMIT 1
"""


def preview_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a truncated preview of the first training text."""
    return formatting.preview_text(format_training_text(spark, sf_dir), "record_id")


_CONVERSATION_RECORDS_SQL = """(
    WITH turns AS (
        SELECT conv_id, turn, role, min(text) AS text FROM conversations
        WHERE turn IS NOT NULL AND text IS NOT NULL GROUP BY ALL),
    contexts AS (
        SELECT conv_id, arg_min(text, turn) AS text FROM turns WHERE role = 'system' GROUP BY ALL)
    SELECT q.conv_id, q.turn, q.text AS instruction, c.text AS input, a.text AS output
    FROM turns q
    LEFT JOIN turns a
        ON a.conv_id = q.conv_id AND a.turn = q.turn::HUGEINT + 1 AND a.role = 'assistant'
    LEFT JOIN contexts c ON c.conv_id = q.conv_id
    WHERE q.role = 'user')"""

PREPARE_CONVERSATIONS_SQL = f"""{preparation_sql(_CONVERSATION_RECORDS_SQL)}
SELECT conv_id, turn, split, instruction, input, output, text,
       instruction_len, input_len, output_len
FROM prepared
"""


def prepare_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert answered user turns in chat logs to records, then prepare and split them."""
    records = conversations_to_records(load_table(spark, sf_dir, "conversations"))
    return formatting.select_training_columns(
        prepare_records(records), keep=["conv_id", "turn", "split"]
    )


def _load_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "instruction_records").select("record_id", *FIELDS)
