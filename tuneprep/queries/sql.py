"""Preparation logic as DuckDB SQL fragments, used to build the ``*_SQL`` reference queries."""

_WORD_PATTERN_SQL = (
    r"'[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)


def word_count_sql(text_expr: str) -> str:
    """Build a SQL expression that counts the words in ``text_expr``."""
    return f"CAST(coalesce(len(regexp_extract_all({text_expr}, {_WORD_PATTERN_SQL})), 0) AS INTEGER)"


LENGTHS_SQL = f"""
    {word_count_sql("instruction")} AS instruction_len,
    {word_count_sql("input")} AS input_len,
    {word_count_sql("output")} AS output_len"""

# Prompt templates with and without an input, up to the start of the response.
INFERENCE_PROMPT_SQL = f"""
    CASE WHEN {word_count_sql("input")} > 0
    THEN 'Below is an instruction that describes a task, paired with an input that provides '
        || 'further context. Write a response that appropriately completes the request.\n\n'
        || '### Instruction:\n' || instruction || '\n\n### Input:\n' || input
        || '\n\n### Response:\n'
    ELSE 'Below is an instruction that describes a task. '
        || 'Write a response that appropriately completes the request.\n\n'
        || '### Instruction:\n' || instruction || '\n\n### Response:\n'
    END"""


def split_sql(digest_expr: str) -> str:
    """Build the 80/10/10 split expression from the concatenated MD5 digests of the key columns."""
    hash_expr = f"CAST('0x' || left(md5('42:' || {digest_expr}), 8) AS BIGINT)"
    return f"""CASE WHEN {hash_expr} < 3435973836 THEN 'train'
        WHEN {hash_expr} < 3865470566 THEN 'validation' ELSE 'test' END"""


def preparation_sql(source_relation: str) -> str:
    """Build the CTEs for the ``cleaned``, ``measured``, ``kept`` and ``prepared`` stages."""
    return f"""
WITH cleaned AS (
    SELECT * REPLACE (trim(instruction, ' ') AS instruction,
                      coalesce(trim(input, ' '), '') AS input,
                      trim(output, ' ') AS output)
    FROM {source_relation}
    WHERE trim(instruction, ' ') <> '' AND trim(output, ' ') <> ''),
measured AS (SELECT *, {LENGTHS_SQL} FROM cleaned),
kept AS (SELECT * FROM measured WHERE output_len <= 400),
prepared AS (
    SELECT *, {INFERENCE_PROMPT_SQL} || output AS text,
           {split_sql("md5(instruction) || md5(input) || md5(output)")} AS split
    FROM kept),
splits(split) AS (VALUES ('train'), ('validation'), ('test'))
"""


STAGES_SQL = preparation_sql("instruction_records")
