"""Queries for assigning, writing and auditing the train, validation and test splits."""

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators import split_audits, splits
from tuneprep.operators.cleaning import clean_and_filter_records
from tuneprep.queries.inputs import prepare_records, write_prepared_splits
from tuneprep.queries.sql import STAGES_SQL, split_sql
from tuneprep.sources import datasets
from tuneprep.sources.tables import load_table


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid record independently to a reproducible random 80/10/10 split."""
    return splits.random_split(
        _load_filtered_records(spark, sf_dir), key="record_id"
    ).select("record_id", "split")


STABLE_SPLIT_SQL = f"{STAGES_SQL} SELECT record_id, split FROM prepared"


def stable_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid record to a split by hashing its content."""
    return splits.stable_split(_load_filtered_records(spark, sf_dir)).select(
        "record_id", "split"
    )


SPLIT_BY_INSTRUCTION_SQL = f"""{STAGES_SQL}
SELECT record_id, {split_sql("md5(instruction)")} AS split FROM kept
"""


def split_by_instruction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid record to a split by hashing its instruction."""
    return splits.split_by_instruction(_load_filtered_records(spark, sf_dir)).select(
        "record_id", "split"
    )


SPLIT_SIZES_SQL = f"""{STAGES_SQL}
SELECT split, count(record_id) AS count FROM splits LEFT JOIN prepared USING (split) GROUP BY ALL
"""


def split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records assigned to each split."""
    return splits.compute_split_sizes(_load_prepared_records(spark, sf_dir))


WRITE_SPLITS_SQL = SPLIT_SIZES_SQL


def write_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three split folders and count the rows written to each."""
    return splits.compute_split_sizes(
        datasets.read_splits(spark, write_prepared_splits(spark, sf_dir))
    )


READ_SPLIT_SQL = (
    f"{STAGES_SQL} SELECT record_id, text FROM prepared WHERE split = 'train'"
)


def read_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the split folders, then read ``record_id`` and ``text`` from ``train/``."""
    root = write_prepared_splits(spark, sf_dir, "record_id")
    return datasets.read_split(spark, root, "train", ["record_id", "text"])


SPLIT_PROFILE_SQL = f"""{STAGES_SQL}
SELECT split, count(record_id) AS records, count(*) FILTER (input_len > 0) AS with_input,
       avg(output_len) AS mean_output_len, avg(length(text)) AS mean_text_chars
FROM splits LEFT JOIN prepared USING (split) GROUP BY ALL
"""


def split_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute record counts and mean lengths for each split."""
    return splits.profile_splits(_load_prepared_records(spark, sf_dir))


SPLIT_LEAKAGE_AUDIT_SQL = f"""{STAGES_SQL},
train AS (SELECT * FROM prepared WHERE split = 'train'),
matched AS (
    SELECT split, record_id,
           instruction IN (SELECT instruction FROM train) AS task,
           [instruction, input] IN (SELECT [instruction, input] FROM train) AS prompt,
           [instruction, input, output] IN (SELECT [instruction, input, output] FROM train) AS whole
    FROM prepared)
SELECT split, count(record_id) AS records, count(*) FILTER (task) AS same_instruction,
       count(*) FILTER (prompt) AS same_prompt, count(*) FILTER (whole) AS same_example
FROM splits LEFT JOIN matched USING (split) WHERE split <> 'train' GROUP BY ALL
"""


def split_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure data leakage by counting validation and test records that overlap with train."""
    return split_audits.audit_split_leakage(_load_prepared_records(spark, sf_dir))


SPLIT_LENGTH_BALANCE_SQL = f"""{STAGES_SQL},
lengths AS (
    SELECT split, field, length FROM prepared
    UNPIVOT (length FOR field IN (instruction_len, input_len, output_len))),
wanted AS (
    SELECT split, unnest(['instruction_len', 'input_len', 'output_len']) AS field
    FROM splits WHERE split <> 'train'),
gaps AS (
    SELECT w.split, w.field,
           count(*) FILTER (l.split = 'train') OVER upto
               / nullif(count(*) FILTER (l.split = 'train') OVER whole, 0)
           - count(*) FILTER (l.split <> 'train') OVER upto
               / nullif(count(*) FILTER (l.split <> 'train') OVER whole, 0) AS gap
    FROM wanted w LEFT JOIN lengths l ON l.field = w.field AND l.split IN ('train', w.split)
    WINDOW whole AS (PARTITION BY w.split, w.field), upto AS (whole ORDER BY l.length))
SELECT split, field, max(abs(gap)) AS max_gap FROM gaps GROUP BY ALL
"""


def split_length_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare validation and test length distributions to train (Kolmogorov-Smirnov distance)."""
    return split_audits.audit_split_length_balance(
        _load_prepared_records(spark, sf_dir)
    )


def _load_filtered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_and_filter_records(load_table(spark, sf_dir, "instruction_records"))


def _load_prepared_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare_records(load_table(spark, sf_dir, "instruction_records"))
