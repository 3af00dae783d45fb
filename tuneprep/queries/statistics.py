"""Queries for record counts and word-length statistics."""

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators import cleaning, report, statistics
from tuneprep.queries.sql import STAGES_SQL
from tuneprep.sources import datasets, filesystem, scratch
from tuneprep.sources.tables import load_table

STAGE_COUNTS_SQL = f"""{STAGES_SQL}
SELECT (SELECT count(*) FROM instruction_records) AS loaded,
       (SELECT count(*) FROM cleaned) AS cleaned,
       (SELECT count(*) FROM kept) AS kept
"""


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records remaining after loading, cleaning and length filtering."""
    return statistics.compute_stage_counts(
        load_table(spark, sf_dir, "instruction_records")
    )


SOURCE_YIELD_SQL = f"""{STAGES_SQL}
SELECT r.source, count(*) AS loaded, count(c.record_id) AS cleaned, count(k.record_id) AS kept,
       count(*) FILTER (k.input_len > 0) AS with_input, avg(k.output_len) AS mean_output_len,
       count(k.record_id) / nullif((SELECT count(*) FROM kept), 0) AS kept_share
FROM instruction_records r
LEFT JOIN cleaned c ON c.record_id = r.record_id
LEFT JOIN kept k ON k.record_id = r.record_id
GROUP BY r.source
"""


def source_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each source's record counts per stage and its share of the filtered dataset."""
    return statistics.compute_source_yield(
        load_table(spark, sf_dir, "instruction_records")
    )


DESCRIBE_LENGTHS_SQL = f"""{STAGES_SQL},
lengths AS (SELECT CAST(COLUMNS('_len$') AS DOUBLE) FROM kept)
SELECT 'count' AS summary, CAST(count(COLUMNS(*)) AS DOUBLE) FROM lengths
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM lengths
UNION ALL SELECT 'stddev', stddev_samp(COLUMNS(*)) FROM lengths
UNION ALL SELECT 'min', min(COLUMNS(*)) FROM lengths
UNION ALL SELECT 'max', max(COLUMNS(*)) FROM lengths
"""


def describe_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of the filtered records' word counts."""
    return statistics.describe_lengths(_load_filtered_records(spark, sf_dir))


LENGTH_HISTOGRAM_SQL = f"""{STAGES_SQL}
SELECT CAST(instruction_len // 10 * 10 AS BIGINT) AS bucket, count(*) AS count
FROM kept GROUP BY ALL ORDER BY bucket
"""


def length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the filtered records by instruction length, in ten-word buckets."""
    return statistics.compute_length_histogram(_load_filtered_records(spark, sf_dir))


INPUT_PRESENCE_SQL = f"""{STAGES_SQL}
SELECT CAST(input_len > 0 AS VARCHAR) AS has_input, count(*) AS count FROM kept GROUP BY ALL
"""


def input_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the filtered records with and without an ``input``."""
    return statistics.count_input_presence(_load_filtered_records(spark, sf_dir))


EDA_REPORT_SQL = f"""
SELECT 'instruction_len_describe' AS section, field || '.' || summary AS item, value
FROM ({DESCRIBE_LENGTHS_SQL})
UNPIVOT INCLUDE NULLS (value FOR field IN (instruction_len, input_len, output_len))
UNION ALL
SELECT 'instruction_len_histogram', CAST(bucket AS VARCHAR), count FROM ({LENGTH_HISTOGRAM_SQL})
UNION ALL
SELECT 'input_presence', has_input, count FROM ({INPUT_PRESENCE_SQL})
"""


def eda_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the EDA report and return it with one row per statistic."""
    return report.flatten_report(
        datasets.read_eda_report(spark, _write_report(spark, sf_dir))
    )


def write_eda_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the EDA report and return its single JSON line in a ``report`` column."""
    folder = filesystem.join(_write_report(spark, sf_dir), datasets.REPORT_FOLDER)
    return spark.read.text(folder).toDF("report")


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate field length quantiles per source, before the word limit is applied."""
    cleaned_df = cleaning.clean_records(
        load_table(spark, sf_dir, "instruction_records")
    )
    return statistics.estimate_length_quantiles(
        cleaning.add_length_features(cleaned_df)
    )


def _load_filtered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_and_filter_records(
        load_table(spark, sf_dir, "instruction_records")
    )


def _write_report(spark: SparkSession, sf_dir: str) -> str:
    root = scratch.create_scratch_folder(spark, "report")
    datasets.write_eda_report(
        report.build_eda_report(_load_filtered_records(spark, sf_dir)), root
    )
    return root
