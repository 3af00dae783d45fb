"""JSON readers and writers for instruction records and generation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tuneprep.functions.exact_json import parse_exact_records
from tuneprep.functions.strict_json import STRICT_OPTIONS
from tuneprep.operators.parsing import parse_lines
from tuneprep.schemas import RECORD_SCHEMA, REQUEST_SCHEMA

_REJECTED_FILE_COLUMN = "_refused_file"


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    mode: str = "PERMISSIVE",
    file_column: str | None = None,
) -> DataFrame:
    """Read files that each contain a JSON array of records, returning one row per element.

    Only a file's first JSON value is read. A malformed file produces a single row of nulls, or an
    error with ``mode="FAILFAST"``. ``file_column`` adds a column with each row's source file path.

    Each file is read by a single task, so supply large inputs as many files or as JSON Lines. A file
    rejected by Spark's parser is reparsed without that parser's limits before it is treated as
    malformed.
    """
    record_type = StructType.fromDDL(schema)
    reader = spark.read.schema(f"{schema}, {_REJECTED_FILE_COLUMN} string").options(
        **STRICT_OPTIONS
    )
    parsed_df = reader.json(
        path,
        multiLine=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_REJECTED_FILE_COLUMN,
    ).select("*", F.col("_metadata.file_path").alias("_file"))

    malformed_result_by_mode = {
        "PERMISSIVE": F.array(F.lit(None).cast(record_type)),
        "DROPMALFORMED": F.array(),
        "FAILFAST": F.raise_error(F.concat(F.lit("MALFORMED_RECORD in "), "_file")),
    }
    records_col = (
        F.when(F.isnull("_exact.status"), F.array(F.struct(*record_type.names)))
        .when(
            F.col("_exact.status").isin("malformed", "not_records"),
            malformed_result_by_mode[mode.upper()],
        )
        .otherwise(F.col("_exact.records").try_cast(ArrayType(record_type)))
    )
    file_path_cols = [F.col("_file").alias(file_column)] if file_column else []
    reparsed_df = parsed_df.withColumn(
        "_exact", parse_exact_records(F.col(_REJECTED_FILE_COLUMN), record_type.names)
    )
    return reparsed_df.select(F.inline(records_col), *file_path_cols)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of any size in parallel, capturing malformed lines in ``corrupt_line``.

    The lines are read as text because Spark's JSON reader accepts arrays as lines and silently
    ignores any content after a line's first value.
    """
    return parse_lines(spark.read.text(path, recursiveFileLookup=True), col="value")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as uploads: ``file_id, path, uploaded_at, content``.

    A leading byte order mark is stripped from the content, consistent with the other readers.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        "path",
        F.col("modificationTime").alias("uploaded_at"),
        F.ltrim(F.col("content").cast("string"), F.lit("\N{BYTE ORDER MARK}")).alias(
            "content"
        ),
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines files at ``path`` with ``df`` and read them back."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk request files: ``model, prompt, stream``."""
    return spark.read.schema(REQUEST_SCHEMA).json(path, mode="FAILFAST")
