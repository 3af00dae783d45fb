"""Render instruction records as training text and inference prompts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import PREVIEW_CHARS
from tuneprep.functions.prompts import (
    DEFAULT_TEMPLATE,
    PromptTemplate,
    format_inference_prompt,
    format_prompt,
)
from tuneprep.schemas import FIELDS, PREPARED_COLUMNS


def add_prompt_text(
    records: DataFrame, template: PromptTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Set ``text`` to the rendered example."""
    return records.withColumn("text", format_prompt(*map(F.col, FIELDS), template))


def append_end_marker(df: DataFrame, eos_token: str, col: str = "text") -> DataFrame:
    """Append the EOS token to each text so the model learns when to stop."""
    return df.withColumn(col, F.concat(col, F.lit(eos_token)))


def format_training_text(
    records: DataFrame, eos_token: str, template: PromptTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Set ``text`` to the rendered example followed by the EOS token. Fields are not cleaned."""
    return append_end_marker(add_prompt_text(records, template), eos_token)


def add_inference_prompt(
    prompts: DataFrame, template: PromptTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render ``instruction`` and ``input`` into ``prompt``, ending where the response begins."""
    prompt = format_inference_prompt(F.col("instruction"), F.col("input"), template)
    return prompts.withColumn("prompt", prompt)


def select_training_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, followed by ``PREPARED_COLUMNS`` in order."""
    return df.select(*keep, *PREPARED_COLUMNS)


def preview_text(
    df: DataFrame, order_by: str, n: int = 1, chars: int = PREVIEW_CHARS
) -> DataFrame:
    """Return a truncated ``preview`` of the first ``n`` texts for inspection before training."""
    require_positive(n=n, chars=chars)
    previews = df.select(order_by, F.substring("text", 1, chars).alias("preview"))
    return (
        previews.orderBy(F.isnull("preview"), order_by)
        .limit(n)
        .dropna(subset="preview")
    )
