"""Prompt templates rendered with Spark's built-in string functions."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tuneprep.functions.text import has_word


@dataclass(frozen=True)
class PromptTemplate:
    """Format strings with the placeholders ``{instruction}``, ``{input}`` and ``{output}``."""

    with_input: str
    without_input: str


# The standard instruction-tuning prompts. A model expects the exact wording it was fine-tuned on.
DEFAULT_TEMPLATE = PromptTemplate(
    with_input=(
        "Below is an instruction that describes a task, paired with an input that provides "
        "further context. Write a response that appropriately completes the request.\n\n"
        "### Instruction:\n{instruction}\n\n### Input:\n{input}\n\n### Response:\n{output}"
    ),
    without_input=(
        "Below is an instruction that describes a task. "
        "Write a response that appropriately completes the request.\n\n"
        "### Instruction:\n{instruction}\n\n### Response:\n{output}"
    ),
)


def format_prompt(
    instruction: Column,
    context: Column,
    output: Column,
    template: PromptTemplate = DEFAULT_TEMPLATE,
) -> Column:
    """Render an example, including the input section only when ``context`` contains a word.

    Values are inserted verbatim, so placeholders inside them are not expanded. Return null if the
    instruction or output is null.
    """
    values = {"instruction": instruction, "input": context, "output": output}
    return F.when(has_word(context), _render(template.with_input, values)).otherwise(
        _render(template.without_input, values)
    )


def format_inference_prompt(
    instruction: Column,
    context: Column | None = None,
    template: PromptTemplate = DEFAULT_TEMPLATE,
) -> Column:
    """Render an inference prompt by truncating the template at the ``{output}`` placeholder."""
    inference_template = PromptTemplate(
        template.with_input.partition("{output}")[0],
        template.without_input.partition("{output}")[0],
    )
    empty = F.lit("")
    return format_prompt(
        instruction, empty if context is None else context, empty, inference_template
    )


def with_system_prompt(system_prompt: Column, prompt: Column) -> Column:
    """Prepend ``system_prompt`` and a blank line to the prompt, unless the former is null."""
    return F.when(system_prompt.isNull(), prompt).otherwise(
        F.concat(system_prompt, F.lit("\n\n"), prompt)
    )


def _render(format_string: str, values: Mapping[str, Column]) -> Column:
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(format_string):
        parts.append(F.lit(literal))
        if placeholder in values:
            parts.append(values[placeholder])
        elif placeholder is not None:
            raise ValueError(
                f"unknown placeholder {{{placeholder}}} in a prompt template"
            )
    return F.concat(*parts)
