"""Tokenize conversations and build loss masks aligned by token offsets.

Each conversation is rendered in full and encoded once, exactly as the model will see it. The tokens
of each assistant reply are then located by binary search over the token offsets.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.llm.chat_template import (
    ASSISTANT,
    CONTROL_STRINGS,
    ROLE_MARKERS,
    ChatTemplate,
)
from tuneprep.llm.expressions import sanitize_text, with_struct_fields
from tuneprep.llm.tables import store
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.layout import broadcast_if_small

_ENCODED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, loss_tokens long"
)
_MARKER_BYTES = 16
_AUDIT_BATCH_ROWS = 4096


def build_chat_vocabulary(vocabulary: Vocabulary) -> Vocabulary:
    """Add the control strings as special tokens so that no token spans two turns."""
    return vocabulary.with_special_tokens(CONTROL_STRINGS)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    train_on_eos: bool = True,
    part_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Render and tokenize conversations from ``(conv_id, turn, role, text)`` rows.

    Returns ``(conv_id, part, n_parts, text, input_ids, loss_mask)``, with token ids from
    :func:`build_chat_vocabulary`. The loss mask is true for assistant replies and, with
    ``train_on_eos``, for the end marker of each reply.

    A conversation normally produces one row, with ``part`` 0. One larger than ``part_bytes``, far
    beyond any model's context window, is split across tasks into ``n_parts`` equal ranges of turn
    numbers. Each non-empty range becomes a separate sequence.

    Turns are sorted by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Turns are never truncated, and empty input
    produces no rows.
    """
    require_positive(part_bytes=part_bytes)
    vocabulary = build_chat_vocabulary(vocabulary)
    template = ChatTemplate(vocabulary.special_ids)
    eos_length = len(ROLE_MARKERS[ASSISTANT][1]) if train_on_eos else 0

    def encode(
        roles: list[str], texts: list[str]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        text, reply_spans = template.render(zip(roles, texts, strict=True))
        ids, offsets = vocabulary.encode_with_offsets(text)
        return (
            text,
            ids,
            overlap_mask(offsets, [(a, b + eos_length) for a, b in reply_spans]),
        )

    @F.arrow_udf("text string, input_ids array<int>, loss_mask array<boolean>")
    def encode_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(roles, texts, strict=True)
        return pa.array([encode(r.as_py(), t.as_py()) for r, t in rows], _ENCODED_TYPE)

    sanitized = turns.select(
        "conv_id", "turn", *(sanitize_text(c).alias(c) for c in ("role", "text"))
    )
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    conversations = (
        _with_part_columns(sanitized, part_bytes)
        .groupBy("conv_id", "part", "n_parts")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    return with_struct_fields(
        conversations, encode_batch("turns.role", "turns.text")
    ).drop("turns")


def overlap_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span, given sorted ``(start, end)`` offsets."""
    starts, ends = (
        np.array([span for span in spans if span[0] < span[1]]).reshape(-1, 2).T
    )
    token_starts = np.searchsorted(offsets[:, 1], starts, "right")
    token_ends = np.searchsorted(offsets[:, 0], ends, "left")
    mask = np.zeros(len(offsets), bool)
    for start, end in zip(token_starts, token_ends, strict=True):
        mask[start:end] = True
    return mask


def audit_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode formatted conversations and compute checksums and counts to compare with the source.

    ``turns_sha256`` hashes every turn as role, newline, text, newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text selected by the loss mask, excluding markers. The parts
    of a split conversation are hashed incrementally, in order.
    """
    vocabulary = build_chat_vocabulary(vocabulary)
    template = ChatTemplate(vocabulary.special_ids)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        grouped = groupby(rows, lambda row: row["conv_id"].as_py())
        audits = (
            (key, _audit_conversation(parts, vocabulary, template))
            for key, parts in grouped
        )
        while chunk := list(islice(audits, _AUDIT_BATCH_ROWS)):
            conv_ids, results = zip(*chunk, strict=True)
            batch = pa.RecordBatch.from_pylist(list(results))
            yield batch.add_column(0, "conv_id", pa.array(conv_ids, pa.int64()))

    single_part = formatted.filter(F.col("n_parts") == 1)
    multi_part = formatted.filter(F.col("n_parts") > 1).repartition("conv_id")
    ordered = single_part.unionByName(
        multi_part.sortWithinPartitions("conv_id", "part")
    )
    sequences = ordered.select(F.col("conv_id").cast("long"), "input_ids", "loss_mask")
    return sequences.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _with_part_columns(turns: DataFrame, part_bytes: int) -> DataFrame:
    total_bytes = F.sum(F.octet_length("text") + F.octet_length("role") + _MARKER_BYTES)
    stats = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(total_bytes / part_bytes).alias("n_parts"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    oversized = broadcast_if_small(
        store(stats.filter(F.col("n_parts") > 1), "long-conversations")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    part = (
        F.least(F.width_bucket("turn", "first", F.col("last") + 1, n_parts), n_parts)
        - 1
    )
    joined = turns.join(
        oversized, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
    )
    return joined.select(*turns.columns, part.alias("part"), n_parts.alias("n_parts"))


def _audit_conversation(
    parts: Iterable[pa.StructScalar], vocabulary: Vocabulary, template: ChatTemplate
) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for part in parts:
        ids = part["input_ids"].values.to_numpy()
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        (text,) = vocabulary.decode([ids], skip_special=False)
        turns = template.read_turns(text)
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_text = "".join(
            map(template.unescape, vocabulary.decode(ids[a:b] for a, b in spans))
        )

        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_tokens += len(ids)
        loss_tokens += int(mask.sum())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": n_tokens,
        "loss_tokens": loss_tokens,
    }
