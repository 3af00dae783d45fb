"""Exact round-trip tests for chat formatting. All turns are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.compare import to_tuples
from tuneprep.llm.chat import (
    overlap_mask,
)
from tuneprep.llm.chat_template import CONTROL_STRINGS, ROLE_MARKERS, ChatTemplate

TEXT_FRAGMENTS = [
    *CONTROL_STRINGS,
    "<unk>",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "a",
    "\n",
    "user",
    "assistant",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(
    "".join
)
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        loss_digest = len(assistant_text), plain.sha256(assistant_text)
        digests.append((conv_id, len(turns), plain.sha256(transcript), *loss_digest))
    return digests


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLE_MARKERS)) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    template = ChatTemplate(["<unk>"])
    rendered, reply_spans = template.render(turns)
    assert "<unk>" not in rendered
    assert template.read_turns(rendered) == turns
    expected = [text for role, text in turns if role == "assistant"]
    assert [
        template.unescape(rendered[start:end]) for start, end in reply_spans
    ] == expected


def test_masks_tokens_that_overlap_a_span():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)])
    assert overlap_mask(offsets, [(2, 3), (5, 5), (8, 10)]).tolist() == [
        0,
        1,
        1,
        0,
        1,
        1,
    ]
    assert not overlap_mask(offsets, []).any()
