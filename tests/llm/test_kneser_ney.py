"""Test the Kneser-Ney language model against the recursive reference implementation."""

import zlib

import pytest

from tests.llm import plain
from tests.llm.corpus import documents, assign_doc_ids, generate_words
from tests.support.compare import to_tuples
from tuneprep.llm import queries
from tuneprep.llm.kneser_ney import score_texts, train_language_model

SCORE_COLUMNS = ["n_tokens", "n_known", "unigram_score", "score"]


@pytest.mark.parametrize(
    "context", [(" ", " "), (" ", "w1"), ("w1", "w2"), ("new", "new")]
)
def test_reference_probabilities_sum_to_one(context):
    model = plain.KneserNey(
        [" ".join(generate_words(i, 200, 50)) for i in range(20)], 3
    )
    probabilities = [
        model.chance((*context, word)) for word in [*model.frequency, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)
