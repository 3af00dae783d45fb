import os
from pathlib import Path

import pytest

from tests.support.tables import Tables


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_CORPORA", "sf0.001").split(",")
)
def corpus(request) -> Tables:
    """Return the documents, labels and benchmark tables from a ``TEST_DATA_DIR`` subdirectory."""
    return Tables(str(Path(os.environ["TEST_DATA_DIR"], request.param)))


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple]:
    return [(row.doc_id, row.text) for row in corpus["documents"]]
