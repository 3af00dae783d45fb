"""Test passage deduplication against a brute-force set of all sliding windows."""

import pytest
from tests.llm.corpus import documents, assign_doc_ids
from tests.support.compare import to_tuples
from tuneprep.llm import queries
from tuneprep.llm.substrings import DIFFERENCE_COVERS


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
