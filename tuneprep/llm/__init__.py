"""Pre-training corpus curation: filtering, deduplication, scoring, formatting and mixing.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Row-wise operators return exactly one output row per input row, including duplicates and rows
  without an id, and pass other columns through. An input column with the same name as an output
  column is overwritten.
* Cross-row operators read only the columns they specify, and document how they handle null and
  duplicate keys.
* Null text is treated as empty, texts of any length are processed without truncation, and an empty
  input table produces an empty result.
"""
