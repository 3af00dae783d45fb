"""Synthetic texts for testing the corpus operators."""

import random

from pyspark.sql import functions as F

from tests.support.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "two words",
    "\x00 nul\x00 \x00\x00",
    "no\xa0break\u2003space \x1c\x85 stays in a word",
    "Ärger ärger İ ß 😀 😀😀 \ufeff日本語 テキスト",
    "x" * 8 + " " + "x" * 9 + " " + "x" * 32 + " " + "x" * 33 + " " + "x" * 5000,
    "again " * 300,
    "line one\nline one\n\n \n \nline one\r\nline one",
]


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def mutate_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"e{rng.randrange(3)}"], [words[index]] * 2]
        )
    return words


def assign_doc_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair the texts with shuffled IDs, some negative and most outside the 32-bit range."""
    ids = [(i - 3) * 2**33 + i for i in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return [
        (i, " ".join(t) if isinstance(t, list) else t)
        for i, t in zip(ids, texts, strict=True)
    ]


def documents(spark, rows: list[tuple], *extra_columns: str):
    """Create a ``(doc_id, text)`` DataFrame in up to three partitions, adding ``extra_columns``."""
    df = make_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in extra_columns})
