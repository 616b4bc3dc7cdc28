"""Small made-up documents, odd ones included, for the corpus operators."""

from __future__ import annotations

import random

import pytest


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, component_id string"
SYLLABLES = ["ka", "ro", "mi", "ten", "lu", "sor", "vi", "pel", "da", "gu", "ne", "sha"]


def prose(seed: int, words: int) -> str:
    """Invented words, most of them new, in sentences."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randrange(1, 5))) + rnd.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, null fields, a very long text, repeated rows, and columns named like results."""
    texts = [None, "", " \n\t ", "one", prose(1, 40), prose(1, 40), prose(2, 300), "漢字 é ́ 🙂 \x00 \x85", "x" * 70_000, prose(3, 40_000), "no letters 12345"]
    rows = [(i, x, "aa" if i % 2 else None, "s", len(x or ""), "k", "s", "c") for i, x in enumerate(texts)]
    return [*rows, rows[4], rows[6], (None, prose(4, 30), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
