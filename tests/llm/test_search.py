"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest

from ledgerloom.llm import search as engine
from tests.llm.conftest import odd_rows, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in x) for x in TERM.findall(text or "")]


def ranked(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    """The definition, document by document."""
    held = [(key, terms_of(text)) for key, text in docs]
    n, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item, text in queries:
        scores = []
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in own for _, own in held) + 1))) for t in set(terms_of(text))}
        for key, own in held:
            m = 50 + 50 * len(own) * n // max(length, 1)
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weight.items() if t in own)
            if score:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return out


def found_in(spark, docs, queries, top, folder):
    engine.write_index(docs, folder)
    return sorted(map(repr, map(tuple, engine.search(spark, folder, queries, top).collect())))


@pytest.mark.parametrize("top, segment, block", [(3, 8 << 20, 128), (5, 400, 2)])
def test_ranks(spark, monkeypatch, tmp_path, top, segment, block):
    """Skewed words, ties, and lists over many blocks."""
    monkeypatch.setattr(engine, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(engine, "BLOCK", block)
    rnd = random.Random(5)
    words = prose(1, 60).replace(",", "").replace(".", "").split()
    draw = lambda n: " ".join(words[min(int(rnd.expovariate(0.12)), len(words) - 1)] for _ in range(n))
    docs = [(i, draw(rnd.choice([1, 5, 30, 80]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1].upper()) for i in range(6)]
    queries = [(i, draw(12)) for i in range(15)] + [(99, "unheard"), (98, None), (97, " - ")]
    found = found_in(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(queries, "item_id long, text string"), top, str(tmp_path / "index"))
    assert found == sorted(map(repr, ranked(docs, queries, top)))


def test_odd_documents(spark, odd_documents, no_documents, tmp_path):
    docs = [(r[0], r[1]) for r in odd_rows()]
    queries = [(1, prose(1, 10)), (1, "ONE 漢字 12345"), (None, prose(4, 30))]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert found_in(spark, odd_documents, asked, 50, str(tmp_path / "odd")) == sorted(map(repr, ranked(docs, queries, 50)))
    assert found_in(spark, no_documents, asked, 50, str(tmp_path / "none")) == []
    assert engine.search(spark, str(tmp_path / "odd"), asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_query(spark, small):
    from ledgerloom.llm.queries import passage_search

    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, passage_search(spark, small).collect())) == sorted(ranked(docs, items, 50))
