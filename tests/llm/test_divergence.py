"""Divergence of sources against the definition, computed term by term."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import divergence
from tests.llm.conftest import odd_rows, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def measured(docs: list[tuple], least: int, top: int) -> list[tuple]:
    """``docs`` are (lang, source, text)."""
    docs = [tuple(x or "" for x in d) for d in docs]
    own = [(a, b, Counter("".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text))) for a, b, text in docs]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for a, _, c in own if a == lang for t in c)
        kept = [t for t, n in held.items() if n >= least]

        def chances(of):
            n = Counter()
            for c in of:
                n.update({t: c[t] for t in kept if t in c})
            return n, {t: 1 + 10**9 * (n[t] + 1) // (n.total() + len(kept)) for t in kept}

        _, whole = chances([c for a, _, c in own if a == lang])
        groups = {s: chances([c for a, b, c in own if (a, b) == (lang, s)]) for s in {d[1] for d in docs if d[0] == lang}}
        for s, (n, p) in groups.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, (_, q) in groups.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if n[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return out


def same(found, want):
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("held, together", [(300_000, 1 << 20), (50, 7)])
def test_sources_and_copies(spark, monkeypatch, held, together):
    """Many copies across sources, a source without terms, and uneven sources."""
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "TOGETHER", together)
    rnd = random.Random(3)
    texts = [prose(i, 25) for i in range(30)]
    docs = [(rnd.choice(["aa", "aa", "bb", None]), rnd.choice(["one", "two", "two", "three", "é", None]), rnd.choice(texts)) for _ in range(300)]
    docs += [("aa", "bulk", texts[0])] * 150 + [("aa", "silent", " 12 "), ("cc", "alone", "so rare"), ("cc", "other", None), ("dd", "single", "x x x")]
    same(divergence.source_divergence(spark.createDataFrame(docs, "lang string, source string, text string").repartition(5), top=20), measured(docs, 3, 20))


def test_odd_documents(odd_documents, no_documents):
    same(divergence.source_divergence(odd_documents, least_documents=2), measured([(r[2], r[3], r[1]) for r in odd_rows()], 2, 200))
    assert divergence.source_divergence(no_documents).count() == 0


def test_query(spark, small):
    from ledgerloom.llm.queries import source_audit

    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("lang", "source", "text").collect()]
    same(source_audit(spark, small), measured(docs, 3, 200))
