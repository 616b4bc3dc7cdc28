"""SimHash groups against a pairwise comparison of all fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import simhash
from tests.llm.conftest import odd_rows, prose

DISTANCE = 4


def groups_of(codes: list[int], ids: list, distance: int) -> list:
    """The smallest id that each row reaches, by comparing all pairs."""
    codes = np.array(codes, np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= distance
    group = np.arange(len(codes))
    while True:
        lower = np.array([group[row].min() for row in near])
        if (lower == group).all():
            break
        group = lower
    least = {g: min((ids[i] for i in np.flatnonzero(group == g) if ids[i] is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


def plain_code(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_odd_documents(odd_documents, no_documents):
    rows = odd_rows()
    codes = [plain_code(r[1]) for r in rows]
    want = zip([r[0] for r in rows], [f"{c:016x}" for c in codes], groups_of(codes, [r[0] for r in rows], DISTANCE))
    found = simhash.near_duplicates(odd_documents, DISTANCE, 4)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("usual, most", [(1 << 10, 1 << 16), (8, 40)])
def test_near_copies(spark, monkeypatch, usual, most):
    """Families of edited texts, with one index for all and with many small ones."""
    monkeypatch.setattr(simhash, "USUAL", usual)
    monkeypatch.setattr(simhash, "MOST", most)
    texts = []
    for family in range(12):
        words = prose(family, 400).split()
        for copy in range(40 if family == 0 else 6):
            texts.append(" ".join(words[:copy] + ["other"] + words[copy + 1 :]))
    rows = list(enumerate(texts))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), DISTANCE, 4).collect()}
    assert [found[i] for i, _ in rows] == groups_of([plain_code(t) for t in texts], list(range(len(rows))), DISTANCE)
    assert len(set(found.values())) < len(rows) / 2


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_near_numbers_share_a_key(count):
    rnd, masks = np.random.default_rng(1), simhash.tables(count, DISTANCE)
    for _ in range(200):
        changed = sum(1 << int(b) for b in rnd.choice(64, DISTANCE, replace=False))
        assert any(changed & m == 0 for m in masks)


def test_index_equals_pairwise_comparison():
    rnd = np.random.default_rng(2)
    start = rnd.integers(0, 1 << 63, 150, dtype=np.uint64)
    flips = np.uint64(1) << rnd.integers(0, 64, (4, 3, 150)).astype(np.uint64)
    codes = np.unique(np.concatenate([start, *(start ^ np.bitwise_or.reduce(f) for f in flips)]))
    index = simhash.GrayIndex(codes)
    assert (np.diff(simhash.gray_rank(index.codes).view(np.int64)) != 0).all()
    first = index.groups(DISTANCE)
    assert first.tolist() == groups_of(index.codes.tolist(), list(range(len(codes))), DISTANCE)


def test_query(spark, small):
    from ledgerloom.llm.queries import fingerprint_groups

    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = fingerprint_groups(spark, small)
    rows = {r.doc_id: r for r in found.collect()}
    texts = docs.select("doc_id", "text").orderBy("doc_id").collect()
    codes, ids = [plain_code(r.text) for r in texts], [r.doc_id for r in texts]
    assert [(rows[i].fingerprint, rows[i].component_id) for i in ids] == [(f"{c:016x}", g) for c, g in zip(codes, groups_of(codes, ids, DISTANCE))]
