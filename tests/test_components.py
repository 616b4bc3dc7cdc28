"""Connected components agree with a plain union-find, for long chains too."""

from __future__ import annotations

import random

import pytest

from ledgerloom.operators.components import components


def _reference(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_edge = {}
    for e, n in rows:
        parent.setdefault(n, n)
        by_edge.setdefault(e, []).append(n)
    for members in by_edge.values():
        for n in members[1:]:
            a, b = find(members[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def _found(spark, rows):
    return {r.node: r.component for r in components(spark.createDataFrame(rows, "edge string, node string")).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_graph(spark, seed):
    rnd = random.Random(seed)
    rows = [("star", f"s{i:03d}") for i in range(30)] + [("star", "m030")]
    rows += [(f"r{rnd.randrange(40)}", f"m{rnd.randrange(80):03d}") for _ in range(200)]
    rows += [("solo", "z1"), ("solo", "z1"), ("pair", "z2"), ("pair", "z3")]
    assert _found(spark, rows) == _reference(rows)


@pytest.mark.parametrize("length", [140, 5000])
@pytest.mark.parametrize("shuffled", [True, False])
def test_chain(spark, length, shuffled):
    names = [f"n{i:05d}" for i in range(length + 1)]
    if shuffled:
        random.Random(length).shuffle(names)
    rows = [(f"e{i}", names[i + k]) for i in range(length) for k in (0, 1)]
    assert set(_found(spark, rows).values()) == {"n00000"}


def test_no_links(spark):
    assert _found(spark, []) == {}
