"""The language lattice against listing every segmentation of a word."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import numpy as np

from ledgerloom.llm import language


def segmentations(word: str) -> list[list[str]]:
    cuts = range(1, len(word))
    return [[word[a:b] for a, b in zip((0, *c), (*c, len(word)))] for n in range(len(word)) for c in combinations(cuts, n)]


def test_likelihood_and_expected_use():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abc", k=rnd.randrange(1, 9))) for _ in range(40)]
    pieces = sorted({"▁", "a", "b", *("▁" * (rnd.random() < 0.3) + "".join(rnd.choices("abc", k=rnd.randrange(2, 8))) for _ in range(60))})
    odds = np.append(np.random.default_rng(4).dirichlet(np.ones(len(pieces))), 0.0)
    known = dict(zip(pieces, odds))
    chance = lambda x: max(known.get(x, 0.0), language.UNKNOWN) if len(x) == 1 else known.get(x, 0.0)
    sums, used = [], dict.fromkeys(pieces, 0.0)
    for n, word in enumerate(words, 1):
        ways = [(np.prod([chance(x) for x in way]), way) for way in segmentations("▁" + word)]
        sums.append(sum(p for p, _ in ways))
        for p, way in ways:
            for x in way:
                if x in used:
                    used[x] += n * p / sums[-1]
    lattice = language.Lattice(pieces)
    assert np.allclose(lattice.score(words, odds[:, None])[:, 0], np.log(sums))
    assert np.allclose(lattice.expected(words, np.arange(1.0, len(words) + 1), odds[:, None]), [used[x] for x in pieces])


def test_every_piece_of_the_vocabulary_is_found():
    pieces = language.vocabulary()
    matches = language.Lattice(pieces).spread([p.removeprefix(language.START) for p in pieces if p != language.START])
    assert max(map(len, pieces)) > 10 and set(range(len(pieces))) <= set(matches.piece.tolist())


def test_memory_of_scoring_follows_a_block_of_words():
    # Words made up for the test.
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}anderung" for i in range(10 * language.BLOCK)]
    pieces = sorted({w[i:j] for w in ("wanderung", "anderung") for i in range(len(w)) for j in range(i + 1, len(w) + 1)})
    lattice, odds = language.Lattice(pieces), np.full((len(pieces) + 1, 4), 0.01)

    def peak(some):
        tracemalloc.start()
        scores = lattice.score(some, odds)
        most = tracemalloc.get_traced_memory()[1] - 2 * scores.nbytes
        tracemalloc.stop()
        return most, scores

    (one, _), (all_words, scores) = peak(words[:language.BLOCK]), peak(words)
    assert all_words < 2 * one
    assert np.array_equal(scores[-5:], lattice.score(words[-5:], odds))
