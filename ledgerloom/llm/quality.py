"""A quality classifier: gradient-boosted trees over plain statistics of a text.

The statistics are shares of characters, words and lines, counted in numpy.
Training cuts each statistic into 64 bins and grows every tree from histograms
of the gradients. A tree is stored as flat arrays in which node ``i`` has the
children ``2 i + 1`` and ``2 i + 2``, so all texts of a slice walk down a tree
together, one array operation per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import Hasher, Texts, _sums, annotate, mix, ngrams

STATISTICS = [
    "log_chars", "log_words", "word_length", "upper", "lower", "digits", "symbols", "pipes", "marks", "stops", "other_signs",
    "not_ascii", "spaces", "log_line_words", "repeated_lines", "distinct_words", "capital_words", "words_with_sign", "repeated_pairs",
]
UPPER, LOWER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
SYMBOLS, OTHER_SIGNS = b"#*$%&<>", b"()[]{}\"'/\\_=+-@~^`:;"
BINS = 64


def text_statistics(texts: pa.Array, hasher: Hasher) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    t = Texts(texts)
    words = t.word_bounds()
    n = np.diff(words)
    chars = t.per_text(t.characters())
    per_char, per_word = 1 / np.maximum(chars, 1), 1 / np.maximum(n, 1)
    share = lambda flags: t.per_text(flags) * per_char
    upper, signs = t.of(UPPER), t.of(SYMBOLS + OTHER_SIGNS + b"|!?")
    inside = lambda flags: _sums(np.add.reduceat(flags, t.starts) > 0, words) if len(t.starts) else np.zeros(t.count)
    hashes = hasher(t.data, t.starts, t.ends)
    salt = mix(t.doc.astype(np.uint64) + np.uint64(1))
    distinct = lambda keys, doc: np.bincount(doc[np.unique(keys, return_index=True)[1]], minlength=t.count)
    pairs = ngrams(hashes, 2)
    same = np.flatnonzero(t.doc[: len(pairs)] == t.doc[1 : len(pairs) + 1])
    feeds = np.flatnonzero(t.of(b"\n"))
    lines = np.unique(np.concatenate([t.bounds[:-1], feeds + 1]))
    lines = lines[lines < len(t.data)]
    line_doc = np.searchsorted(t.bounds, lines, "right") - 1
    line_hash = hasher(t.data, lines, np.append(lines[1:], len(t.data))) if len(lines) else np.zeros(0, np.uint64)
    n_lines = np.bincount(line_doc, minlength=t.count)
    line_salt = mix(line_doc.astype(np.uint64) + np.uint64(1))
    columns = [
        np.log1p(chars), np.log1p(n), t.per_text(t.characters() & t.solid) * per_word, share(upper), share(t.of(LOWER)), share(t.of(DIGITS)),
        share(t.of(SYMBOLS)), share(t.of(b"|")), share(t.of(b"!?")), share(t.of(b".,")), share(t.of(OTHER_SIGNS)), share(t.data >= 0xC0), share(~t.solid),
        np.log1p(n / np.maximum(n_lines, 1)), 1 - distinct(line_hash ^ line_salt, line_doc) / np.maximum(n_lines, 1),
        distinct(hashes ^ salt, t.doc) * per_word, inside(upper) * per_word, inside(signs) * per_word,
        1 - distinct(pairs[same] ^ salt[same], t.doc[same]) / np.maximum(np.bincount(t.doc[same], minlength=t.count), 1),
    ]
    return np.column_stack(columns).astype(np.float64) * (chars > 0)[:, None]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth; ``feature`` and ``limit`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, least: float = 4.0) -> Trees:
    """Fit boosted trees for the logistic loss; without both labels, every score is the share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return Trees(base, feature[:0], limit[:0], value[:0])
    width = rows.shape[1]
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, k], rows[:, k], "left") for k in range(width)])
    offset = binned + np.arange(width) * BINS
    score = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + offset).ravel()
            size = many * width * BINS
            g = np.bincount(at, np.repeat(slope, width), size).reshape(many, width, BINS).cumsum(axis=2)
            h = np.bincount(at, np.repeat(weight, width), size).reshape(many, width, BINS).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < least) | (h_all - h < least)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(many, -1).argmax(axis=1)
            split = gain.reshape(many, -1)[np.arange(many), best] > 1e-6
            chosen, cut = best // BINS, best % BINS
            feature[tree, first : first + many] = chosen
            limit[tree, first : first + many] = np.where(split, edges[np.minimum(cut, BINS - 2), chosen], np.inf)
            here = node - first
            right = split[here] & (binned[np.arange(len(rows)), chosen[here]] > cut[here])
            node = 2 * node + 1 + right
        leaf = node - inner
        step = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        value[tree] = step
        score += step[leaf]
    return Trees(base, feature, limit, value)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", most: int = 20_000) -> Trees:
    """Fit on the documents of at most ``most`` labelled keys, picked by a hash of the key.

    ``labels`` has the columns ``key`` and ``label``; rows without either are
    left out. A null text counts as empty.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("double").alias("_label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64(key), key).limit(most))
    measured = annotate(docs.select(key, text).join(chosen, key), [T.StructField("_row", T.ArrayType(T.DoubleType()))], _measure, text, [key, "_label"])
    sample = measured.toPandas().sort_values([key, "_label"])
    return grow_trees(np.array(sample["_row"].tolist(), float).reshape(len(sample), len(STATISTICS)), sample["_label"].to_numpy(float))


def _measure():
    hasher = Hasher()
    return lambda texts: [text_statistics(texts, hasher).tolist()]


def score_quality(docs: DataFrame, model: Trees, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 from one half on.

    Null and empty texts are scored like any other, by their statistics.
    """

    def make():
        hasher = Hasher()

        def compute(texts):
            score = model.probability(text_statistics(texts, hasher))
            return [score, (score >= 0.5).astype(np.int32)]

        return compute

    return annotate(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], make, text, keep)
