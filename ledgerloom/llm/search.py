"""Ranked lexical search: Block-Max MaxScore over a partitioned index.

The index is a table with one row per segment, a few thousand documents whose
term lists are packed in narrow numbers. Every list is cut into blocks, and each
block has the highest impact that a document in it gets from the term.

A query keeps its best documents so far, and the last of them sets the score to
beat. In each segment the lists with the lowest bounds are put aside as long as
all of them together can't reach that score. Only the other lists, the essential
ones, bring up candidates. A candidate's bounds from the blocks of the lists put
aside then tell whether it still has a chance; the rest goes before any of these
blocks is unpacked. Every task returns the best documents of its segments, and
the best of these are the result. No document that belongs there is lost.

Relevance grows with a term's rarity and with its share in the document, in
whole numbers: a term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, and
its impact in a document of ``n`` terms is ``10**9 tf div (1000 tf + 20 m)`` with
``m = 50 + 50 n N div L``; ``N`` is the number of documents with a term, ``L``
the number of terms in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import Hasher, Texts, slices
from ledgerloom.operators.fold import ship_by_value

# Terms are runs of digits, Latin letters and characters beyond ASCII.
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
SEGMENT_BYTES = 8 << 20
BLOCK = 128
QUERIES_AT_ONCE = 2000
# Takes the place of a null key in a list of keys.
NO_KEY = (1 << 63) - 1


def _terms(texts: pa.Array, hasher: Hasher) -> tuple[Texts, np.ndarray]:
    """The terms of each text and their hashes, with A-Z in lower case."""
    t = Texts(texts, TERM_BYTES)
    upper = (t.data >= ord("A")) & (t.data <= ord("Z"))
    return t, hasher(np.where(upper, t.data + 32, t.data).astype(np.uint8), t.starts, t.ends)


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in the fewest bytes that hold the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}") if count else np.zeros(0, np.uint8)


def write_index(docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id") -> None:
    """Index every whole text of ``docs`` in ``folder``, which must not exist yet.

    A null text has no terms. The keys are whole numbers.
    """
    ship_by_value()
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                per_text = np.diff(Texts(part.column(0), TERM_BYTES).word_bounds())
                yield pa.RecordBatch.from_pydict({"filled": [np.count_nonzero(per_text)], "terms": [per_text.sum()]})

    total = rows.select("text").mapInArrow(count, "filled long, terms long").agg(F.sum("filled").alias("filled"), F.sum("terms").alias("terms")).first()
    filled, terms = total["filled"] or 0, total["terms"] or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in slices(batch, 1, SEGMENT_BYTES):
                yield pa.RecordBatch.from_pylist([_segment(part, hasher, filled, terms)], schema=SEGMENT)

    rows.mapInArrow(build, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in SEGMENT)).write.parquet(folder)


SEGMENT = pa.schema(
    [("documents", pa.int64()), ("filled", pa.int64()), ("length", pa.int64())]
    + [(name, pa.binary()) for name in ("keys", "norms", "terms", "counts", "docs", "times", "last", "most")]
)


def _impact(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    times = times.astype(np.int64)
    return 10**9 * times // (1000 * times + norms)


def _segment(part: pa.RecordBatch, hasher: Hasher, filled: int, length: int) -> dict:
    """One row of the index."""
    n = part.num_rows
    t, hashes = _terms(part.column(1), hasher)
    lengths = np.bincount(t.doc, minlength=n)
    norms = 20 * (50 + 50 * lengths * filled // length)
    terms, which = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(which * n + t.doc, return_counts=True)
    docs, counts = pairs % n, np.bincount(pairs // n, minlength=len(terms))
    starts, ends = _block_bounds(counts)
    return {
        "documents": n,
        "filled": np.count_nonzero(lengths),
        "length": lengths.sum(),
        "keys": part.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False).tobytes(),
        "norms": _packed(norms),
        "terms": terms.tobytes(),
        "counts": _packed(counts),
        "docs": _packed(docs),
        "times": _packed(times),
        "last": _packed(docs[ends - 1]),
        "most": _packed(np.maximum.reduceat(_impact(times, norms[docs]), starts) if len(starts) else starts),
    }


def _block_bounds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of all lists start and end in the row of postings."""
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    begin = np.cumsum(counts) - counts
    starts = np.repeat(begin - first * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
    return starts, np.minimum(starts + BLOCK, np.repeat(begin + counts, blocks))


class Segment:
    """A row of the index, opened for search."""

    def __init__(self, row: dict):
        n = row["documents"]
        self.keys, self.norms = np.frombuffer(row["keys"], np.int64), _unpacked(row["norms"], n).astype(np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        counts = _unpacked(row["counts"], len(self.terms)).astype(np.int64)
        self.start = np.append(0, np.cumsum(counts))
        self.block = np.append(0, np.cumsum(-(-counts // BLOCK)))
        self.docs, self.times = (_unpacked(row[name], self.start[-1]) for name in ("docs", "times"))
        self.last, self.most = (_unpacked(row[name], self.block[-1]) for name in ("last", "most"))
        self.highest = np.maximum.reduceat(self.most, self.block[:-1]).astype(np.int64) if len(counts) else counts

    def postings(self, term: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a list, or of those of its blocks that may hold a ``wanted`` document."""
        start, end = self.start[term], self.start[term + 1]
        part: slice | np.ndarray = slice(start, end)
        if wanted is not None and end - start > BLOCK:
            blocks = np.unique(np.searchsorted(self.last[self.block[term] : self.block[term + 1]], wanted))
            part = (start + blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            part = part[part < end]
        docs = self.docs[part]
        return docs, _impact(self.times[part], self.norms[docs])

    def bounds(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The highest impact that the blocks of a list allow each document."""
        first, end = self.block[term], self.block[term + 1]
        at = first + np.searchsorted(self.last[first:end], docs)
        return np.where(at < end, self.most[np.minimum(at, end - 1)], 0).astype(np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of all documents that score ``least`` or more, which is over 0."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        order = np.argsort(weights[here] * self.highest[at[here]], kind="stable")
        at, weights = at[here][order], weights[here][order]
        reach = np.cumsum(weights * self.highest[at])
        aside = int(np.searchsorted(reach, least))
        scores = np.zeros(len(self.keys), np.int64)
        for term, weight in zip(at[aside:], weights[aside:]):
            docs, impact = self.postings(term)
            scores[docs] += weight * impact
        found = np.flatnonzero(scores)
        if aside:
            found = found[scores[found] + reach[aside - 1] >= least]
        if aside and len(found):
            bounds = np.array([weight * self.bounds(term, found) for term, weight in zip(at[:aside], weights)])
            chance = bounds.sum(axis=0)
            for i in range(aside - 1, -1, -1):
                live = scores[found] + chance >= least
                found, chance, bounds = found[live], chance[live] - bounds[i, live], bounds[:, live]
                if not len(found):
                    break
                docs, impact = self.postings(at[i], found)
                scores[docs] += weights[i] * impact
        found = found[scores[found] >= least]
        return self.keys[found], scores[found]


def search(spark: SparkSession, folder: str, queries: DataFrame, top: int = 50, text: str = "text", key: str = "item_id") -> DataFrame:
    """``(key, rank, doc_id, score)``: the ``top`` documents of the index for each row of ``queries``.

    Scores are over 0, and equal ones are in ascending order of the documents'
    keys, null last. A query without terms, null included, has no result.
    Queries are looked up in blocks, each of which passes over the index once.
    """
    ship_by_value()
    index = spark.read.parquet(folder)
    total = index.agg(F.sum("filled")).first()[0] or 0
    item = queries.select(F.col(f"`{key}`").alias("item"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    found = spark.createDataFrame([], f"item {item.schema['item'].dataType.simpleString()}, rank int, doc_id long, score long")
    for number, block in enumerate(batched(item.toLocalIterator(), QUERIES_AT_ONCE)):
        t, hashes = _terms(pa.array([r["text"] for r in block]), Hasher())
        terms = [np.unique(hashes[a:b]) for a, b in zip(t.word_bounds()[:-1], t.word_bounds()[1:])]
        best = _best(index, terms, _weights(index, np.unique(hashes), total), top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"query int, item {item.schema['item'].dataType.simpleString()}")
        found = found.unionByName(ranked.join(F.broadcast(names), "query").select("item", "rank", "doc_id", "score"))
    return found.withColumnRenamed("item", key)


def _weights(index: DataFrame, terms: np.ndarray, total: int) -> dict[int, int]:
    """Weight of each of the terms that occurs, from the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["terms"], np.uint64)
                _, mine, _ = np.intersect1d(own, terms, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays([pa.array(own[mine].view(np.int64)), pa.array(_unpacked(row["counts"], len(own))[mine].astype(np.int64))], names=["term", "n"])

    held = index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("n") + 1)))
    return {r["term"] % (1 << 64): r["weight"] for r in held.select("term", weight.alias("weight")).collect()}


def _best(index: DataFrame, terms: list[np.ndarray], weight: dict[int, int], top: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each task for every query."""
    known = [np.array([x for x in own.tolist() if x in weight], np.uint64) for own in terms]
    weights = [np.array([weight[x] for x in own.tolist()], np.int64) for own in known]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scores = ([np.zeros(0, np.int64) for _ in known] for _ in range(2))
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1).to_pylist()[0])
                for q, own in enumerate(known):
                    # An equal score counts as well: its key may be the smaller one.
                    more = segment.search(own, weights[q], scores[q][-1] if len(scores[q]) == top else 1)
                    if len(more[0]):
                        k, s = np.append(keys[q], more[0]), np.append(scores[q], more[1])
                        order = np.lexsort((k, -s))[:top]
                        keys[q], scores[q] = k[order], s[order]
        query = np.repeat(np.arange(len(known), dtype=np.int32), [len(k) for k in keys])
        k, s = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (keys, scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(k, mask=k == NO_KEY), pa.array(s)], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")
