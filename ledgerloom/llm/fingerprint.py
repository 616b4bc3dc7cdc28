"""Document fingerprints from the telling terms of a text (I-Match).

Terms that nearly every document has say nothing, and terms that only one has
are often slips. What lies between, a band of document frequencies, is the
lexicon. The lexicon is split at random into many small subsets, and the
fingerprint holds one short hash per subset: that of the distinct terms which
the text has in it, in sorted order. A changed word alters one subset and
leaves the others alone, so the share of equal hashes tells how alike two
texts are.

Subsets come in five grades, each with a quarter of the terms of the grade
before, so that short and very long texts both have subsets with about one
term, where the comparison is sharpest.

A text may have few terms in the lexicon: those of a large family of near
copies are too frequent, those of a small language too rare. So a fingerprint
also has the same hashes over all terms of the text, and two texts are compared
by these unless the lexicon holds a fair share of the terms of both.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from zstandard import ZstdCompressor, ZstdDecompressor

from ledgerloom.llm.text import SLICE_BYTES, Hasher, Texts, annotate, mix, slices
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import run_dir
from ledgerloom.sources.sinks import materialize

GRADES, SUBSETS = 5, 16
WIDTH = GRADES * SUBSETS
# Shares of all distinct texts in which a term of the lexicon occurs. The lower one
# bounds the lexicon: a text of n terms adds at most n / LEAST_SHARE of them.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.05
# The share of a text's terms that the lexicon must hold to speak for the text.
FAIR_SHARE = 0.2
FLUSH = 2_000_000


def _distinct(t: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text as (text number, hash)."""
    own = mix(hashes ^ mix(t.doc.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(own, return_index=True)
    return t.doc[first], hashes[first]


def fit_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Hashes of the terms whose document frequency lies in the band, counted over all distinct texts.

    Each of ``n`` copies counts as one ``n``-th. As long as the table of texts
    that have copies is small enough for Spark to send to all tasks, the texts
    stay where they are.
    """
    ship_by_value()
    spark = docs.sparkSession

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        terms, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return terms, np.bincount(at, np.concatenate([p[1] for p in parts]), len(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = Hasher(), [], 0
        for batch in batches:
            for part in slices(batch, 0):
                t = Texts(part.column(0))
                doc, terms = _distinct(t, hasher(t.data, t.starts, t.ends))
                parts.append(merged([(terms, part.column(1).to_numpy()[doc])]))
                held += len(parts[-1][0])
                if held > FLUSH:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if 2 * held > FLUSH:
                        yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["term", "n"])
                        parts, held = [], 0
        if parts:
            terms, times = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(times)], names=["term", "n"])

    filled = docs.select(F.col(f"`{text}`").cast("string").alias("text")).where("text is not null")
    hashed = filled.withColumn("_hash", F.xxhash64("text"))
    # Written as a table, it has a known size, by which Spark picks the join.
    copies = materialize(spark, hashed.groupBy("_hash").agg(F.count("*").alias("_copies")).where("_copies > 1"), run_dir(spark, "repeated-texts"))
    total = filled.count() - (copies.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0)
    weighed = hashed.join(copies, "_hash", "left").select("text", (1 / F.coalesce("_copies", F.lit(1))).alias("weight"))
    found = weighed.mapInArrow(count, "term long, n double").groupBy("term").agg(F.round(F.sum("n")).alias("n"))
    band = found.where(F.col("n").between(max(2, int(least * total)), max(2, int(most * total)))).select("term")
    return np.sort(band.toPandas()["term"].to_numpy(np.int64).view(np.uint64))


class Fingerprints:
    """Computes and compares fingerprints.

    A fingerprint is a row of WIDTH short hashes over the terms in the lexicon,
    as many over all terms, 0 for an empty subset, and a 1 if the lexicon holds
    a fair share of the terms.
    """

    def __init__(self, lexicon: np.ndarray):
        self.lexicon, self.hasher = lexicon, Hasher()
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[lexicon >> np.uint64(42)] = True

    def __call__(self, texts: pa.Array) -> np.ndarray:
        t = Texts(texts)
        doc, terms = _distinct(t, self.hasher(t.data, t.starts, t.ends))
        held = np.flatnonzero(self.maybe[terms >> np.uint64(42)])
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, terms[held]), len(self.lexicon) - 1)
            held = held[self.lexicon[at] == terms[held]]
        every, known = np.bincount(doc, minlength=t.count), np.bincount(doc[held], minlength=t.count)
        fair = (known > 0) & (known >= FAIR_SHARE * every)
        return np.column_stack([self._hashes(t.count, doc[held], terms[held]), self._hashes(t.count, doc, terms), fair])

    @staticmethod
    def _hashes(count: int, doc: np.ndarray, terms: np.ndarray) -> np.ndarray:
        terms, out = mix(terms), np.zeros((count, WIDTH), np.int64)
        for grade in range(GRADES):
            if grade:
                thin = (terms >> np.uint64(62 - 2 * grade)) & np.uint64(3) == 0
                doc, terms = doc[thin], terms[thin]
            subset = (mix(terms + np.uint64(grade + 1)) & np.uint64(SUBSETS - 1)).astype(np.int64)
            total = np.bincount(doc * SUBSETS + subset, (mix(terms) >> np.uint64(34)).astype(float), count * SUBSETS)
            held = np.bincount(doc * SUBSETS + subset, minlength=count * SUBSETS) > 0
            short = np.where(held, total.astype(np.int64) % 65535 + 1, 0)
            out[:, grade * SUBSETS : (grade + 1) * SUBSETS] = short.reshape(count, SUBSETS)
        return out

    @staticmethod
    def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Share of equal subsets in the grade that shows most, from 0 to 1; 1 for equal fingerprints."""
        shape = (len(one), GRADES, SUBSETS)
        fair = (one[:, -1:] & two[:, -1:]) > 0
        a, b = (np.where(fair, x[:, :WIDTH], x[:, WIDTH:-1]).reshape(shape) for x in (one, two))
        either = ((a > 0) | (b > 0)).sum(axis=2)
        equal = ((a == b) & (a > 0)).sum(axis=2)
        share = np.where(either >= 4, equal / np.maximum(either, 1), 0).max(axis=1)
        overall = equal.sum(axis=1) / np.maximum(either.sum(axis=1), 1)
        return np.where((one == two).all(axis=1), 1.0, np.maximum(share, overall))

    @staticmethod
    def text(row: np.ndarray) -> str:
        return row.astype("<u2").tobytes().hex()


def _range_of(column: str, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at or below the column, found in two steps of about their square root."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    below = lambda values: F.size(F.filter(values, lambda c: c <= F.col(column)))
    group = F.greatest(below(F.array(*[F.lit(g[0]) for g in groups])), F.lit(1))
    inside = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group)
    return ((group - 1) * step + below(inside)).cast("int")


def fingerprint_edits(docs: DataFrame, lexicon: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every text, of an edited version of it, and how alike they are.

    The edited text has its last half (the shorter one) replaced by as much of
    the beginning of the next document, in descending order of the integer
    keys; after the last comes the first. A null text is empty; null keys come
    last, and rows with equal keys follow each other in the order of their
    first characters. Every text moves once, compressed, to the task of its
    range of keys; only the first document of a range is sent to the range
    before it as well.
    """
    ship_by_value()
    spark = docs.sparkSession
    lowest = -(1 << 63)
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_at", F.coalesce("_id", F.lit(lowest)))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in rows.approxQuantile("_at", [i / ranges for i in range(1, ranges)], 0.2 / ranges)})
    ranged = lambda table: table.withColumn("_range", _range_of("_at", cuts))
    heads = sorted((r["_range"], r["head"]) for r in ranged(rows).groupBy("_range").agg(F.max("_at").alias("head")).collect())
    sent = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    also = F.broadcast(spark.createDataFrame(sent, "_at long, _also int"))
    here = F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest"))
    there = F.struct(F.col("_also").alias("to"), F.lit(1).alias("guest"))

    def pack():
        compress = ZstdCompressor().compress
        return lambda texts: [[compress(x.encode()) for x in texts.to_pylist()]]

    packed = annotate(rows.withColumn("_start", F.left("_text", F.lit(16))), [T.StructField("_packed", T.BinaryType())], pack, "_text", ["_id", "_at", "_start"])
    moved = ranged(packed).join(also, "_at", "left").select("_id", "_packed", "_at", "_start", F.explode(F.when(F.col("_also").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("m"))
    ordered = moved.select("_id", "_packed", "_at", "m.to", "m.guest", "_start").repartitionByRange("to").sortWithinPartitions("to", "guest", F.desc("_at"), "_start", "_packed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, rows, size, unpack = None, [], 0, ZstdDecompressor().decompress
        for batch in batches:
            prints = prints or Fingerprints(lexicon)
            for i, where, guest in zip(range(batch.num_rows), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                if rows and rows[-1][3]:
                    if where == rows[-1][2]:
                        continue
                    yield _compare(rows, prints)
                    rows, size = [], 0
                value = unpack(batch.column(1)[i].as_py()).decode()
                rows.append((batch.column(0)[i].as_py(), value, where, guest))
                size += len(value)
                if size > SLICE_BYTES and len(rows) > 1 and not guest:
                    yield _compare(rows, prints)
                    rows, size = rows[-1:], len(value)
        if len(rows) > 1:
            yield _compare(rows, prints)

    fields = [("n_chars", T.LongType()), ("edited_sha256", T.StringType()), ("fingerprint", T.StringType()), ("edited_fingerprint", T.StringType()), ("near_edited", T.DoubleType()), ("near_next", T.DoubleType())]
    return ordered.mapInArrow(run, T.StructType([T.StructField("id", T.LongType()), *[T.StructField(n, k) for n, k in fields]])).withColumnRenamed("id", key)


def _compare(rows: list[tuple], prints: Fingerprints) -> pa.RecordBatch:
    """Results for all rows but the last, which is there as the next document."""
    texts = [r[1] for r in rows]
    edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts, texts[1:])]
    own, changed = prints(pa.array(texts)), prints(pa.array(edited))
    return pa.RecordBatch.from_pydict(
        {
            "id": pa.array([r[0] for r in rows[:-1]], pa.int64()),
            "n_chars": [len(x) for x in texts[:-1]],
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": [prints.text(x) for x in own[:-1]],
            "edited_fingerprint": [prints.text(x) for x in changed],
            "near_edited": prints.likeness(own[:-1], changed),
            "near_next": prints.likeness(own[:-1], own[1:]),
        }
    )
