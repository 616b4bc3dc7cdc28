"""How the sources of a language differ in their choice of terms.

Each source, and each language as a whole, gives every term a smoothed
probability in billionths. The divergence of a source from another one, or from
its language, is the chi-squared distance of these: ``(p - q)**2 div q`` a term.
All of it is whole numbers, so results don't depend on the order of addition.

1. *Duplicate-text collapse.* Texts that are equal within a language become one,
   with the number of its copies in each source. Each is split into terms once,
   and its counts are multiplied by the copies. Copies are found by a 128-bit
   hash, and combined before any text is sent.
2. Terms in too few documents of a language are dropped.
3. *Sparse pairs.* Most terms are missing from most sources, and all missing
   ones have the same probability there. The distance of two sources is what it
   would be if they had no terms, corrected for the terms that one has, and
   again for those that both have. Only these last ones are looked at in pairs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

# Runs of Latin letters and characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Terms that a task holds before it hands on their counts, and pairs it looks at together.
HELD, TOGETHER = 300_000, 1 << 20
BILLION = 10**9


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` has the divergence from each other source of the language,
    part ``term`` the ``top`` terms that the source has more often than its
    language, by what they add to its divergence from it. Terms count if
    ``least_documents`` documents of the language hold them. Ranks go by falling
    value, then by the item's bytes. Nulls are taken for empty strings, which
    make a language or source of their own; a source without terms is compared
    like any other, and a language without terms has divergences of 0.
    """
    ship_by_value()
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = _counts(rows)
    terms = (
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= least_documents)
        .drop("docs")
        .checkpoint()
    )
    size = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("all"))
    cells = terms.select("lang", "term", "total", F.explode("held").alias("h")).select("lang", "term", "total", "h.*")
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = rows.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(size, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("own", F.lit(0)).alias("own"), F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("all", F.lit(0)).alias("all"))
    groups = groups.withColumn("none", _chance(F.lit(0), "own", "kept")).checkpoint()
    found = cells.join(groups, ["lang", "source"]).withColumn("p", _chance(F.col("n"), "own", "kept"))

    telling = found.withColumn("q", _chance(F.col("total"), "all", "kept")).where("p > q")
    by_term = _ranked(telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))).where(F.col("rank") <= top)
    return _ranked(_pairs(groups, found)).unionByName(by_term)


def _chance(n: Column, total: str, kept: str) -> Column:
    """Smoothed probability in billionths, rounded down, plus one; null where no terms are kept."""
    exact = (n + 1).cast("decimal(20,0)") * F.lit(BILLION)
    return F.when(F.col(kept) > 0, 1 + F.call_function("div", exact, (F.col(total) + F.col(kept)).cast("decimal(20,0)")))


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _counts(rows: DataFrame) -> DataFrame:
    """``(lang, term, source, n, docs)``: occurrences, and documents that hold the term, copies included."""
    # A second seed makes 128 bits of two hashes.
    hashed = rows.withColumns({"one": F.xxhash64("text"), "two": F.xxhash64(F.lit(1), "text")})
    text = ["lang", "one", "two"]
    copies = hashed.groupBy(*text, "source").count().groupBy(*text).agg(F.collect_list(F.struct("source", "count")).alias("copies"))
    collapsed = hashed.groupBy(*text).agg(F.any_value("text").alias("text")).join(copies, text).select("lang", "text", "copies")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for name, text, copies in zip(*(c.to_pylist() for c in batch.columns)):
                own = Counter(TERM.findall(text.encode().lower()))
                for copy in copies:
                    n, held = seen[name, copy["source"]]
                    if copy["count"] == 1:
                        n.update(own)
                        held.update(own.keys())
                    else:
                        n.update({t: k * copy["count"] for t, k in own.items()})
                        held.update(dict.fromkeys(own, copy["count"]))
                if sum(len(n) for n, _ in seen.values()) > HELD:
                    yield from tables(seen)
                    seen.clear()
        yield from tables(seen)

    def tables(seen: dict) -> Iterator[pa.RecordBatch]:
        for (name, source), (n, held) in seen.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            same = lambda value: pa.array([value]).take(pa.array(np.zeros(len(terms), np.int32)))
            yield pa.RecordBatch.from_arrays([same(name), terms, same(source), pa.array(n.values(), pa.int64()), pa.array([held[t] for t in n], pa.int64())], names=["lang", "term", "source", "n", "docs"])

    made = collapsed.mapInArrow(count, "lang string, term string, source string, n long, docs long")
    # The tasks have combined their counts already, and dealt by term they meet once for this sum and the next.
    return made.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _pairs(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language."""
    side = lambda name: groups.select("lang", F.col("source").alias(name), F.col("none").alias(f"{name}_none"), "kept")
    pairs = side("source").join(side("item").drop("kept"), "lang").where("source <> item")
    apart = F.coalesce(_distance("source_none", "item_none"), F.lit(0))
    base = pairs.select("lang", "source", "item", (apart.cast("decimal(38,0)") * F.col("kept")).alias("value"))

    # Terms that one side has, by how often: many have the same probability.
    alike = found.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    mine = alike.join(pairs, ["lang", "source"]).select("lang", "source", "item", (_distance("p", "item_none") - apart).alias("more"), "terms")
    theirs = alike.withColumnRenamed("source", "item").join(pairs, ["lang", "item"]).select("lang", "source", "item", (_distance("source_none", "p") - apart).alias("more"), "terms")
    one = mine.unionByName(theirs).select("lang", "source", "item", (F.col("more").cast("decimal(38,0)") * F.col("terms")).alias("value"))

    both = found.groupBy("lang", "term").agg(F.collect_list("source").alias("sources"), F.collect_list(F.struct("p", "none")).alias("chances")).where(F.size("sources") > 1)
    two = both.select("lang", "sources", "chances.p", "chances.none").mapInArrow(_shared, "lang string, source string, item string, value long")
    total = base.unionByName(one).unionByName(two.withColumn("value", F.col("value").cast("decimal(38,0)"))).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    return total.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that both sources of a pair have, summed up a batch."""
    distance = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        lists = batch.column(1)
        size = np.diff(lists.offsets.to_numpy())
        names = pa.array(np.repeat(batch.column(0).to_pylist(), size).tolist(), pa.string()).dictionary_encode()
        sources = lists.flatten().dictionary_encode()
        p, none = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        owner, kinds = sources.indices.to_numpy().astype(np.int64), len(sources.dictionary)
        language = names.indices.to_numpy().astype(np.int64)
        width, first = np.repeat(size, size), np.repeat(np.cumsum(size) - size, size)
        ends = np.cumsum(width)
        total: dict[int, int] = Counter()
        start = 0
        while start < len(p):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TOGETHER, "right")))
            a = np.repeat(np.arange(start, stop), width[start:stop])
            b = np.arange(len(a)) - np.repeat(np.cumsum(width[start:stop]) - width[start:stop], width[start:stop]) + first[a]
            a, b = a[a != b], b[a != b]
            value = distance(p[a], p[b]) - distance(p[a], none[b]) - distance(none[a], p[b]) + distance(none[a], none[b])
            pair, at = np.unique((language[a] * kinds + owner[a]) * kinds + owner[b], return_inverse=True)
            sums = np.zeros(len(pair), np.int64)
            np.add.at(sums, at, value)
            total.update(dict(zip(pair.tolist(), sums.tolist())))
            start = stop
        keys = np.array(list(total), np.int64)
        take = lambda column, index: column.dictionary.take(pa.array(index))
        yield pa.RecordBatch.from_arrays(
            [take(names, keys // kinds**2), take(sources, keys // kinds % kinds), take(sources, keys % kinds), pa.array(total.values(), pa.int64())], names=["lang", "source", "item", "value"]
        )
