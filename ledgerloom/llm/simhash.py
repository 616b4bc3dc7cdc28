"""Near-duplicate groups by SimHash, found in Gray-ordered hierarchical indexes.

A fingerprint has one bit per bit of a 64-bit hash: set if it is set in over
half of the text's shingle hashes. Texts link when their fingerprints differ in
few bits, and groups are the connected components of the links.

1. Documents with equal fingerprints collapse into one.
2. *Tables.* The 64 bits are cut into segments, a few more than two linked
   fingerprints may differ in, so these agree on some segments. Every choice of
   such segments is a table, and in at least one table both have the same key.
   The length of the keys follows from the number of fingerprints, so that an
   index stays small; whatever the length, no link is lost.
3. *Indexes.* The fingerprints of a key are sorted by their rank in the Gray
   sequence, where neighbours differ in few bits. What consecutive ones share,
   a mask and its bit pattern, moves up into a node, level by level. The index
   is joined with itself from the top: differences add up on the way down, and
   two whole nodes are dropped as soon as they exceed the limit, or once all
   below them is one group.
4. The groups of all indexes are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ledgerloom.llm.text import annotate
from ledgerloom.operators.components import linked_components
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

BITS = 64
# Fingerprints that an index holds on average, and those that one may hold before it is dealt out.
USUAL, MOST = 1 << 10, 1 << 16
# Fingerprints under the lowest nodes, nodes under the others, and pairs of nodes looked at together.
LEAF, FANOUT, TOGETHER = 16, 4, 1 << 12


def simhash(text: str, width: int) -> int:
    """The fingerprint of a text as an unsigned number; 0 without words.

    A-Z are lower-cased and words end at white space. A text with fewer words
    than a shingle has its whole word sequence as the only one.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, distance: int = 4, width: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)``, one row per row of ``docs``.

    Fingerprints are 16 hexadecimal digits; they link at ``distance`` or fewer
    differing bits. A null text, or one without words, has the fingerprint 0,
    which links like any other. ``component_id`` is the smallest key of the
    group. A row with a null key is grouped like others but can't give the
    group its name; a group without any key has none.
    """
    ship_by_value()
    ensure_checkpoint_dir(docs.sparkSession)

    def make():
        return lambda texts: [np.array([simhash(x, width) for x in texts.to_pylist()], np.uint64).view(np.int64)]

    source = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("_words"))
    signed = annotate(source, [T.StructField("_code", T.LongType())], make, "_words", ["_id"]).checkpoint()
    classes = signed.groupBy("_code").agg(F.min("_id").alias("_least")).checkpoint()
    groups = linked_components(_links(classes.select("_code"), classes.count(), distance))
    placed = classes.join(groups, classes["_code"] == groups["node"], "left").withColumn("_group", F.coalesce("component", "_code"))
    names = placed.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return signed.join(placed.select("_code", "_group"), "_code").join(names, "_group").select(
        F.col("_id").alias(key), F.lower(F.lpad(F.hex("_code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def tables(count: int, distance: int) -> list[int]:
    """Masks of the bits that make the keys, one per table.

    Any two numbers that differ in up to ``distance`` bits agree under at least
    one of the masks. Keys are as long as it takes for about ``USUAL`` of
    ``count`` fingerprints to share one, if they are spread evenly.
    """
    length = max(0, math.ceil(math.log2(max(1, count) / USUAL)))
    if not length:
        return [0]
    picked = next(n for n in range(1, BITS) if n * (BITS // (distance + n)) >= length)
    segments = [range(BITS)[i :: distance + picked] for i in range(distance + picked)]
    chosen = ([b for level in zip(*some) for b in level][:length] for some in combinations(segments, picked))
    return [sum(1 << b for b in bits) for bits in chosen]


def _links(codes: DataFrame, count: int, distance: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that connect all near ones."""
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    keys = [F.struct(F.lit(i).alias("table"), F.col("_code").bitwiseAND(F.lit(signed(m)).cast("long")).alias("bits")) for i, m in enumerate(tables(count, distance))]
    dealt = codes.select("_code", F.explode(F.array(*keys)).alias("k")).select("_code", "k.*")
    # A key that very many share is dealt into blocks, and any two of them make an index.
    large = dealt.groupBy("table", "bits").count().where(F.col("count") > MOST)
    parts = large.select("table", "bits", F.ceil(2 * F.col("count") / MOST).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64("_code"), "_parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda x: x != own)
    pair = F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(others, lambda x: F.least(x, own) * F.col("_parts") + F.greatest(x, own))))
    index = ["table", "bits", "_pair"]
    arranged = dealt.join(parts, ["table", "bits"], "left").select("_code", "table", "bits", pair.alias("_pair")).repartition(*index).sortWithinPartitions(*index)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            marks = np.column_stack(columns[1:])
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1 if len(marks) else []
            for start, end in zip([0, *cuts], [*cuts, len(marks)]):
                if start == end:
                    continue
                if held and tuple(marks[start]) != at:
                    yield _stars(np.concatenate(held), distance)
                    held = []
                held.append(columns[0][start:end])
                at = tuple(marks[start])
        if held:
            yield _stars(np.concatenate(held), distance)

    return arranged.mapInArrow(join, "a long, b long")


def _stars(codes: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links from each fingerprint to the first one of its group."""
    index = GrayIndex(codes.view(np.uint64))
    first = index.groups(distance)
    linked = first != np.arange(len(first))
    ends = index.codes.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[first[linked]])], names=["a", "b"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence: each bit becomes the parity of those from it upwards."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under levels of nodes; a node has the bits that all below it share."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        self.levels = []
        ones = zeros = self.codes
        size = LEAF
        while True:
            starts = np.arange(0, len(ones), size)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            self.levels.append((~(ones ^ zeros), ones))
            if len(ones) == 1:
                break
            size = FANOUT

    def groups(self, distance: int) -> np.ndarray:
        """For each fingerprint the position of the first one in its group."""
        first = np.arange(len(self.codes))
        top = len(self.levels) - 1
        stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1, np.int64))]
        while stack:
            level, a, b, seen, apart = stack.pop()
            if len(a) > TOGETHER:
                stack += [(level, a[TOGETHER:], b[TOGETHER:], seen[TOGETHER:], apart[TOGETHER:])]
                a, b, seen, apart = a[:TOGETHER], b[:TOGETHER], seen[:TOGETHER], apart[:TOGETHER]
            mask, pattern = self.levels[level]
            shared = mask[a] & mask[b]
            apart = apart + np.bitwise_count((pattern[a] ^ pattern[b]) & shared & ~seen)
            starts = np.arange(0, len(first), LEAF * FANOUT**level)
            low, high = np.minimum.reduceat(first, starts), np.maximum.reduceat(first, starts)
            live = (apart <= distance) & ((np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])))
            a, b, shared, apart = a[live], b[live], shared[live], apart[live]
            if not len(a):
                continue
            if level:
                below = len(self.levels[level - 1][0])
                c = (a[:, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
                d = (b[:, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
                real = (c <= d) & (d < below)
                stack.append((level - 1, c[real], d[real], np.repeat(shared, FANOUT**2)[real], np.repeat(apart, FANOUT**2)[real]))
                continue
            x = np.minimum(a[:, None] * LEAF + np.arange(LEAF), len(first) - 1)
            y = np.minimum(b[:, None] * LEAF + np.arange(LEAF), len(first) - 1)
            pair, i, j = np.nonzero(np.bitwise_count(self.codes[x][:, :, None] ^ self.codes[y][:, None, :]) <= distance)
            first = _unite(first, x[pair, i], y[pair, j])
        return first


def _unite(first: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``first`` after merging the groups of each ``x`` and ``y``."""
    while True:
        a, b = first[x], first[y]
        open_ = a != b
        if not open_.any():
            return first
        x, y, a, b = x[open_], y[open_], a[open_], b[open_]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (flat := first[first]).tobytes() != first.tobytes():
            first = flat
