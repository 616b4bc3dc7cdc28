"""Near-duplicate groups: a similarity join on word shingles with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; groups are the connected components of the links. The join runs in
four steps, none of which builds the pairs of a group:

1. Documents with equal shingle sets collapse into one representative.
2. *Candidate clusters.* Minimum hashes of a set form band keys. Owners of an
   equal key are merged into clusters; there are as many bands as it takes for
   a pair that links to share one (odds of a miss: one in a billion, at the
   threshold itself).
3. *Signature trees.* The sets of a cluster are dealt into blocks of bounded
   size, and every pair of blocks is one task. A tree over each block holds in
   its nodes the OR of the token bitmaps and the range of set sizes below.
   Both trees are walked together: a pair of nodes is dropped as soon as the
   largest overlap it allows is too small for a link, or when everything
   below is one group already.
4. The links found, a spanning forest of each task, are merged into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.text import Hasher, Texts, annotate, mix, ngrams
from ledgerloom.operators.components import linked_components
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

# Shingles per block; two blocks of 8-byte shingles and their trees fit a worker.
BLOCK_SHINGLES = 1 << 20
# Sets under one tree leaf, and leaves or nodes under one node.
LEAF, FANOUT = 64, 8
# Odds of overlooking a pair whose similarity is just at the threshold.
MISS = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles link from ``percent`` / 100 Jaccard similarity on.

    ``rows`` minima make one band key. More rows bring fewer unlike documents
    together but take more bands; their number follows from ``MISS``.
    """

    width: int = 5
    percent: int = 80
    rows: int = 6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** self.rows))


def _sets(texts: pa.Array, width: int, hasher: Hasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    t = Texts(texts)
    upper = t.of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    words = hasher(np.where(upper, t.data + 32, t.data).astype(np.uint8), t.starts, t.ends)
    grams = ngrams(words, width)
    bounds = t.word_bounds()
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        else:
            yield ngrams(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def _band_keys(found: np.ndarray, rule: Similarity, factors: np.ndarray) -> np.ndarray:
    """Keys of the bands: two sets share each with odds of their similarity to the power ``rows``."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1 << 13):
        np.minimum(least, (factors[:, None] * short[at : at + (1 << 13)]).min(axis=1), out=least)
    keys = np.arange(1, rule.bands + 1, dtype=np.uint64)
    for row in least.reshape(rule.bands, rule.rows).T:
        keys = mix(keys ^ (row.astype(np.uint64) + np.uint64(1)))
    return keys.view(np.int64)


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_shingles, component_id)``, one row per row of ``docs``.

    A-Z are lower-cased and words end at white space. A text with fewer words
    than a shingle has its whole word sequence as the only one. A text without
    words, or null, has no shingles, links with nothing and is its own group.
    ``component_id`` is the smallest key of the group.

    The key identifies a document: rows that repeat one are taken for the same
    document. Rows with a null key are grouped like others, but can't give the
    group its name.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_by_value()

    def make():
        hasher = Hasher()
        factors = (mix(np.arange(1, rule.bands * rule.rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

        def compute(texts):
            sizes, one, two, keys = [], [], [], []
            for found in _sets(texts, rule.width, hasher):
                sizes.append(len(found))
                one.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                keys.append(_band_keys(found, rule, factors) if len(found) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            return [sizes, one, two, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))]

        return compute

    long = T.LongType()
    fields = [T.StructField("n_shingles", long), T.StructField("_one", long), T.StructField("_two", long), T.StructField("_keys", T.ArrayType(long))]
    source = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("_words"))
    signed = annotate(source, fields, make, "_words", ["_id"]).checkpoint()

    same = ["n_shingles", "_one", "_two"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("_id").alias("_least"))
    clusters = _clusters(signed, classes)
    links = _tree_join(source, clusters, rule)
    groups = linked_components(links.select("a", "b"))
    named = classes.join(groups, classes["_least"] == groups["node"], "left").select(*same, F.coalesce("component", "_least").alias("_group"))
    return signed.drop("_keys").join(named, same, "left").select(
        F.col("_id").alias(key), "n_shingles", F.coalesce("_group", "_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Rows that repeat a key are the same document, and one of them stays. Rows
    with a null key all stay.
    """
    named = docs.where(F.col(key).isNotNull())
    first = near_duplicate_groups(named, rule, text, key).where(F.col(key) == F.col("component_id")).select(key)
    return named.join(first, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))


def _clusters(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """``(node, component)`` of the representatives that share a band key with another one."""
    chosen = classes.select(F.col("_least").alias("_id"))
    dealt = signed.where("n_shingles > 0").join(chosen, "_id", "left_semi").select("_id", F.explode("_keys").alias("_key"))
    shared = dealt.groupBy("_key").agg(F.min("_id").alias("a"), F.max("_id").alias("_last")).where("a < _last").drop("_last")
    return linked_components(dealt.join(shared, "_key").select("a", F.col("_id").alias("b")).where("a < b").distinct())


def _tree_join(source: DataFrame, clusters: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``(a, b)`` that connect what is similar inside each cluster."""
    members = source.join(clusters, source["_id"] == clusters["node"]).select("_id", "component", "_words").dropDuplicates(["_id"])

    def make():
        hasher = Hasher()

        def compute(texts):
            found = list(_sets(texts, rule.width, hasher))
            return [[len(x) for x in found], [x.tobytes() for x in found]]

        return compute

    fields = [T.StructField("_size", T.LongType()), T.StructField("_set", T.BinaryType())]
    sets = annotate(members, fields, make, "_words", ["_id", "component"]).checkpoint()
    blocks = sets.groupBy("component").agg(F.ceil(F.sum("_size") / BLOCK_SHINGLES).cast("int").alias("_blocks"))
    placed = sets.join(blocks, "component").withColumn("_block", F.pmod(F.xxhash64("_id"), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    pairs = placed.select("*", other).select(
        "_id", "_set", "component", F.least("_block", "_other").alias("_left"), F.greatest("_block", "_other").alias("_right"), "_block"
    )
    group = ["component", "_left", "_right"]
    arranged = pairs.repartition(*group).sortWithinPartitions(*group)

    kind = source.schema["_id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    types = to_arrow_schema(schema)

    def batch_of(links: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], types.field(i).type) for i in (0, 1)], schema=types)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            columns = [batch.column(i) for i in range(6)]
            for i in range(batch.num_rows):
                at = tuple(columns[k][i].as_py() for k in (2, 3, 4))
                if at != current:
                    if len(rows) > 1:
                        yield batch_of(_links(rows, current[1] != current[2], rule))
                    current, rows = at, []
                rows.append((columns[0][i].as_py(), np.frombuffer(columns[1][i].as_py(), np.uint64), columns[5][i].as_py()))
        if len(rows) > 1:
            yield batch_of(_links(rows, current[1] != current[2], rule))

    return arranged.mapInArrow(join, schema)


def _links(rows: list, across: bool, rule: Similarity) -> list[tuple]:
    """Join one block with itself or, ``across``, with another one; rows are (id, set, block)."""
    sides = [[r for r in rows if r[2] == k] for k in sorted({r[2] for r in rows})] if across else [rows]
    if across and len(sides) < 2:
        return []
    tokens = _common_tokens([r[1] for r in rows])
    width = _bitmap_width([r[1] for r in rows])
    trees = [Tree(side, tokens, width, k * len(sides[0])) for k, side in enumerate(sides)]
    ids = [x for tree in trees for x in tree.ids]
    return [(ids[x], ids[y]) for x, y in dual_walk(trees[0], trees[-1], np.arange(len(rows)), rule)]


def _common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The shingles that at least two sets hold; only they can overlap."""
    every = np.sort(np.concatenate(sets))
    return np.unique(every[1:][every[1:] == every[:-1]])


def _bitmap_width(sets: list[np.ndarray]) -> int:
    """Words of 64 bits per bitmap: at least twice the largest set, within 64 MB for all."""
    room = (64 << 20) // 8 // len(sets)
    return max(1, min(room, max(64, max(map(len, sets)) // 8)))


class Tree:
    """Sets in order of size under nodes that hold bitmaps, sizes and positions.

    ``spare`` is how many of a set's shared tokens fell on a bit that another
    one had set: an overlap is at most the common bits plus the spare tokens.
    """

    def __init__(self, rows: list, tokens: np.ndarray, width: int, at: int):
        rows = sorted(rows, key=lambda r: (len(r[1]), r[0]))
        self.ids, self.sets, self.at = [r[0] for r in rows], [r[1] for r in rows], at
        self.size = np.array([len(x) for x in self.sets])
        self.bits = np.zeros((len(rows), width), np.uint64)
        self.spare = np.zeros(len(rows), np.int64)
        for i, x in enumerate(self.sets):
            place = np.searchsorted(tokens, x)
            held = place[(place < len(tokens)) & (tokens[np.minimum(place, len(tokens) - 1)] == x)] if len(tokens) else place[:0]
            bit = np.unique(held % (64 * width))
            np.bitwise_or.at(self.bits[i], bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
            self.spare[i] = len(held) - len(bit)
        self.levels = []
        starts = np.arange(0, len(rows), LEAF)
        bits, spare, low, high = self.bits, self.spare, self.size, self.size
        while True:
            bits = np.bitwise_or.reduceat(bits, starts)
            spare, low, high = np.maximum.reduceat(spare, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((bits, spare, low, high))
            if len(bits) == 1:
                break
            starts = np.arange(0, len(bits), FANOUT)

    def range(self, level: int, node: int) -> tuple[int, int]:
        span = LEAF * FANOUT**level
        return node * span, min(len(self.ids), (node + 1) * span)


def dual_walk(left: Tree, right: Tree, forest: np.ndarray, rule: Similarity) -> list[tuple[int, int]]:
    """Walk two trees together and return links that connect all similar sets.

    ``forest`` holds the group of every set and is updated as links are found.
    """
    found: list[tuple[int, int]] = []
    p, q = rule.percent, 100 + rule.percent
    stack = [(len(left.levels) - 1, 0, len(right.levels) - 1, 0)]
    while stack:
        i, a, j, b = stack.pop()
        if left is right and (i, a) > (j, b) and i == j:
            continue
        a0, a1 = left.range(i, a)
        b0, b1 = right.range(j, b)
        mine, theirs = forest[left.at + a0 : left.at + a1], forest[right.at + b0 : right.at + b1]
        if mine.min() == mine.max() == theirs.min() == theirs.max():
            continue
        bits_a, spare_a, low_a, high_a = (x[a] for x in left.levels[i])
        bits_b, spare_b, low_b, high_b = (x[b] for x in right.levels[j])
        most = min(high_a, high_b, int(np.bitwise_count(bits_a & bits_b).sum()) + min(spare_a, spare_b))
        if q * most < p * (low_a + low_b) or 100 * high_a < p * low_b or 100 * high_b < p * low_a:
            continue
        if i or j:
            if i >= j:
                stack += [(i - 1, c, j, b) for c in range(a * FANOUT, min((a + 1) * FANOUT, len(left.levels[i - 1][0])))] if left is not right or i > j else [
                    (i - 1, c, j - 1, d)
                    for c in range(a * FANOUT, min((a + 1) * FANOUT, len(left.levels[i - 1][0])))
                    for d in range(b * FANOUT, min((b + 1) * FANOUT, len(right.levels[j - 1][0])))
                ]
            else:
                stack += [(i, a, j - 1, c) for c in range(b * FANOUT, min((b + 1) * FANOUT, len(right.levels[j - 1][0])))]
            continue
        for x in range(a0, a1):
            y0 = max(b0, x + 1) if left is right else b0
            both = np.bitwise_count(right.bits[y0:b1] & left.bits[x]).sum(axis=1, dtype=np.int64) + np.minimum(right.spare[y0:b1], left.spare[x])
            near = q * both >= p * (right.size[y0:b1] + left.size[x])
            near &= forest[right.at + y0 : right.at + b1] != forest[left.at + x]
            for y in np.flatnonzero(near) + y0:
                u, v = forest[left.at + x], forest[right.at + y]
                if u == v:
                    continue
                common = len(np.intersect1d(left.sets[x], right.sets[y], assume_unique=True))
                if q * common >= p * (left.size[x] + right.size[y]):
                    forest[forest == max(u, v)] = min(u, v)
                    found.append((left.at + x, right.at + int(y)))
    return found
