"""Packing documents into training sequences of a fixed length, with few gaps.

Best-two-fit: a sequence is filled greedily, largest piece first; then, if a
gap remains, its smallest piece makes room for the two unpacked pieces that
fill the widened gap best. Only the length of a piece matters for that, and
there are no more lengths than tokens in a sequence. So the packing is planned
on a histogram: each pattern of lengths is found once and used as often as the
counts allow, and the plan stays as small for any number of documents. Every
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.text import annotate
from ledgerloom.llm.tokens import ByteLevelWords
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir


def plan_sequences(lengths: dict[int, int], room: int) -> list[tuple[int, list[int]]]:
    """How often to use each pattern of lengths, so that every piece of the histogram is packed once."""
    left = Counter({n: c for n, c in lengths.items() if c > 0})
    sizes = sorted(left)
    plan = []

    def largest(most: int, used: Counter) -> int | None:
        at = bisect_right(sizes, most) - 1
        while at >= 0 and left[sizes[at]] <= used[sizes[at]]:
            at -= 1
        return sizes[at] if at >= 0 else None

    while sizes:
        greedy: Counter = Counter()
        gap = room
        while gap and (n := largest(gap, greedy)) is not None:
            greedy[n] += 1
            gap -= n
        used = greedy
        if gap:
            smallest = min(greedy)
            pair = _best_pair(sizes, left, greedy, gap + smallest)
            if pair and sum(pair) > smallest:
                used = greedy - Counter([smallest]) + Counter(pair)
        # The pattern stays the best choice until one of its lengths runs out.
        times = min((left[n] - max(greedy[n], used[n])) // used[n] for n in used) + 1
        plan.append((times, sorted(used.elements(), reverse=True)))
        left.subtract({n: c * times for n, c in used.items()})
        sizes = [n for n in sizes if left[n] > 0]
    return plan


def _best_pair(sizes: list[int], left: Counter, used: Counter, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum up to ``room``."""
    free = [n for n in sizes if left[n] > used[n] and n < room]
    best, pair = 0, None
    i, j = 0, len(free) - 1
    while i <= j:
        total = free[i] + free[j]
        if total > room:
            j -= 1
        elif i == j and left[free[i]] - used[free[i]] < 2:
            break
        else:
            if total > best:
                best, pair = total, (free[i], free[j])
            i += 1
    return pair


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """By length, rows of (first rank, first sequence, pieces per sequence, first offset)."""
    ranks: Counter = Counter()
    places: dict[int, list] = {}
    sequence = 0
    for times, pattern in plan:
        offset = 0
        for n, many in sorted(Counter(pattern).items(), reverse=True):
            places.setdefault(n, []).append((ranks[n], sequence, many, offset))
            ranks[n] += times * many
            offset += n * many
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in places.items()}


def pack_documents(docs: DataFrame, tokenizer: bytes, room: int = 1024, end_id: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place every document, tokenised and closed with ``end_id``, in a sequence of ``room`` tokens.

    Returns one row per piece: ``key``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (tokens of the sequence before it). Only documents longer than
    ``room`` are cut, and only their first piece may be shorter. A null or
    empty text is the end token alone; repeated rows are packed each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    closing = np.uint32(end_id).tobytes()

    def make():
        words, seen = ByteLevelWords(tokenizer), Counter()

        def compute(texts):
            out = []
            for ids in words.encode(texts):
                ids += closing
                n = len(ids) // 4
                bounds = [0, *range(n % room or min(n, room), n + 1, room)]
                pieces = []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    pieces.append({"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b]), "rank": seen[b - a]})
                    seen[b - a] += 1
                out.append(pieces)
            return [out]

        return compute

    long = T.LongType()
    piece = T.StructType([T.StructField("piece", T.IntegerType()), *[T.StructField(n, long) for n in ("start", "length", "ids_crc32", "rank")]])
    source = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
    cut = annotate(source, [T.StructField("_pieces", T.ArrayType(piece))], make, "_text", ["_id"])
    # Ranks count within a task; written down with the task's number, they hold for good.
    pieces = cut.select("_id", F.explode("_pieces").alias("p"), F.spark_partition_id().alias("_task")).select("_id", "_task", "p.*").checkpoint()

    counts = pieces.groupBy("length", "_task").agg(F.count("*").alias("_many"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_task", F.coalesce(F.sum("_many").over(earlier), F.lit(0)).alias("_base"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(histogram, room))
    ranked = pieces.join(bases, ["length", "_task"]).select("_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("_base")).alias("rank"))

    schema = T.StructType([T.StructField(key, source.schema["_id"].dataType), T.StructField("piece", T.IntegerType()), *[T.StructField(n, long) for n in ("start", "length", "ids_crc32", "sequence_id", "offset")]])
    names = to_arrow_schema(schema).names
    ship_by_value()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                at = length == n
                first = places[int(n)]
                row = first[np.searchsorted(first[:, 0], rank[at], "right") - 1]
                inside = rank[at] - row[:, 0]
                sequence[at] = row[:, 1] + inside // row[:, 2]
                offset[at] = row[:, 3] + inside % row[:, 2] * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=names)

    return ranked.mapInArrow(place, schema)
