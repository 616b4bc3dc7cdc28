"""Connected components by alternating star contractions.

Every edge points from the larger node to the smaller one. A *large star*
step hangs the larger neighbours of each node on the smallest node it knows;
a *small star* step does the same with the smaller neighbours. Each step
keeps the components as they are and flattens them, so a chain shortens by a
constant factor and the edges end as one star per component, around its
smallest node. One algorithm serves every size: it runs until a round changes
nothing. Members of a hyperedge are linked to its smallest member, never in
pairs. Rounds are checkpointed to keep the plan short and to survive lost
executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

# Nodes that a task links up by itself before it hands on what it has.
HELD = 500_000


def components(membership: DataFrame) -> DataFrame:
    """``membership(edge, node)`` -> ``(node, component)``, the smallest node of its component."""
    ensure_checkpoint_dir(membership.sparkSession)
    m = membership.select("edge", "node").distinct().checkpoint()
    first = m.groupBy("edge").agg(F.min("node").alias("_first"))
    links = m.join(first, "edge").select(F.col("node").alias("a"), F.col("_first").alias("b"))
    return m.select("node").distinct().join(linked_components(local_stars(links)), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def local_stars(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with the same components, but no chains inside a partition.

    Each task joins up what it reads and returns one link per node, to the
    smallest node of its part. The rounds that follow only have to join the parts.
    """
    ship_by_value()
    links = links.select("a", "b")
    types = to_arrow_schema(links.schema)

    def root(parent: dict, x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def stars(parent: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(parent, types.field(0).type), pa.array([root(parent, x) for x in parent], types.field(1).type)], schema=types)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                parent.setdefault(a, a)
                parent.setdefault(b, b)
                low, high = sorted((root(parent, a), root(parent, b)))
                parent[high] = low
            if len(parent) > HELD:
                yield stars(parent)
                parent = {}
        if parent:
            yield stars(parent)

    return links.mapInArrow(join, links.schema)


def linked_components(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` -> ``(node, component)`` for every node with a link to another node."""
    ensure_checkpoint_dir(links.sparkSession)
    stars = _directed(links.where(F.col("a") != F.col("b")), "a", "b").checkpoint()
    state = _fingerprint(stars)
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _directed(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among its neighbours and itself."""
    hub = edges.groupBy(F.col("high").alias("_at")).agg(F.min("low").alias("_least"))
    moved = edges.join(hub, edges["low"] == hub["_at"], "left")
    return moved.select("high", F.coalesce("_least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    hub = edges.groupBy(F.col("high").alias("_at")).agg(F.min("low").alias("_least"))
    moved = edges.join(hub, edges["high"] == hub["_at"]).select(
        F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("_least").alias("low")), F.struct(F.col("low").alias("high"), F.col("_least").alias("low")))).alias("e")
    )
    return moved.select("e.high", "e.low").where(F.col("high") != F.col("low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1] or 0
