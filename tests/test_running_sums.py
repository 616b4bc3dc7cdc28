"""Running sums in chunks: equal shares whatever the gaps, and the sums of one pass in order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import prefix


@pytest.fixture(scope="module")
def gapped(spark):
    """Made-up legs in three batches whose numbers are a billion apart, half of them on one account."""
    rnd = random.Random(3)
    seqs = [batch * 1_000_000_000 + i for batch, size in enumerate((200, 9000, 2800)) for i in range(size)]
    rows = [(s, leg, "house" if rnd.random() < 0.5 else f"a{rnd.randrange(9)}", rnd.randrange(-500, 500)) for s in seqs for leg in (0, 1)]
    rows += [(None, 0, "house", 7), (None, 1, "a1", 5)]
    return spark.createDataFrame(rows, "seq long, leg int, account string, cents long").withColumn("amount", (F.col("cents") / 100).cast("decimal(20,8)")).repartition(5)


@pytest.mark.parametrize("chunks", [None, 7, 256])
def test_no_chunk_holds_over_twice_its_share(gapped, chunks):
    sizes = [r["count"] for r in prefix.in_chunks(gapped, "seq", chunks).groupBy("_chunk").count().collect()]
    assert len(sizes) >= (chunks or 64) / 2
    assert max(sizes) <= 2 * sum(sizes) / (chunks or 64)


@pytest.mark.parametrize("chunks", [None, 1, 7, 5000])
def test_sums_equal_one_pass(gapped, chunks):
    rows = gapped.where("seq IS NOT NULL OR account = 'a1'")
    found = prefix.running_sum(rows, "account", ["seq", "leg"], "amount", "total", chunks).collect()
    totals = {}
    assert len(found) == rows.count()
    for r in sorted(found, key=lambda r: (r.seq is not None, r.seq or 0, r.leg)):
        totals[r.account] = totals.get(r.account, 0) + r.amount
        assert r.total == totals[r.account]


def test_no_rows(gapped):
    assert prefix.running_sum(gapped.limit(0), "account", ["seq", "leg"], "amount", "total").collect() == []
