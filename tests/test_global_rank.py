"""Numbering rows in one order, range by range."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators import prefix


def test_rows_are_numbered_in_order_and_move_once(spark):
    rows = spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(5000)).alias("at"), F.col("id").alias("other")).repartition(5)
    ranked = prefix.global_rank(rows, [F.col("at")], "n", 6)
    assert ranked.columns == ["at", "other", "n"]
    assert ranked.where("n <> at + 1").isEmpty() and ranked.select("n").distinct().count() == 5000
    # Once written down in ranges, the rows themselves aren't shuffled again.
    assert "hashpartitioning(_range" not in ranked.select("at", "other", "n")._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert prefix.global_rank(rows.limit(0), [F.col("at")], "n").isEmpty()
