"""Running sums that stay balanced when one key holds most of the rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task, so a hot account (the house desk's omnibus account,
say) would serialise the whole job. Here each key is cut into chunks along
its first ordering column, the running sum is taken inside each chunk in
parallel, and each chunk then adds the total of the chunks before it. The
borders are quantiles of that column, so gaps in it don't make some chunks
larger than others. Chunk totals are pre-aggregated map-side, so only one row
per (key, chunk) per input partition is shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import ensure_checkpoint_dir

SUBTOTAL = T.DecimalType(30, 8)
# Quantiles that are taken as borders; where more chunks are wanted, each range between two is cut evenly.
RANGES = 256


def _position(df: DataFrame, col: str) -> Column:
    dt = df.schema[col].dataType
    if isinstance(dt, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(F.col(col))
    return F.col(col).cast("long")


def in_chunks(df: DataFrame, col: str, chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``, a number that rises with ``col`` and is shared by about as many rows each.

    There are about ``chunks`` of them, by default one per 100,000 rows and 64
    at least. Rows with the same value share a chunk; those without one are in
    the first.
    """
    pos = _position(df, col)
    shares = [i / RANGES for i in range(RANGES + 1)]
    rows, found = df.agg(F.count("*"), F.percentile_approx(pos, shares, 20 * RANGES)).first()
    if not found:
        return df.withColumn("_chunk", F.lit(0).cast("long"))
    wanted = chunks or max(64, rows // 100_000)
    starts = sorted(set(found[:-1:max(1, RANGES // wanted)]))
    # Binary search for the last start at or before the row.
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    last = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(F.lit(starts), at + step) <= pos, at + step).otherwise(at))
    ranged = df.withColumn("_range", last)
    parts = -(-wanted // RANGES)
    widths = [(end - start) // parts + 1 for start, end in zip(starts, [*starts[1:], found[-1] + 1])]
    part = F.floor((pos - F.get(F.lit(starts), F.col("_range"))) / F.get(F.lit(widths), F.col("_range")))
    return ranged.withColumn("_chunk", F.col("_range") * F.lit(parts).cast("long") + F.least(F.coalesce(part, F.lit(0)), F.lit(parts - 1))).drop("_range")


def running_sum(
    df: DataFrame, key: str, order: Sequence[str], value: str, out: str, chunks: int | None = None, facts: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one.

    Rows are ordered by ``order``; the first ordering column must be numeric,
    a date or a timestamp. ``chunks`` is how many slices the rows are cut into
    (see :func:`in_chunks`); the result does not depend on it. ``facts`` holds
    more columns, one row per key at most; they come along with the totals of the
    chunks, so that no row is moved for them.
    """
    sliced = in_chunks(df, order[0], chunks)
    inner = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local", F.sum(value).over(inner).cast(SUBTOTAL))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(key, "_chunk").agg(F.sum(value).cast(SUBTOTAL).alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)).cast(SUBTOTAL))
        .drop("_total")
    )
    if facts is not None:
        offsets = offsets.join(facts.hint("merge"), key, "left")
    # The rows already lie as a merge needs them.
    joined = local.join(offsets.hint("merge"), on=[key, "_chunk"], how="inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast(SUBTOTAL)).drop("_chunk", "_local", "_offset")


def global_rank(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order``, computed in parallel.

    A ``row_number`` over an unpartitioned window would pull every row into
    one task. Instead the rows are range-partitioned on the order, sorted and
    numbered inside each range as they are written down, since Spark samples
    new bounds each time a range partitioning runs. The sizes of the ranges
    before are then added, so each row moves only once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    # The upper bits of this id are the range, the lower 33 the place in it.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumns({"_range": F.shiftright("_at", 33), "_local": F.col("_at").bitwiseAND(F.lit(2**33 - 1)) + 1})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: at most ``n``.
    offsets = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_range").withColumn(
        out, (F.col("_local") + F.col("_before")).cast("long")
    ).drop("_at", "_range", "_local", "_before")
