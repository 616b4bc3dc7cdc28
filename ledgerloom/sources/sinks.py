"""Writers: whole-table replacement, the month-partitioned journal and run logs."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``.

    A merged or updated table is always written to its own location and
    never over an input of the same plan, since Parquet has no ``MERGE``.
    """
    df.write.mode("overwrite").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used where one result feeds several writes: each later action reads the
    stored rows instead of recomputing the plan, and a lost executor
    recovers from the files rather than from the whole lineage.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def with_effective_month(journal: DataFrame) -> DataFrame:
    return journal.withColumn("effective_month", F.date_format("effective_date", "yyyy-MM"))


def append_journal(journal: DataFrame, path: str, batch_id: str) -> None:
    """Append a batch of legs to the journal store at ``path``.

    The store is partitioned by ``effective_month`` and ``batch_id``. Dynamic
    partition overwrite replaces only the partitions this batch writes, so a
    retried batch replaces itself and rows of other batches are never touched.
    """
    out = with_effective_month(journal).withColumn("batch_id", F.lit(batch_id))
    (
        out.hint("rebalance", "effective_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("effective_month", "batch_id")
        .parquet(path)
    )


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # With the limit, Spark knows that there are no rows when it plans a join.
        return spark.createDataFrame([], schema).limit(0)


def append_postings(legs: DataFrame, path: str, batch: str, key: str = "idempotency_key") -> None:
    """Append the legs of every posting that the journal store at ``path`` doesn't hold yet.

    A key is posted once, whatever else a repeated run finds in its input. Each
    run that posts anything gets partitions of its own, named after ``batch``
    and the first key it posts, so legs once written are never replaced. The
    legs of a posting lie in one partition and so appear together. Legs added to
    a posting later go by another ``key``, such as their own id.
    """
    held = read_if_there(legs.sparkSession, path, f"{key} string").distinct()
    new = legs.join(held, key, "left_anti")
    first = new.agg(F.min(key)).first()[0]
    if first is not None:
        append_journal(new, path, f"{batch}-{hashlib.sha256(first.encode()).hexdigest()[:12]}")


def log_run(df: DataFrame, path: str) -> None:
    """Write rows of the run log; a run that is repeated replaces its own row."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def publish(messages: DataFrame, servers: str) -> None:
    """Send ``messages`` (topic, partition, key, value, headers) to a Kafka broker; needs the connector on the classpath."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
