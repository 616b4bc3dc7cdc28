"""Journal store jobs: date-range scans and batch appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import money_sum
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import append_journal
from ledgerloom.sources.tables import read_table, scan_journal, table_path

BACKFILL_BATCH = "backfill-2026-12"


def scan_journal_by_dates(spark: SparkSession, root: str) -> DataFrame:
    """Legs dated in November 2026, whenever they were created."""
    return scan_journal(spark, table_path(root, "journal_entries"), "2026-11-01", "2026-11-30")


def append_journal_batch(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored journal as one backfill batch into the month-partitioned store.

    Dynamic partition overwrite makes the write idempotent: a retry
    replaces the batch's own partitions and no others. Returns per month
    the legs and debit and credit totals read back from the store.
    """
    store = job_dir(spark, "journal_store", root)
    append_journal(read_table(spark, root, "journal_entries"), store, BACKFILL_BATCH)
    written = spark.read.parquet(store).where(F.col("batch_id") == BACKFILL_BATCH)
    return written.groupBy("effective_month").agg(
        F.count(F.lit(1)).alias("legs"),
        money_sum(F.when(F.col("direction") == "DEBIT", F.col("amount")), wide=True).alias("debit_total"),
        money_sum(F.when(F.col("direction") == "CREDIT", F.col("amount")), wide=True).alias("credit_total"),
    )
