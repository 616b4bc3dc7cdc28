"""The month-partitioned journal store: idempotent batch appends and pruned date scans."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerloom.sources.sinks import append_journal
from ledgerloom.sources.tables import read_table, scan_journal
from tests.conftest import spark_rows


def test_retried_batch_replaces_only_itself(spark, sf001):
    store = tempfile.mkdtemp(prefix="journal-store-") + "/journal"
    journal = read_table(spark, sf001, "journal_entries")
    october = journal.where(F.col("effective_date") < "2026-11-01")
    november = journal.where(F.col("effective_date") >= "2026-11-01")
    append_journal(october, store, "a")
    append_journal(november, store, "b")
    append_journal(november, store, "b")
    stored = spark.read.parquet(store)
    assert stored.count() == journal.count()
    assert stored.where("batch_id = 'a'").count() == october.count()
    cols = journal.columns
    assert spark_rows(stored.select(*cols)) == spark_rows(journal)


def test_date_scan_prunes_months(spark, sf001):
    store = tempfile.mkdtemp(prefix="journal-store-") + "/journal"
    journal = read_table(spark, sf001, "journal_entries")
    append_journal(journal, store, "all")
    scan = scan_journal(spark, store, "2026-11-10", "2026-11-20")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "effective_month" in plan
    want = journal.where(F.col("effective_date").between("2026-11-10", "2026-11-20"))
    got, exp = spark_rows(scan), spark_rows(want)
    assert len(got) == len(exp) and set(got) == set(exp), (set(got) - set(exp), set(exp) - set(got))
    pruned = plan[plan.index("PartitionFilters"):]
    assert "2026-11" in pruned.split("]")[0]
