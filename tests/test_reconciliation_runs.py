"""Reconciliation runs log themselves, merge issues and adopt a rebuild only when allowed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans import reconciliation as rec
from ledgerloom.session import job_dir


def test_periodic_run_logs_counts_and_merges(spark, sf001):
    found = rec.reconcile(spark, sf001, "PERIODIC").collect()
    runs = spark.read.parquet(job_dir(spark, "reconciliation_runs", sf001)).where(F.col("run_type") == "PERIODIC").collect()
    assert runs and runs[-1].status == "DONE"
    by_type = {}
    for r in found:
        by_type[r.issue_type] = by_type.get(r.issue_type, 0) + 1
    assert runs[-1].mismatch_count == by_type.get("SNAPSHOT_MISMATCH", 0)
    merged, _ = rec.stored_issues(spark, sf001)
    assert merged.select("issue_type", "issue_fingerprint").where("issue_fingerprint is not null").distinct().count() == \
        merged.where("issue_fingerprint is not null").count()
    fresh = merged.where(F.col("first_seen_at") == F.lit("2026-12-01T00:00:00Z").cast("timestamp"))
    assert all(r.occurrence_count >= 1 and not r.resolved for r in fresh.collect())


def test_rebuild_is_adopted_only_when_clean_or_forced(spark, sf001):
    diff = rec.rebuild_and_verify_snapshot(spark, sf001)
    out = job_dir(spark, "rebuild_and_verify_snapshot", sf001)
    summary = spark.read.parquet(out + "/summary").first()
    assert summary.mismatches == diff.count() > 0 and summary.adopted is False
    rec.rebuild_and_verify_snapshot(spark, sf001, force=True)
    assert spark.read.parquet(out + "/summary").first().adopted is True
    adopted = spark.read.parquet(out + "/account_balances")
    assert adopted.count() == summary.rebuilt_accounts
