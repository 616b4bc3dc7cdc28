"""Reconciliation runs: periodic snapshot and invariant checks, the daily
bank check, issue merging, and the snapshot rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import money_sum, run_uuid
from ledgerloom.operators import reconciliation as rec
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import log_run, materialize, read_if_there, write_table
from ledgerloom.sources.tables import Tables, table_files, table_path

# The run instant: the end of the stored ledger.
AS_OF = "2026-12-01T00:00:00Z"
STATEMENT_DAY = "2026-12-01"
MESSAGE_LIMIT = 2000
MERGED = "run_id string"
FILES = "path string, length long, modificationTime timestamp"
TOTALS = "account_id string, balance decimal(20,8)"


def journal_totals(spark: SparkSession, root: str) -> DataFrame:
    """The journal sum of every account (``account_id, balance``), kept from run to run.

    A journal grows by whole files. Only those that no earlier run has counted
    are read and added to the kept sums, legs dated into past months included.
    If a counted file has changed or is gone, the whole journal is summed anew.
    The sums are written beside those they are made from, and become the
    current ones when their run is noted as done.
    """
    store = job_dir(spark, "journal_totals", root)
    done = read_if_there(spark, store + "/done", "run long").count()
    now, then = f"{store}/{(done + 1) % 2}", f"{store}/{done % 2}"
    files = table_files(spark, root, "journal_entries")
    counted = spark.read.schema(FILES).parquet(then + "/files") if done else spark.createDataFrame([], FILES)
    whole = counted.join(files, files.columns, "left_anti").isEmpty()
    new = files.join(counted, files.columns, "left_anti") if whole else files
    # File names only, which the planning of any scan holds as well.
    paths = [r.path for r in new.select("path").collect()]
    if done and whole and not paths:
        return spark.read.schema(TOTALS).parquet(then + "/totals")
    totals = rec.rebuild_balances(spark.read.schema(schemas.JOURNAL_ENTRIES).parquet(*(paths or [table_path(root, "journal_entries")]))).select("account_id", "balance")
    if done and whole:
        totals = totals.unionByName(spark.read.schema(TOTALS).parquet(then + "/totals")).groupBy("account_id").agg(money_sum("balance").alias("balance"))
    write_table(totals, now + "/totals")
    write_table(new.unionByName(counted) if whole else new, now + "/files")
    spark.createDataFrame([(done + 1,)], "run long").coalesce(1).write.mode("append").parquet(store + "/done")
    return spark.read.schema(TOTALS).parquet(now + "/totals")


def snapshot_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Recently active accounts whose snapshot differs from the journal."""
    t = Tables(spark, root)
    return rec.snapshot_mismatches(t.journal_entries, t.account_balances, AS_OF, totals=journal_totals(spark, root))


def journal_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    """Recent entry groups whose debits and credits differ in a currency."""
    return rec.journal_invariant_violations(Tables(spark, root).journal_entries, AS_OF)


def bank_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot settled cash per currency against the bank's total for the day."""
    t = Tables(spark, root)
    return rec.bank_mismatches(t.account_balances, t.accounts, t.bank_statements, STATEMENT_DAY)


def periodic_findings(t: Tables, as_of: str = AS_OF, totals: DataFrame | None = None) -> DataFrame:
    """What a periodic run at ``as_of`` finds wrong in the ledger ``t``; ``totals`` are its journal sums where they are kept."""
    return rec.union_found(
        rec.found_from_snapshot(rec.snapshot_mismatches(t.journal_entries, t.account_balances, as_of, totals=totals)),
        rec.found_from_invariants(rec.journal_invariant_violations(t.journal_entries, as_of)),
    )


def upsert_issues(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's snapshot and invariant findings into the issue table."""
    t = Tables(spark, root)
    merged = rec.upsert_issues(t.reconciliation_issues, periodic_findings(t, totals=journal_totals(spark, root)), run_id("PERIODIC", AS_OF), AS_OF)
    stored = materialize(spark, merged, job_dir(spark, "upsert_issues", root))
    return stored.where(F.col("issue_fingerprint").isNotNull()).select(
        "issue_type", "issue_fingerprint", "severity", "account_id", "reference_id",
        "first_seen_at", "last_seen_at", "occurrence_count", "resolved",
    )


def run_id(run_type: str, as_of: str) -> str:
    return run_uuid(f"{run_type.lower()}-{as_of}")


def log_reconciliation(spark: SparkSession, log: str, as_of: str, run_type: str, status: str, mismatches: int, violations: int, message: str | None) -> None:
    row = [(
        run_id(run_type, as_of), run_type, status, None, None, mismatches, violations,
        None if message is None else message[:MESSAGE_LIMIT],
    )]
    df = spark.createDataFrame(row, schemas.RECONCILIATION_RUNS).withColumn("started_at", F.lit(as_of).cast("timestamp")).withColumn("finished_at", F.current_timestamp())
    log_run(df, log)


def stored_issues(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The issue table as all runs have left it, and how many runs were merged into it."""
    store = job_dir(spark, "reconciliation_issues", root)
    merged = read_if_there(spark, store + "/merged", MERGED).count()
    issues = Tables(spark, root).reconciliation_issues
    return (spark.read.schema(issues.schema).parquet(f"{store}/{merged % 2}") if merged else issues), merged


def merge_issues(spark: SparkSession, root: str, found: DataFrame, run_id: str, as_of: str) -> None:
    """Merge what a run found into the issue table that all runs share; a repeated run counts once.

    The table is written beside the one it is made from, and becomes the
    current one when the run is noted as merged.
    """
    store = job_dir(spark, "reconciliation_issues", root)
    if not read_if_there(spark, store + "/merged", MERGED).where(F.col("run_id") == run_id).isEmpty():
        return
    issues, merged = stored_issues(spark, root)
    write_table(rec.upsert_issues(issues, found, run_id, as_of), f"{store}/{(merged + 1) % 2}")
    spark.createDataFrame([(run_id,)], MERGED).coalesce(1).write.mode("append").parquet(store + "/merged")


def periodic_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Detect snapshot mismatches and invariant breaks, merge them, log the run.

    The found issues are written once and read back, so the merge, the run
    counts and the returned rows all come from the same stored result.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "periodic_reconciliation", root)
    try:
        found = materialize(spark, periodic_findings(t, as_of, journal_totals(spark, root)), out + "/found")
        merge_issues(spark, root, found, run_id("PERIODIC", as_of), as_of)
        counts = found.groupBy("issue_type").count().collect()
        by_type = {r["issue_type"]: r["count"] for r in counts}
        log_reconciliation(spark, job_dir(spark, "reconciliation_runs", root), as_of, "PERIODIC", "DONE", by_type.get("SNAPSHOT_MISMATCH", 0), by_type.get("JOURNAL_INVARIANT", 0), None)
    except Exception as exc:
        log_reconciliation(spark, job_dir(spark, "reconciliation_runs", root), as_of, "PERIODIC", "FAILED", 0, 0, str(exc))
        raise
    return rec.group_found(found).select("issue_type", "issue_fingerprint", "severity", "account_id", "reference_id", "times_found")


def daily_bank_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Compare settled cash with the bank, merge mismatch issues, log a BANK_DAILY run."""
    t = Tables(spark, root)
    out = job_dir(spark, "daily_bank_reconciliation", root)
    try:
        found = materialize(spark, rec.bank_mismatches(t.account_balances, t.accounts, t.bank_statements, as_of[:10]), out + "/found")
        merge_issues(spark, root, rec.found_from_bank(found), run_id("BANK_DAILY", as_of), as_of)
        log_reconciliation(spark, job_dir(spark, "reconciliation_runs", root), as_of, "BANK_DAILY", "DONE", found.count(), 0, None)
    except Exception as exc:
        log_reconciliation(spark, job_dir(spark, "reconciliation_runs", root), as_of, "BANK_DAILY", "FAILED", 0, 0, str(exc))
        raise
    return found


def job_run_metrics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Counters of the settlement and reconciliation jobs, always five rows.

    Settlement runs by status and the entries of finished ones come from the
    run log; mismatches and invariant violations are what a periodic and a
    bank run at ``as_of`` find.
    """
    t = Tables(spark, root)
    status = F.col("status")
    runs = t.settlement_batches.agg(
        F.count_if(status == "DONE").alias("done"), F.count_if(status == "FAILED").alias("failed"),
        F.coalesce(F.sum(F.when(status == "DONE", F.col("entries_processed"))), F.lit(0)).alias("entries"),
    )
    drifted = rec.snapshot_mismatches(t.journal_entries, t.account_balances, as_of, totals=journal_totals(spark, root)).select(F.lit(1).alias("mismatch"))
    unlike = rec.bank_mismatches(t.account_balances, t.accounts, t.bank_statements, as_of[:10]).select(F.lit(1).alias("mismatch"))
    broken = rec.journal_invariant_violations(t.journal_entries, as_of).select(F.lit(0).alias("mismatch"))
    found = drifted.unionByName(unlike).unionByName(broken).agg(F.count_if(F.col("mismatch") == 1).alias("mismatches"), F.count_if(F.col("mismatch") == 0).alias("violations"))

    def metric(name: str, value: str, label: str | None = None):
        return F.struct(F.lit(name).alias("metric"), F.lit(label).cast("string").alias("status"), F.col(value).cast("long").alias("value"))

    settled = F.array(
        metric("settlement_runs_total", "done", "done"), metric("settlement_runs_total", "failed", "failed"),
        metric("settlement_rows_processed_total", "entries"),
    )
    checked = F.array(
        metric("reconciliation_mismatches_total", "mismatches"), metric("reconciliation_journal_invariant_violation_total", "violations")
    )
    return runs.select(F.inline(settled)).unionByName(found.select(F.inline(checked)))


def rebuild_balances(spark: SparkSession, root: str) -> DataFrame:
    """The balance snapshot rebuilt from the whole journal."""
    return rec.rebuild_balances(Tables(spark, root).journal_entries)


def rebuild_and_verify_snapshot(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Compare every snapshot with the rebuild; adopt it only if nothing differs or forced.

    Writes a one-row summary (rebuilt accounts, mismatches, adopted) and,
    when adopted, the rebuilt snapshot.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "rebuild_and_verify_snapshot", root)
    rebuilt = materialize(spark, rec.rebuild_balances(t.journal_entries), out + "/rebuilt")
    diff = materialize(spark, rec.verify_rebuild(t.account_balances, rebuilt), out + "/diff")
    rebuilt_count, mismatches = rebuilt.count(), diff.count()
    adopted = force or mismatches == 0
    summary = spark.createDataFrame([(rebuilt_count, mismatches, adopted)], "rebuilt_accounts long, mismatches long, adopted boolean")
    write_table(summary, out + "/summary")
    if adopted:
        snapshot = rebuilt.withColumn("updated_at", F.current_timestamp())
        write_table(snapshot, out + "/account_balances")
    return diff


def open_issue_aging(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved reconciliation issues by type, severity and age at the end of the stored ledger."""
    return rec.open_issue_aging(Tables(spark, root).reconciliation_issues, AS_OF)


def customer_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot drift from the journal per customer and currency."""
    t = Tables(spark, root)
    return rec.customer_balance_drift(t.journal_entries, t.account_balances, t.accounts)


def reconcile(spark: SparkSession, root: str, run_type: str = "PERIODIC", as_of: str = AS_OF) -> DataFrame:
    """Run one reconciliation of ``run_type``: PERIODIC (snapshot and invariant
    checks) or BANK_DAILY (the bank statement check)."""
    if run_type == "PERIODIC":
        return periodic_reconciliation(spark, root, as_of)
    if run_type == "BANK_DAILY":
        return daily_bank_reconciliation(spark, root, as_of)
    raise ValueError(f"unknown run type {run_type}")
