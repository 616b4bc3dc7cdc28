"""T+2 settlement jobs for one settlement date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import fingerprint
from ledgerloom.operators import journal as jr
from ledgerloom.operators import reconciliation as rec
from ledgerloom.operators import settlement as st
from ledgerloom.operators.prefix import global_rank
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import append_postings, log_run, materialize
from ledgerloom.sources.tables import Tables

SETTLEMENT_DATE = "2026-12-01"
PLAN_FIRST_DATE = "2026-10-01"
MESSAGE_LIMIT = 2000
RECOVERED = """
    batch_id string, settlement_date date, status string, candidates long, posted long, already_posted long,
    skipped long, not_processed long, failed_entry_id string
"""


def _candidates(t: Tables, settlement_date: str = SETTLEMENT_DATE) -> DataFrame:
    return st.settlement_candidates(t.journal_entries, t.accounts, t.order_states, settlement_date)


def settlement_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Fills due for settlement on the settlement date, with the accounts they need."""
    return _candidates(Tables(spark, root))


def settlement_postings(spark: SparkSession, root: str) -> DataFrame:
    """One settlement posting per due fill that has both accounts."""
    return st.settlement_postings(_candidates(Tables(spark, root)), st.batch_id_for(SETTLEMENT_DATE), SETTLEMENT_DATE)


def settlement_missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Due fills skipped for a missing omnibus or target account."""
    return st.settlement_missing_accounts(_candidates(Tables(spark, root)))


def settlement_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders with a fill on the trade date, flagged as skipped."""
    t = Tables(spark, root)
    return st.settlement_open_orders(t.journal_entries, t.order_states, SETTLEMENT_DATE)


def unsettled_by_settlement_date(spark: SparkSession, root: str) -> DataFrame:
    """Fills still awaiting settlement by due date and currency."""
    t = Tables(spark, root)
    return st.unsettled_by_settlement_date(t.journal_entries, t.accounts)


def settlement_run_plan(spark: SparkSession, root: str) -> DataFrame:
    """Skip, resume or run for each daily batch from October to the settlement date."""
    return st.settlement_run_plan(Tables(spark, root).settlement_batches, PLAN_FIRST_DATE, SETTLEMENT_DATE)


def _skipped_issues(missing: DataFrame, open_orders: DataFrame) -> DataFrame:
    m = missing.select(
        "issue_type", "severity", "reference_id", "customer_id",
        F.to_json(F.struct("reason", F.col("reference_id").alias("referenceId"), F.col("customer_id").alias("customerId"))).alias("details"),
    )
    o = open_orders.select(
        "issue_type", "severity", "reference_id", "customer_id",
        F.to_json(F.struct("reason", F.col("reference_id").alias("referenceId"), F.col("customer_id").alias("customerId"))).alias("details"),
    )
    both = m.unionByName(o)
    return both.select(
        "issue_type", fingerprint("SETTLEMENT_SKIPPED", "reference_id", "details").alias("issue_fingerprint"), "severity",
        F.lit(None).cast("string").alias("account_id"), "reference_id", "details",
    )


def settle_trade_date(spark: SparkSession, root: str, settlement_date: str = SETTLEMENT_DATE) -> DataFrame:
    """The settlement batch for the settlement date.

    A DONE batch reports every candidate as BATCH_DONE. Otherwise the
    candidates are walked by journal entry id until the first refused
    posting; earlier postings stay. Writes the posted legs, the new keys and
    snapshot, the batch row, the SETTLEMENT_SKIPPED issues and a SETTLEMENT
    run row with zero counts. Keys already posted are not posted again, so a
    rerun resumes.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "settle_trade_date", root)
    batch_id = st.batch_id_for(settlement_date)
    if t.settlement_batches.where((F.col("batch_id") == batch_id) & (F.col("status") == "DONE")).limit(1).count() > 0:
        return st.settle_walk(_candidates(t, settlement_date), t.accounts, t.account_balances, t.ledger_postings, batch_id, True)
    return settle_on(spark, t, settlement_date, out)[0]


def _log_batch(spark: SparkSession, settlement_date: str, processed: int, error: str | None, out: str) -> DataFrame:
    """Write the batch's row of the batch log and of the run log, and return the first."""
    batch_id, status = st.batch_id_for(settlement_date), "DONE" if error is None else "FAILED"
    started = F.lit(settlement_date + "T00:15:00Z").cast("timestamp")
    batch = spark.createDataFrame([(batch_id, None, status, processed, None, None, error)], schemas.SETTLEMENT_BATCHES)
    batch = batch.withColumns({"settlement_date": F.lit(settlement_date).cast("date"), "started_at": started, "finished_at": F.current_timestamp()})
    run = spark.createDataFrame([(batch_id, "SETTLEMENT", status, None, None, 0, 0, error)], schemas.RECONCILIATION_RUNS)
    log_run(run.withColumns({"started_at": started, "finished_at": F.current_timestamp()}), out + "/reconciliation_runs")
    return materialize(spark, batch, out + "/settlement_batch")


def settle_on(spark: SparkSession, t: Tables, settlement_date: str, out: str, newest: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Run one unfinished batch on the ledger ``t``: its outcomes, and the ledger it leaves.

    The fills among the ``newest`` journal legs settle after all others.

    An error of any kind leaves the batch and its run FAILED in the logs.
    """
    try:
        return _settle(spark, t, settlement_date, out, newest)
    except Exception as error:
        _log_batch(spark, settlement_date, 0, str(error)[:MESSAGE_LIMIT], out)
        raise


def _settle(spark: SparkSession, t: Tables, settlement_date: str, out: str, newest: DataFrame | None) -> tuple[DataFrame, Tables]:
    batch_id = st.batch_id_for(settlement_date)
    candidates = materialize(spark, _candidates(t, settlement_date), out + "/candidates")
    outcomes = materialize(spark, st.settle_walk(candidates, t.accounts, t.account_balances, t.ledger_postings, batch_id, False, newest), out + "/outcomes")
    posted = outcomes.where(F.col("outcome") == "POSTED").select("journal_entry_id")
    postings = st.settlement_postings(candidates.join(posted, "journal_entry_id", "left_semi"), batch_id, settlement_date)
    top = t.journal_entries.agg(F.max("seq")).first()[0]
    base = 0 if top is None else int(top) + 1
    postings = global_rank(postings, [F.col("journal_entry_id")], "_rank").withColumn("seq", F.lit(base) + F.col("_rank"))
    created = settlement_date + "T00:15:00Z"
    legs = materialize(spark, jr.two_leg_journal(postings, created), out + "/legs")
    append_postings(legs, out + "/journal", batch_id)
    keys = materialize(spark, t.ledger_postings.unionByName(jr.accepted_keys(legs)), out + "/ledger_postings")
    balances = materialize(spark, jr.apply_legs(t.account_balances, legs, created).drop("legs_applied"), out + "/account_balances")
    failed = outcomes.where(F.col("outcome") == "FAILED").count() > 0
    processed = outcomes.where(F.col("outcome").isin("POSTED", "SKIPPED_MISSING_ACCOUNT", "ALREADY_POSTED")).count()
    found = _skipped_issues(
        st.settlement_missing_accounts(candidates), st.settlement_open_orders(t.journal_entries, t.order_states, settlement_date)
    )
    issues = materialize(spark, rec.upsert_issues(t.reconciliation_issues, found, batch_id, created), out + "/reconciliation_issues")
    batch = _log_batch(spark, settlement_date, processed, "settlement posting refused" if failed else None, out)
    batches = t.settlement_batches.where(F.col("batch_id") != batch_id).unionByName(batch)
    journal = jr.with_legs(t.journal_entries, legs)
    return outcomes, t.having(
        journal_entries=journal, ledger_postings=keys, account_balances=balances, reconciliation_issues=issues, settlement_batches=batches
    )


def recover_settlement_batches(spark: SparkSession, root: str) -> DataFrame:
    """Take up every failed or unfinished settlement batch again, oldest first.

    Each batch runs on the ledger that the one before left, and posts only
    the fills whose keys under this batch are new. A batch that fails again
    keeps what it posted, and the next one still runs. Returns one row per
    batch with its final status and how many fills came to which end.
    """
    return recover_on(spark, Tables(spark, root), job_dir(spark, "recover_settlement_batches", root))[0]


def recover_on(spark: SparkSession, t: Tables, out: str) -> tuple[DataFrame, Tables]:
    """Take up the open batches of the ledger ``t``: one row per batch, and the ledger they leave."""
    # One row per day with an open batch.
    days = st.settlement_run_plan(t.settlement_batches, PLAN_FIRST_DATE, SETTLEMENT_DATE).where("action = 'RESUME'").orderBy("settlement_date").select(F.col("settlement_date").cast("string")).collect()
    results = []
    for (day,) in days:
        outcomes, t = settle_on(spark, t, day, f"{out}/{day}")
        count = lambda outcome: F.count_if(F.col("outcome") == outcome)
        failed = F.max(F.when(F.col("outcome") == "FAILED", F.col("journal_entry_id")))
        results.append(outcomes.agg(
            F.lit(st.batch_id_for(day)).alias("batch_id"), F.lit(day).cast("date").alias("settlement_date"),
            F.when(failed.isNull(), "DONE").otherwise("FAILED").alias("status"), F.count("*").alias("candidates"),
            count("POSTED").alias("posted"), count("ALREADY_POSTED").alias("already_posted"),
            count("SKIPPED_MISSING_ACCOUNT").alias("skipped"), count("NOT_PROCESSED").alias("not_processed"), failed.alias("failed_entry_id"),
        ))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], RECOVERED), t


def settlement_stop_list(spark: SparkSession, root: str) -> DataFrame:
    """Unsettled fills that must not settle, since a posting of their order is unbalanced."""
    t = Tables(spark, root)
    return st.settlement_stop_list(t.journal_entries, t.accounts)


def settlement_batch_history(spark: SparkSession, root: str) -> DataFrame:
    """The settlement run log with trade dates, run times and unfinished runs."""
    return st.settlement_batch_history(Tables(spark, root).settlement_batches)
