"""Sweep jobs: hold expiry and withdrawal timeout as of the end of the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import journal as jr
from ledgerloom.operators import sweeps
from ledgerloom.operators.prefix import global_rank
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import append_postings, materialize
from ledgerloom.sources.tables import Tables

AS_OF = "2026-12-01T00:00:00Z"


def _next_seq(journal: DataFrame) -> int:
    top = journal.agg(F.max("seq")).first()[0]
    return 0 if top is None else int(top) + 1


def _posted(spark: SparkSession, t: Tables, legs: DataFrame, as_of: str, out: str) -> Tables:
    """The ledger after ``legs``, with their keys and balances written under ``out``."""
    keys = materialize(spark, t.ledger_postings.unionByName(jr.accepted_keys(legs)), out + "/ledger_postings")
    balances = materialize(spark, jr.apply_legs(t.account_balances, legs, as_of).drop("legs_applied"), out + "/account_balances")
    return t.having(journal_entries=jr.with_legs(t.journal_entries, legs), ledger_postings=keys, account_balances=balances)


def expire_order_holds(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Cancel open orders idle for more than 24 hours and release their holds.

    Each expired order becomes an ORDER_CANCELLED posting (DEBIT settled,
    CREDIT reserved) applied oldest first; a refused one is an outcome row
    and the sweep goes on. Writes the journal batch, the accepted keys, the
    balance snapshot, the outcomes and the updated order rows.
    """
    return expire_on(spark, Tables(spark, root), as_of, job_dir(spark, "expire_order_holds", root))[0]


def expire_on(spark: SparkSession, t: Tables, as_of: str, out: str) -> tuple[DataFrame, Tables]:
    """Expire holds of the ledger ``t``: the expired orders, and the ledger this leaves, written under ``out``."""
    expired = materialize(spark, sweeps.expire_holds(t.order_states, as_of, 24), out + "/selected")
    outcomes = materialize(spark, sweeps.release_expired(expired, t.accounts, t.account_balances, t.ledger_postings), out + "/outcomes")
    base = _next_seq(t.journal_entries)
    applied = outcomes.where((F.col("outcome") == "APPLIED") & (F.col("moved") > 0)).select(
        "idempotency_key", F.lit("ORDER_CANCELLED").alias("event_type"), "reference_id",
        F.lit(as_of[:10]).cast("date").alias("effective_date"),
        F.col("settled_cash_account_id").alias("debit_account_id"), F.col("reserved_cash_account_id").alias("credit_account_id"),
        F.col("moved").alias("amount"), "currency", (F.lit(base) + F.col("expiry_rank")).alias("seq"),
    )
    legs = materialize(spark, jr.two_leg_journal(applied, as_of), out + "/legs")
    append_postings(legs, out + "/journal", "hold-expiry-" + as_of[:10])
    left = _posted(spark, t, legs, as_of, out)
    cancelled = outcomes.where(F.col("outcome") != "REJECTED").select("reference_id", F.lit(True).alias("_done"))
    orders = t.order_states.join(cancelled, "reference_id", "left").withColumn(
        "state", F.when(F.col("_done"), F.lit("CANCELLED")).otherwise(F.col("state"))
    ).withColumn("updated_at", F.when(F.col("_done"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))).drop("_done")
    selected = expired.select(
        "reference_id", "customer_id", "currency", "held_amount", "filled_amount", "release_amount", "updated_at",
        "idempotency_key", "expiry_rank",
    )
    return selected, left.having(order_states=materialize(spark, orders, out + "/order_states"))


def time_out_withdrawals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Reverse withdrawals pending more than 48 hours and mark them TIMED_OUT.

    Writes the reversal legs, their keys, the updated withdrawal table and the updated
    balance snapshot; a second run over those tables selects nothing
    already timed out.
    """
    return time_out_on(spark, Tables(spark, root), as_of, job_dir(spark, "time_out_withdrawals", root))[0]


def time_out_on(spark: SparkSession, t: Tables, as_of: str, out: str) -> tuple[DataFrame, Tables]:
    """Time out withdrawals of the ledger ``t``: what became of each, and the ledger this leaves, written under ``out``."""
    result = materialize(spark, sweeps.timeout_withdrawals(t.withdrawal_requests, t.accounts, t.account_balances, t.ledger_postings, as_of, 48), out + "/outcomes")
    base = _next_seq(t.journal_entries)
    ok = global_rank(result.where((F.col("new_status") == "TIMED_OUT") & (F.col("moved") > 0)), [F.col("pending_since"), F.col("id")], "_rank")
    postings = ok.select(
        "idempotency_key", F.lit("WITHDRAWAL_TIMEOUT").alias("event_type"), F.col("id").alias("reference_id"),
        F.lit(as_of[:10]).cast("date").alias("effective_date"),
        F.col("settled_cash_account_id").alias("debit_account_id"), F.col("settlement_pending_account_id").alias("credit_account_id"),
        "amount", "currency", (F.lit(base) + F.col("_rank")).alias("seq"),
    )
    legs = materialize(spark, jr.two_leg_journal(postings, as_of), out + "/legs")
    append_postings(legs, out + "/journal", "withdrawal-timeout-" + as_of[:10])
    left = _posted(spark, t, legs, as_of, out)
    timed_out = result.where(F.col("new_status") == "TIMED_OUT").select("id", F.lit(True).alias("_done"))
    w = t.withdrawal_requests.join(timed_out, "id", "left").withColumn(
        "status", F.when(F.col("_done"), F.lit("TIMED_OUT")).otherwise(F.col("status"))
    ).withColumn("updated_at", F.when(F.col("_done"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))).drop("_done")
    decided = result.select("id", "customer_id", "amount", "currency", "pending_since", "idempotency_key", "new_status", "reason")
    return decided, left.having(withdrawal_requests=materialize(spark, w, out + "/withdrawal_requests"))
