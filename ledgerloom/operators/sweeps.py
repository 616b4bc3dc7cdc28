"""Sweeps: expire idle order holds and time out unanswered withdrawals.

Both select overdue rows as of an explicit instant (never the wall clock)
and turn them into commands; a refused row is an outcome, and the sweep
continues with the next one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import as_money
from ledgerloom.operators.fold import Folder, ordered_fold
from ledgerloom.operators.prefix import global_rank
from ledgerloom.schemas import OPEN_ORDER_STATES


def _cutoff(as_of: str, ttl_hours: int):
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(ttl_hours))


def expire_holds(orders: DataFrame, as_of: str, ttl_hours: int = 24) -> DataFrame:
    """Open orders idle since before ``as_of - ttl``, oldest first, as cancel commands.

    Only orders with an owner and settled, reserved and unsettled-buys
    accounts qualify; an order idle exactly ``ttl`` stays.
    """
    due = orders.where(
        F.col("state").isin(*OPEN_ORDER_STATES)
        & F.col("customer_id").isNotNull()
        & F.col("settled_cash_account_id").isNotNull()
        & F.col("reserved_cash_account_id").isNotNull()
        & F.col("unsettled_cash_buys_account_id").isNotNull()
        & (F.col("updated_at") < _cutoff(as_of, ttl_hours))
    )
    ranked = global_rank(due, [F.col("updated_at"), F.col("reference_id")], "expiry_rank")
    return ranked.select(
        "reference_id", "customer_id", "currency", "held_amount", "filled_amount",
        as_money(F.col("held_amount") - F.col("filled_amount")).alias("release_amount"), "updated_at",
        F.concat(F.lit("ORDER_CANCELLED-"), F.col("reference_id"), F.lit("-v1")).alias("idempotency_key"),
        F.col("expiry_rank").cast("int").alias("expiry_rank"),
        "settled_cash_account_id", "reserved_cash_account_id",
    )


class CreditFloorFolder(Folder):
    """Credits to one floored account in order; a credit that would take the
    account below 0 is refused and leaves the balance unchanged. A credit of 0
    moves nothing and is never refused for funds."""

    def start(self, key, row):
        self.balance = row["_opening"] if row["_opening"] is not None else Decimal(0)

    def step(self, row):
        reason = row["_account_reason"]
        if reason is None and row["_credit"] > 0:
            after = self.balance - row["_credit"]
            if after < 0:
                reason = "INSUFFICIENT_FUNDS"
            else:
                self.balance = after
        row["reason"] = reason
        return row


def apply_credits(rows: DataFrame, account: str, order: list[str]) -> DataFrame:
    """Fold ``_credit`` amounts into ``account`` in ``order``, adding ``reason``.

    ``rows`` carries ``_opening`` (the account's snapshot balance) and
    ``_account_reason`` (a refusal found before the fold, or null).
    """
    keyed = rows.withColumn("_fold_key", F.coalesce(F.col(account), F.lit("")))
    schema = T.StructType(keyed.schema.fields + [T.StructField("reason", T.StringType())])
    return ordered_fold(keyed, "_fold_key", order, CreditFloorFolder, schema).drop("_fold_key")


def _account_reason(*status_cols: str):
    expr = None
    for c in status_cols:
        step = (F.when(F.col(c).isNull(), F.lit("ACCOUNT_NOT_FOUND")).when(F.col(c) == "CLOSED", F.lit("ACCOUNT_CLOSED")))
        expr = step if expr is None else F.coalesce(expr, step)
    return expr


def _with_status(df: DataFrame, accounts: DataFrame, id_col: str, status_col: str) -> DataFrame:
    acc = accounts.select(F.col("id").alias(id_col), F.col("status").alias(status_col))
    return df.join(acc, id_col, "left")


def _with_opening(df: DataFrame, balances: DataFrame, id_col: str) -> DataFrame:
    snap = balances.select(F.col("account_id").alias(id_col), F.col("balance").alias("_opening"))
    return df.join(snap, id_col, "left")


def _with_key(rows: DataFrame, postings: DataFrame, event_type: str, reference: str, amount: str) -> DataFrame:
    """Add ``_credit``, the amount still to be moved, and ``_collision``.

    A key that the ledger has accepted for the same event moves no money
    again. One that it has accepted for something else is a collision.
    """
    held = postings.select("idempotency_key", F.col("event_type").alias("_type"), F.col("reference_id").alias("_ref"), F.lit(True).alias("_held"))
    same = F.col("_type").eqNullSafe(F.lit(event_type)) & F.col("_ref").eqNullSafe(F.col(reference))
    return rows.join(held, "idempotency_key", "left").withColumns({
        "_credit": F.when(F.col("_held"), F.lit(0)).otherwise(F.col(amount)).cast("decimal(20,8)"),
        "_collision": F.when(F.col("_held") & ~same, F.lit("IDEMPOTENCY_COLLISION")),
    }).drop("_type", "_ref", "_held")


def timeout_withdrawals(
    withdrawals: DataFrame, accounts: DataFrame, balances: DataFrame, postings: DataFrame, as_of: str, ttl_hours: int = 48
) -> DataFrame:
    """Reverse withdrawals PENDING since before ``as_of - ttl`` back to settled cash.

    Account checks are joins (settled account first, then pending); the
    funds check needs the order of reversals on each pending account, so
    it is a fold keyed by that account, oldest first. A refused reversal
    stays PENDING with its reason and later ones continue. One that the ledger
    has posted before only changes the status; ``moved`` is what is posted now.
    """
    due = withdrawals.where((F.col("status") == "PENDING") & (F.col("pending_since") < _cutoff(as_of, ttl_hours)))
    j = _with_status(due, accounts, "settled_cash_account_id", "_s_status")
    j = _with_status(j, accounts, "settlement_pending_account_id", "_p_status")
    j = _with_opening(j, balances, "settlement_pending_account_id")
    j = _with_key(j.withColumn("idempotency_key", F.concat(F.lit("WITHDRAWAL_TIMEOUT-"), F.col("id"))), postings, "WITHDRAWAL_TIMEOUT", "id", "amount")
    rows = j.withColumn("_account_reason", F.coalesce(_account_reason("_s_status", "_p_status"), "_collision"))
    out = apply_credits(rows, "settlement_pending_account_id", ["pending_since", "id"])
    return out.select(
        "id", "customer_id", "amount", "currency", "pending_since",
        "idempotency_key",
        F.when(F.col("reason").isNull(), "TIMED_OUT").otherwise("PENDING").alias("new_status"), "reason",
        "settled_cash_account_id", "settlement_pending_account_id", "brokerage_omnibus_account_id", F.col("_credit").alias("moved"),
    )


def release_expired(expired: DataFrame, accounts: DataFrame, balances: DataFrame, postings: DataFrame) -> DataFrame:
    """Apply expiry cancels: DEBIT settled, CREDIT reserved, oldest first per reserved account.

    As for a cancel from the feed, a release that the ledger has posted before
    is a DUPLICATE, which closes the order and moves no money; ``moved`` is what
    is posted now.
    """
    j = _with_status(expired, accounts, "settled_cash_account_id", "_s_status")
    j = _with_status(j, accounts, "reserved_cash_account_id", "_r_status")
    j = _with_opening(j, balances, "reserved_cash_account_id")
    j = _with_key(j, postings, "ORDER_CANCELLED", "reference_id", "release_amount")
    rows = j.withColumn("_account_reason", F.coalesce(_account_reason("_s_status", "_r_status"), "_collision"))
    out = apply_credits(rows, "reserved_cash_account_id", ["expiry_rank"])
    repeated = (F.col("_credit") == 0) & (F.col("release_amount") > 0)
    outcome = F.when(F.col("reason").isNotNull(), "REJECTED").when(repeated, "DUPLICATE").otherwise("APPLIED")
    return out.withColumn("outcome", outcome).withColumnRenamed("_credit", "moved").drop(
        "_s_status", "_r_status", "_opening", "_account_reason", "_collision"
    )
