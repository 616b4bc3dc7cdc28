"""T+2 settlement: due fills, their postings, skipped fills and the batch walk.

A fill settles two weekdays after its trade date (no holidays). One posting
per fill moves its amount from the order's unsettled account to the
customer's omnibus account; fills are never netted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import due_date, money_sum, trade_date
from ledgerloom.operators.prefix import global_rank, running_sum
from ledgerloom.schemas import OMNIBUS_TYPE, OPEN_ORDER_STATES

UNSETTLED_TYPES = ("UNSETTLED_CASH_BUYS", "UNSETTLED_CASH_SALES")
MISSING_ACCOUNT_REASON = "missing brokerage omnibus or unsettled cash account target"
OPEN_ORDER_REASON = "order is non-terminal and was skipped for settlement; state="


def batch_id_for(settlement_date: str) -> str:
    return f"settlement-{settlement_date}"


def settlement_key(batch_id: str, journal_entry_id="journal_entry_id"):
    return F.concat(F.lit(f"SETTLEMENT-{batch_id}-"), F.col(journal_entry_id))


def settlement_candidates(
    journal: DataFrame, accounts: DataFrame, orders: DataFrame, settlement_date: str,
    terminal_only: bool = False, once_per_fill: bool = False,
) -> DataFrame:
    """ORDER_FILL DEBIT legs on unsettled accounts dated on the trade date.

    The date predicate reaches the journal scan. Each fill joins its order
    (fills without one drop), the order's ACTIVE omnibus account for its
    customer and currency (left), and its target: the order's buys or sales
    account, picked by the type of the fill's account.

    As the ledger does, open orders' fills are candidates and a fill may
    settle again under a later batch id. ``terminal_only`` keeps only
    fills of FILLED, CANCELLED or REJECTED orders; ``once_per_fill`` drops
    fills already settled under any batch.
    """
    td = trade_date(F.lit(settlement_date).cast("date"))
    fills = journal.where(
        (F.col("event_type") == "ORDER_FILL") & (F.col("direction") == "DEBIT") & (F.col("effective_date") == td)
    ).select(F.col("id").alias("journal_entry_id"), "account_id", "reference_id", "amount", "currency")
    typed = accounts.where(F.col("type").isin(*UNSETTLED_TYPES)).select(F.col("id").alias("account_id"), F.col("type").alias("source_account_type"))
    o = orders.select(
        "reference_id", F.col("customer_id").alias("o_customer"), F.col("currency").alias("o_currency"),
        F.col("state").alias("order_state"), "unsettled_cash_buys_account_id", "unsettled_cash_sales_account_id",
    )
    omnibus = accounts.where((F.col("type") == OMNIBUS_TYPE) & (F.col("status") == "ACTIVE")).select(
        F.col("customer_id").alias("o_customer"), F.col("currency").alias("o_currency"), F.col("id").alias("omnibus_account_id")
    )
    if terminal_only:
        o = o.where(~F.col("order_state").isin(*OPEN_ORDER_STATES))
    if once_per_fill:
        fills = fills.join(settled_fill_ids(journal).withColumnRenamed("id", "journal_entry_id"), "journal_entry_id", "left_anti")
    c = fills.join(typed, "account_id", "inner").join(o, "reference_id", "inner").join(omnibus, ["o_customer", "o_currency"], "left")
    target = F.when(F.col("source_account_type") == "UNSETTLED_CASH_BUYS", F.col("unsettled_cash_buys_account_id")).otherwise(
        F.col("unsettled_cash_sales_account_id")
    )
    return c.select(
        "journal_entry_id", "reference_id", F.col("o_customer").alias("customer_id"), "amount", "currency",
        "source_account_type", "order_state", "omnibus_account_id", target.alias("target_account_id"),
    )


def settlement_postings(candidates: DataFrame, batch_id: str, settlement_date: str) -> DataFrame:
    """One SETTLEMENT_POSTED posting per candidate that has both accounts."""
    ok = candidates.where(F.col("omnibus_account_id").isNotNull() & F.col("target_account_id").isNotNull())
    return ok.select(
        "journal_entry_id", settlement_key(batch_id).alias("idempotency_key"), F.lit("SETTLEMENT_POSTED").alias("event_type"),
        "reference_id", F.lit(settlement_date).cast("date").alias("effective_date"),
        F.col("omnibus_account_id").alias("debit_account_id"), F.col("target_account_id").alias("credit_account_id"),
        "amount", "currency",
    )


def settlement_missing_accounts(candidates: DataFrame) -> DataFrame:
    """Candidates without an omnibus or target account: SETTLEMENT_SKIPPED issues."""
    return candidates.where(F.col("omnibus_account_id").isNull() | F.col("target_account_id").isNull()).select(
        "journal_entry_id", F.lit("SETTLEMENT_SKIPPED").alias("issue_type"), F.lit("HIGH").alias("severity"),
        "reference_id", "customer_id", F.lit(MISSING_ACCOUNT_REASON).alias("reason"),
    )


def settlement_open_orders(journal: DataFrame, orders: DataFrame, settlement_date: str) -> DataFrame:
    """Open orders with a fill leg on the trade date; their fills still settle."""
    td = trade_date(F.lit(settlement_date).cast("date"))
    fills = journal.where((F.col("event_type") == "ORDER_FILL") & (F.col("effective_date") == td)).select("reference_id")
    return orders.where(F.col("state").isin(*OPEN_ORDER_STATES)).join(fills, "reference_id", "left_semi").select(
        "reference_id", "customer_id", "state", F.lit("SETTLEMENT_SKIPPED").alias("issue_type"), F.lit("HIGH").alias("severity"),
        F.concat(F.lit(OPEN_ORDER_REASON), F.col("state")).alias("reason"),
    )


def settle_walk(
    candidates: DataFrame, accounts: DataFrame, balances: DataFrame, postings: DataFrame, batch_id: str, batch_done: bool, newest: DataFrame | None = None
) -> DataFrame:
    """Outcome of each candidate when the batch walks them by journal entry id.

    Legs in ``newest``, a part of the journal, come last, in posting order.

    SKIPPED_MISSING_ACCOUNT, ALREADY_POSTED and POSTED until the first
    FAILED posting (target unknown, CLOSED, or driven below 0 by this run's
    postings so far); everything after it is NOT_PROCESSED. Since nothing
    is posted after the first failure, the balance each attempt sees is the
    snapshot less a running sum of earlier attempts on the same target,
    and the first failure is one global minimum. The running sum is cut
    into chunks along the walk order, so one busy target account does not
    serialise the batch.
    """
    keyed = candidates.withColumn("idempotency_key", settlement_key(batch_id))
    if batch_done:
        return keyed.select("journal_entry_id", F.lit("BATCH_DONE").alias("outcome"), "idempotency_key")
    posted = postings.select("idempotency_key", F.lit(True).alias("_posted"))
    missing = F.col("omnibus_account_id").isNull() | F.col("target_account_id").isNull()
    c = keyed.join(posted, "idempotency_key", "left").withColumn(
        "_kind", F.when(missing, "SKIPPED_MISSING_ACCOUNT").when(F.col("_posted"), "ALREADY_POSTED").otherwise("ATTEMPT")
    )
    place = F.struct(F.lit(-1).cast("long").alias("seq"), F.lit(-1).alias("leg_no"), "journal_entry_id")
    c = c.withColumn("_place", place)
    if newest is not None:
        late = newest.select(F.col("id").alias("journal_entry_id"), F.struct("seq", "leg_no", F.col("id").alias("journal_entry_id")).alias("_late"))
        c = c.join(late, "journal_entry_id", "left").withColumn("_place", F.coalesce("_late", "_place"))
    attempts = c.where(F.col("_kind") == "ATTEMPT").select("journal_entry_id", "_place", "target_account_id", "amount")
    ordered = global_rank(attempts, [F.col("_place")], "_ord")
    attempts = running_sum(ordered, "target_account_id", ["_ord"], "amount", "_spent")
    target = accounts.select(F.col("id").alias("target_account_id"), F.col("status").alias("_status"))
    snap = balances.select(F.col("account_id").alias("target_account_id"), F.col("balance").alias("_bal"))
    checked = attempts.join(target, "target_account_id", "left").join(snap, "target_account_id", "left").withColumn(
        "_bad",
        F.col("_status").isNull() | (F.col("_status") == "CLOSED") | ((F.coalesce("_bal", F.lit(0)) - F.col("_spent")) < 0),
    )
    first_fail = checked.where("_bad").agg(F.min("_place")).first()[0]
    outcome = F.when(F.col("_kind") == "ATTEMPT", F.lit("POSTED")).otherwise(F.col("_kind"))
    if first_fail is not None:
        failed = F.struct(F.lit(first_fail["seq"]).cast("long"), F.lit(first_fail["leg_no"]), F.lit(first_fail["journal_entry_id"]))
        outcome = (
            F.when(F.col("_place") > failed, F.lit("NOT_PROCESSED"))
            .when(F.col("_place") == failed, F.lit("FAILED"))
            .otherwise(outcome)
        )
    return c.select("journal_entry_id", outcome.alias("outcome"), "idempotency_key")


def unsettled_fills(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill legs not yet settled, with the date they fall due.

    A fill is settled when a SETTLEMENT_POSTED key ends in ``-`` plus the
    fill leg's id. Each settlement key is split at every hyphen into its
    possible suffixes, so the match is an exact equi-join.
    """
    fills = journal.where((F.col("event_type") == "ORDER_FILL") & (F.col("direction") == "DEBIT")).select(
        "id", "account_id", "reference_id", "effective_date", "amount", "currency"
    )
    typed = accounts.where(F.col("type").isin(*UNSETTLED_TYPES)).select(F.col("id").alias("account_id"))
    fills = fills.join(typed, "account_id", "left_semi")
    return fills.join(settled_fill_ids(journal), "id", "left_anti").withColumn("due_date", due_date("effective_date"))


def unsettled_by_settlement_date(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many fills await settlement, and their amount, by due date and currency."""
    return unsettled_fills(journal, accounts).groupBy("due_date", "currency").agg(
        F.count(F.lit(1)).alias("fills"), money_sum("amount").alias("amount")
    )


def settlement_stop_list(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unsettled fills whose order has a posting with unequal debits and credits.

    ``broken_groups`` counts the unbalanced entry groups that name the order.
    """
    signed = F.sum(F.when(F.col("direction") == "DEBIT", F.col("amount")).otherwise(-F.col("amount")))
    broken = journal.groupBy("entry_group_id", "currency").agg(signed.alias("_off")).where("_off <> 0").select("entry_group_id").distinct()
    orders = (
        journal.where(F.col("reference_id").isNotNull()).select("reference_id", "entry_group_id").join(broken, "entry_group_id", "left_semi")
        .groupBy("reference_id").agg(F.countDistinct("entry_group_id").alias("broken_groups"))
    )
    return unsettled_fills(journal, accounts).join(orders, "reference_id").select(
        F.col("id").alias("journal_entry_id"), "reference_id", "amount", "currency", "due_date", "broken_groups"
    )


def settled_fill_ids(journal: DataFrame) -> DataFrame:
    """Every text that follows a hyphen in a SETTLEMENT_POSTED key, as ``id``.

    A fill is settled when such a key ends in ``-`` plus its leg id; listing
    each key's possible suffixes turns that test into an exact equi-join.
    """
    suffixes = F.expr(
        "transform(sequence(2, greatest(size(split(idempotency_key, '-')), 2)), "
        "i -> array_join(slice(split(idempotency_key, '-'), i, size(split(idempotency_key, '-'))), '-'))"
    )
    return (
        journal.where((F.col("event_type") == "SETTLEMENT_POSTED") & F.col("idempotency_key").contains("-"))
        .select(F.explode(suffixes).alias("id"))
        .distinct()
    )


def settlement_run_plan(batches: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """For each calendar day, whether its batch is skipped, resumed or run fresh."""
    days = batches.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))).alias("settlement_date")
    ).withColumn("batch_id", F.concat(F.lit("settlement-"), F.date_format("settlement_date", "yyyy-MM-dd")))
    stored = batches.select("batch_id", "status").dropDuplicates(["batch_id"])
    action = F.when(F.col("status") == "DONE", "SKIP").when(F.col("status").isNull(), "RUN").otherwise("RESUME")
    return days.join(stored, "batch_id", "left").select(
        "settlement_date", "batch_id", "status", action.alias("action"), trade_date("settlement_date").alias("trade_date")
    )


__all__ = [
    "settlement_candidates", "settlement_postings", "settlement_missing_accounts", "settlement_open_orders",
    "settle_walk", "unsettled_by_settlement_date", "settlement_run_plan", "batch_id_for",
]


def settlement_batch_history(batches: DataFrame) -> DataFrame:
    """Each stored batch with its trade date, run time and whether it never finished."""
    seconds = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return batches.dropDuplicates(["batch_id"]).select(
        "batch_id", "settlement_date", trade_date("settlement_date").alias("trade_date"), "status", "entries_processed",
        (seconds / F.lit(1_000_000)).cast("double").alias("run_seconds"),
        F.col("finished_at").isNull().alias("unfinished"), "error_message",
    )
