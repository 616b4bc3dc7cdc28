"""Position queries: balances, buying power and journal-derived positions.

The service these replace answered for one key per request; each function
here answers for every key at once, as joins and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import as_money, money_sum, signed_amount
from ledgerloom.operators.prefix import running_sum
from ledgerloom.schemas import ACCOUNT_TYPES, MONEY, OPEN_ORDER_STATES


def lookup_balances(account_ids: DataFrame, balances: DataFrame) -> DataFrame:
    """Snapshot balance of each id in ``account_ids``; 0 when no snapshot exists.

    Ids unknown to the account table still answer 0: the lookup reads the
    snapshot only and recomputes nothing from the journal.
    """
    snap = balances.select("account_id", "balance", F.lit(True).alias("has_snapshot"))
    return (
        account_ids.select("account_id").distinct()
        .join(snap, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("balance", F.lit(0)).cast("decimal(20,8)").alias("balance"),
            F.coalesce("has_snapshot", F.lit(False)).alias("has_snapshot"),
        )
    )


def _typed_balances(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts with their snapshot balance, 0 without one."""
    return (
        accounts.select(F.col("id").alias("account_id"), "customer_id", "type", "currency")
        .join(balances.select("account_id", "balance"), "account_id", "left")
        .withColumn("balance", F.coalesce("balance", F.lit(0)))
    )


def buying_power(accounts: DataFrame, balances: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Buying power per customer and currency with its four components.

    ``max(0, settled + unsettled_sales - unsettled_buys - reserved)``. A hold
    leaves settled cash and is subtracted again as reserved, so it counts
    twice: deposit 10,000 then hold 4,000 gives 2,000. Closed accounts count.
    ``keys`` (``customer_id`` and optionally ``currency``) limits the answer
    to those customers; the semi-join runs before the balances are read.
    """
    if keys is not None:
        on = [c for c in ("customer_id", "currency") if c in keys.columns]
        accounts = accounts.join(keys.select(*on).distinct(), on, "left_semi")

    def part(t: str):
        return money_sum(F.when(F.col("type") == t, F.col("balance")))

    agg = _typed_balances(accounts, balances).groupBy("customer_id", "currency").agg(
        part("SETTLED_CASH").alias("settled"),
        part("UNSETTLED_CASH_SALES").alias("unsettled_sales"),
        part("UNSETTLED_CASH_BUYS").alias("unsettled_buys"),
        part("RESERVED_CASH").alias("reserved"),
    )
    raw = F.col("settled") + F.col("unsettled_sales") - F.col("unsettled_buys") - F.col("reserved")
    return agg.withColumn("buying_power", as_money(F.greatest(raw, F.lit(0))))


def running_balances(journal: DataFrame) -> DataFrame:
    """Balance of the account right after each leg, in posting then leg order."""
    legs = journal.select("id", "account_id", "seq", "leg_no", signed_amount().alias("signed_amount"))
    out = running_sum(legs, "account_id", ["seq", "leg_no"], "signed_amount", "balance_after")
    return out.select("id", "account_id", "seq", "leg_no", "signed_amount", as_money("balance_after").alias("balance_after"))


def account_sums(journal: DataFrame) -> DataFrame:
    """Signed journal sum per account (DEBIT +, CREDIT -), currencies as they are."""
    return journal.groupBy("account_id").agg(money_sum(signed_amount()).alias("journal_balance"))


def customer_cash_positions(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Journal-derived balance of each of the six account types per customer and currency."""
    sums = account_sums(journal)
    typed = accounts.select(F.col("id").alias("account_id"), "customer_id", "type", "currency").join(sums, "account_id", "left")
    cols = [money_sum(F.when(F.col("type") == t, F.col("journal_balance"))).alias(t.lower()) for t in ACCOUNT_TYPES]
    return typed.groupBy("customer_id", "currency").agg(*cols)


def daily_account_balances(journal: DataFrame) -> DataFrame:
    """End-of-day balance per account for each effective date with legs.

    Days are aggregated first, so the running window sees one row per
    (account, day) instead of one per leg.
    """
    days = journal.groupBy("account_id", "effective_date").agg(
        money_sum(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("day_debits"),
        money_sum(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("day_credits"),
        money_sum(signed_amount()).alias("day_net"),
    )
    out = running_sum(days, "account_id", ["effective_date"], "day_net", "closing_balance")
    return out.select("account_id", "effective_date", "day_debits", "day_credits", as_money("closing_balance").alias("closing_balance"))


def trial_balance_by_currency(journal: DataFrame) -> DataFrame:
    """Debits, credits and their difference per effective date and leg currency."""
    return (
        journal.groupBy("effective_date", "currency").agg(
            F.count(F.lit(1)).alias("legs"),
            money_sum(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("total_debits"),
            money_sum(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("total_credits"),
        )
        .withColumn("difference", as_money(F.col("total_debits") - F.col("total_credits")))
        .select("effective_date", "currency", "legs", "total_debits", "total_credits", "difference")
    )


def reserved_vs_open_orders(journal: DataFrame, orders: DataFrame) -> DataFrame:
    """Reserved-cash journal balance against the holds its open orders still carry."""
    open_holds = orders.where(F.col("reserved_cash_account_id").isNotNull()).groupBy("reserved_cash_account_id").agg(
        money_sum(
            F.when(F.col("state").isin(*OPEN_ORDER_STATES), F.col("held_amount") - F.col("filled_amount"))
        ).alias("open_holds")
    )
    sums = account_sums(journal).withColumnRenamed("account_id", "reserved_cash_account_id")
    out = open_holds.join(sums, "reserved_cash_account_id", "left").select(
        "reserved_cash_account_id",
        as_money(F.coalesce("journal_balance", F.lit(0))).alias("reserved_balance"),
        "open_holds",
    )
    return out.withColumn("difference", as_money(F.col("reserved_balance") - F.col("open_holds"))).withColumn(
        "matches", F.col("difference") == 0
    )


def top_accounts_by_legs(journal: DataFrame, accounts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most legs, ties by account id; the write hot spots.

    Counting is a partial-then-final aggregate; only ``n`` rows reach the
    top-k step, and only those are joined to the account table.
    """
    counts = journal.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("legs"),
        money_sum(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("debit_total"),
        money_sum(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("credit_total"),
    )
    top = counts.orderBy(F.col("legs").desc(), F.col("account_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("legs").desc(), F.col("account_id").asc())))
    acc = accounts.select(F.col("id").alias("account_id"), "customer_id", "type")
    return ranked.join(F.broadcast(acc.join(top.select("account_id"), "account_id", "left_semi")), "account_id", "left").select(
        F.col("rank").cast("int"), "account_id", "customer_id", "type", "legs", "debit_total", "credit_total"
    )


MOVEMENT_KINDS = {
    "deposits": ("VA_CREDITED",),
    "holds": ("ORDER_CREATED",),
    "releases": ("ORDER_CANCELLED", "ORDER_REJECTED"),
    "withdrawals": ("WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED", "WITHDRAWAL_TIMEOUT"),
}


def customer_monthly_statement(journal: DataFrame, accounts: DataFrame, month_start: str, month_end: str) -> DataFrame:
    """Settled-cash statement per account for one month of effective dates.

    Opening balance, signed movements by kind and closing balance. Only
    legs dated on or before the month end are read, so the scan prunes.
    """
    settled = accounts.where(F.col("type") == "SETTLED_CASH").select(F.col("id").alias("account_id"), "customer_id", "currency")
    legs = journal.where(F.col("effective_date") <= F.lit(month_end).cast("date")).select(
        "account_id", "event_type", "effective_date", signed_amount().alias("s")
    )
    in_month = F.col("effective_date") >= F.lit(month_start).cast("date")
    known = [t for kinds in MOVEMENT_KINDS.values() for t in kinds]
    aggs = [money_sum(F.when(~in_month, F.col("s"))).alias("opening_balance")]
    for name, kinds in MOVEMENT_KINDS.items():
        aggs.append(money_sum(F.when(in_month & F.col("event_type").isin(*kinds), F.col("s"))).alias(name))
    aggs.append(money_sum(F.when(in_month & ~F.col("event_type").isin(*known), F.col("s"))).alias("other"))
    per_account = legs.groupBy("account_id").agg(*aggs)
    out = settled.join(per_account, "account_id", "inner")
    closing = F.col("opening_balance") + F.col("deposits") + F.col("holds") + F.col("releases") + F.col("withdrawals") + F.col("other")
    return out.select(
        "account_id", "customer_id", "currency", "opening_balance", "deposits", "holds", "releases", "withdrawals", "other",
        as_money(closing).alias("closing_balance"),
    )


AGE_BANDS = (("UNDER_24H", 0, 24), ("24H_TO_48H", 24, 48), ("OVER_48H", 48, None))


def withdrawal_aging(withdrawals: DataFrame, as_of: str) -> DataFrame:
    """Pending withdrawals by currency and age band at ``as_of``."""
    age_s = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("pending_since")
    hour = 3600 * 1_000_000
    band = F.when(age_s < 24 * hour, "UNDER_24H").when(age_s < 48 * hour, "24H_TO_48H").otherwise("OVER_48H")
    return (
        withdrawals.where(F.col("status") == "PENDING")
        .withColumn("band", band)
        .groupBy("currency", "band")
        .agg(
            F.count(F.lit(1)).alias("withdrawals"),
            money_sum("amount").alias("total_amount"),
            F.min("pending_since").alias("oldest_pending_since"),
        )
    )


def withdrawal_status(withdrawal_ids: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Stored status of each withdrawal id, or WITHDRAWAL_NOT_FOUND."""
    stored = withdrawals.select(
        F.col("id").alias("withdrawal_id"), "status", "amount", "currency", "pending_since", F.lit(True).alias("_found")
    )
    return (
        withdrawal_ids.select("withdrawal_id").distinct()
        .join(stored, "withdrawal_id", "left")
        .withColumn("reason", F.when(F.col("_found").isNull(), F.lit("WITHDRAWAL_NOT_FOUND")))
        .drop("_found")
    )


def restated_months(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closed months whose settled-cash statement changed by legs that were backdated into them later.

    A month closes when it ends in UTC; a leg is late for every month from its
    effective date on that had closed when it was created. The legs are first
    summed per account and pair of months, so an account brings few rows to its window.
    """
    month = lambda c: F.trunc(F.to_date(c), "MM")
    start = journal.agg(F.min("created_at").alias("at")).select(month("at")).first()[0]
    settled = accounts.where(F.col("type") == "SETTLED_CASH").select(F.col("id").alias("account_id"), "customer_id", "currency")
    sums = journal.join(settled, "account_id", "left_semi").groupBy("account_id", month("effective_date").alias("_dated"), month("created_at").alias("_made")).agg(
        money_sum(signed_amount()).alias("_sum"), F.count("*").alias("_n")
    )
    first = F.greatest("_dated", F.lit(start))
    missed = F.when(first < F.col("_made"), F.sequence(first, F.add_months("_made", -1), F.expr("INTERVAL 1 MONTH")))
    none = F.lit(0).cast(MONEY)
    late = sums.select("account_id", F.explode(missed).alias("month"), none.alias("_issued"), F.col("_sum").alias("_late"), F.col("_n").alias("_legs"))
    # A leg is in the statements from the month on in which it was both dated and created.
    issued = sums.select("account_id", F.greatest("_dated", "_made").alias("month"), F.col("_sum").alias("_issued"), none.alias("_late"), F.lit(0).cast("long").alias("_legs"))
    per = issued.unionByName(late).groupBy("account_id", "month").agg(
        money_sum("_issued").alias("_issued"), money_sum("_late").alias("late_amount"), F.sum("_legs").alias("late_legs")
    )
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = per.withColumn("issued_balance", as_money(F.sum("_issued").over(so_far))).where("late_legs > 0")
    return changed.join(settled, "account_id").select(
        "account_id", "month", "customer_id", "currency", "issued_balance", "late_legs", "late_amount",
        as_money(F.col("issued_balance") + F.col("late_amount")).alias("restated_balance"),
    )
