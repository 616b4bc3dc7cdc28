"""Position and statement reports over the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import positions
from ledgerloom.sources.tables import Tables

# The as-of instant of the reports that need one: the end of the stored
# ledger, which covers October and November 2026.
AS_OF = "2026-12-01T00:00:00Z"


def buying_power(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's buying power per currency from the balance snapshot."""
    t = Tables(spark, root)
    return positions.buying_power(t.accounts, t.account_balances)


def lookup_balances(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot balance of every account a posting command names, 0 without one."""
    t = Tables(spark, root)
    ids = (
        t.posting_commands.select(F.explode("legs").alias("leg"))
        .select(F.col("leg.account_id").alias("account_id"))
        .where(F.col("account_id").isNotNull())
    )
    return positions.lookup_balances(ids, t.account_balances)


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every journal leg with its account's balance right after it."""
    return positions.running_balances(Tables(spark, root).journal_entries)


def customer_cash_positions(spark: SparkSession, root: str) -> DataFrame:
    """Journal-derived balance per customer, currency and account type."""
    t = Tables(spark, root)
    return positions.customer_cash_positions(t.journal_entries, t.accounts)


def daily_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balance per account and effective date."""
    return positions.daily_account_balances(Tables(spark, root).journal_entries)


def trial_balance_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily debits, credits and difference per leg currency."""
    return positions.trial_balance_by_currency(Tables(spark, root).journal_entries)


def reserved_vs_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Reserved-cash balances against the holds of open orders."""
    t = Tables(spark, root)
    return positions.reserved_vs_open_orders(t.journal_entries, t.order_states)


def top_accounts_by_legs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest journal accounts."""
    t = Tables(spark, root)
    return positions.top_accounts_by_legs(t.journal_entries, t.accounts, 20)


def customer_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Settled-cash statement for November 2026."""
    t = Tables(spark, root)
    return positions.customer_monthly_statement(t.journal_entries, t.accounts, "2026-11-01", "2026-11-30")


def withdrawal_aging(spark: SparkSession, root: str) -> DataFrame:
    """Pending withdrawals by currency and age band at the end of the stored ledger."""
    return positions.withdrawal_aging(Tables(spark, root).withdrawal_requests, AS_OF)


def restate_closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Settled-cash statements of closed months that later backdated postings changed, before and after."""
    t = Tables(spark, root)
    return positions.restated_months(t.journal_entries, t.accounts)
