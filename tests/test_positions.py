from decimal import Decimal

import pytest

from ledgerloom.operators import positions
from ledgerloom.plans import positions as jobs
from ledgerloom.plans import reference_sql
from tests.conftest import assert_same


def test_buying_power_counts_holds_twice(spark):
    accounts = spark.createDataFrame(
        [("s", "c1", "SETTLED_CASH", "AED", "ACTIVE", None), ("r", "c1", "RESERVED_CASH", "AED", "ACTIVE", None),
         ("b", "c1", "UNSETTLED_CASH_BUYS", "AED", "CLOSED", None), ("x", "c2", "SETTLED_CASH", "USD", "ACTIVE", None)],
        "id string, customer_id string, type string, currency string, status string, created_at timestamp",
    )
    balances = spark.createDataFrame(
        [("s", Decimal("6000"), 0, None, None), ("r", Decimal("4000"), 0, None, None), ("x", Decimal("-5"), 0, None, None)],
        "account_id string, balance decimal(20,8), version long, last_entry_id string, updated_at timestamp",
    )
    got = {(r.customer_id, r.currency): r for r in positions.buying_power(accounts, balances).collect()}
    assert got[("c1", "AED")].buying_power == Decimal("2000")
    assert got[("c1", "AED")].unsettled_buys == 0
    assert got[("c2", "USD")].buying_power == 0


@pytest.mark.parametrize("name", [
    "buying_power", "lookup_balances", "running_balances", "customer_cash_positions", "daily_account_balances",
    "trial_balance_by_currency", "reserved_vs_open_orders", "top_accounts_by_legs", "customer_monthly_statement",
    "withdrawal_aging",
])
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, reference_sql.load(name))


def test_buying_power_for_some_customers(spark, sf001):
    from ledgerloom.sources.tables import Tables

    t = Tables(spark, sf001)
    some = t.accounts.select("customer_id").distinct().limit(3)
    picked = {r.customer_id for r in some.collect()}
    got = positions.buying_power(t.accounts, t.account_balances, spark.createDataFrame([(c,) for c in picked], "customer_id string"))
    full = {(r.customer_id, r.currency): r for r in positions.buying_power(t.accounts, t.account_balances).collect()}
    rows = got.collect()
    assert {r.customer_id for r in rows} == picked
    assert all(full[(r.customer_id, r.currency)] == r for r in rows)
