"""Sweeps and the settlement walk against sequential statements of their rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom import schemas
from ledgerloom.operators import settlement as st
from ledgerloom.plans import sweeps

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeouts_follow_pending_balances_in_order(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    accounts = {a["id"]: a for a in _load(root, "accounts")}
    bal = {b["account_id"]: b["balance"] for b in _load(root, "account_balances")}
    due = [w for w in _load(root, "withdrawal_requests")
           if w["status"] == "PENDING" and w["pending_since"] < AS_OF - dt.timedelta(hours=48)]
    want = {}
    for w in sorted(due, key=lambda w: (w["pending_since"], w["id"])):
        reason = None
        for acct in (w["settled_cash_account_id"], w["settlement_pending_account_id"]):
            a = accounts.get(acct)
            if reason is None and a is None:
                reason = "ACCOUNT_NOT_FOUND"
            elif reason is None and a["status"] == "CLOSED":
                reason = "ACCOUNT_CLOSED"
        if reason is None:
            p = w["settlement_pending_account_id"]
            after = bal.get(p, Decimal(0)) - w["amount"]
            if after < 0:
                reason = "INSUFFICIENT_FUNDS"
            else:
                bal[p] = after
        want[w["id"]] = ("TIMED_OUT" if reason is None else "PENDING", reason)
    got = {r.id: (r.new_status, r.reason) for r in sweeps.time_out_withdrawals(spark, root).collect()}
    assert got == want


CAND = ("journal_entry_id string, reference_id string, customer_id string, amount decimal(20,8), currency string, "
        "source_account_type string, order_state string, omnibus_account_id string, target_account_id string")


def _walk(spark, rows, balance="100", posted=(), done=False):
    accounts = spark.createDataFrame([("buys", "c", "UNSETTLED_CASH_BUYS", "AED", "ACTIVE", None),
                                      ("omni", "c", "BROKERAGE_OMNIBUS", "AED", "ACTIVE", None)], schemas.ACCOUNTS)
    balances = spark.createDataFrame([("buys", Decimal(balance), 0, None, None)], schemas.ACCOUNT_BALANCES)
    keys = spark.createDataFrame([(f"SETTLEMENT-b-{k}", "g", "SETTLEMENT_POSTED", "o", None) for k in posted], schemas.LEDGER_POSTINGS)
    cands = spark.createDataFrame(rows, CAND)
    return {r.journal_entry_id: r.outcome for r in st.settle_walk(cands, accounts, balances, keys, "b", done).collect()}


def _c(i, amount, omni="omni", target="buys"):
    return (i, "o", "c", Decimal(amount), "AED", "UNSETTLED_CASH_BUYS", "FILLED", omni, target)


def test_walk_stops_at_first_refusal_and_resumes(spark):
    out = _walk(spark, [_c("j1", "60"), _c("j2", "30", omni=None), _c("j3", "50"), _c("j4", "10")])
    assert out == {"j1": "POSTED", "j2": "SKIPPED_MISSING_ACCOUNT", "j3": "FAILED", "j4": "NOT_PROCESSED"}
    again = _walk(spark, [_c("j1", "60"), _c("j3", "50"), _c("j4", "10")], balance="40", posted=("j1",))
    assert again == {"j1": "ALREADY_POSTED", "j3": "FAILED", "j4": "NOT_PROCESSED"}
    assert _walk(spark, [_c("j1", "60")], done=True) == {"j1": "BATCH_DONE"}


def test_trade_and_due_dates(spark):
    days = spark.createDataFrame([(dt.date(2026, 11, 30) + dt.timedelta(days=i),) for i in range(7)], "d date")
    from ledgerloom.functions import due_date, trade_date

    got = {r.d.isoformat(): (r.t.isoformat(), r.u and r.u.isoformat()) for r in days.select("d", trade_date("d").alias("t"), due_date("d").alias("u")).collect()}
    assert got["2026-11-30"] == ("2026-11-26", "2026-12-02")
    assert got["2026-12-04"] == ("2026-12-02", "2026-12-08")
    assert got["2026-12-05"] == ("2026-12-03", None)
    assert got["2026-12-06"] == ("2026-12-03", None)
    assert got["2026-12-03"][1] == "2026-12-05"


def test_credit_fold_refuses_then_continues(spark):
    from ledgerloom.operators.sweeps import apply_credits

    rows = spark.createDataFrame(
        [("a", 1, Decimal("60"), Decimal("100"), None), ("a", 2, Decimal("50"), Decimal("100"), None),
         ("a", 3, Decimal("30"), Decimal("100"), None), ("a", 4, Decimal("20"), Decimal("100"), "ACCOUNT_CLOSED"),
         ("a", 5, Decimal("10"), Decimal("100"), None), ("b", 1, Decimal("5"), None, None), ("b", 2, Decimal("1"), None, None)],
        "acct string, n int, _credit decimal(20,8), _opening decimal(20,8), _account_reason string",
    )
    got = {(r.acct, r.n): r.reason for r in apply_credits(rows, "acct", ["n"]).collect()}
    assert got == {("a", 1): None, ("a", 2): "INSUFFICIENT_FUNDS", ("a", 3): None, ("a", 4): "ACCOUNT_CLOSED",
                   ("a", 5): None, ("b", 1): "INSUFFICIENT_FUNDS", ("b", 2): "INSUFFICIENT_FUNDS"}
