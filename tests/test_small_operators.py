"""Account upserts and order ownership on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from ledgerloom import schemas
from ledgerloom.operators.accounts import upsert_accounts
from ledgerloom.operators.commands import check_order_ownership

T0 = dt.datetime(2026, 1, 1)


def test_upsert_inserts_overwrites_and_keeps_created_at(spark):
    base = spark.createDataFrame([("a", "c1", "SETTLED_CASH", "AED", "ACTIVE", T0), ("b", "c1", "RESERVED_CASH", "AED", "CLOSED", T0)],
                                 schemas.ACCOUNTS)
    updates = spark.createDataFrame(
        [("b", "c2", "RESERVED_CASH", "USD", "ACTIVE", T0 + dt.timedelta(days=5), 1),
         ("b", "c3", "RESERVED_CASH", "USD", "CLOSED", T0 + dt.timedelta(days=6), 2),
         ("n", "c9", "SETTLED_CASH", "SAR", "ACTIVE", T0 + dt.timedelta(days=7), 1)],
        "id string, customer_id string, type string, currency string, status string, created_at timestamp, version int",
    )
    got = {r.id: r for r in upsert_accounts(base, updates, order_by="version").collect()}
    assert (got["b"].customer_id, got["b"].status, got["b"].currency, got["b"].created_at) == ("c3", "CLOSED", "USD", T0)
    assert got["a"].status == "ACTIVE" and got["n"].customer_id == "c9" and got["n"].created_at == T0 + dt.timedelta(days=7)


def test_ownership_mismatch_on_any_field_or_missing_owner(spark):
    orders = spark.createDataFrame(
        [("o1", "HOLD", None, None, "AED", None, "C", "S", "R", "B", None),
         ("o2", "HOLD", None, None, "AED", None, None, "S", "R", "B", None)],
        schemas.ORDER_STATES_T,
    )
    cmds = spark.createDataFrame(
        [("t", 0, 1, "o1", "ORDER_FILL", "c", "s", "r", "b", "AED"), ("t", 0, 2, "o1", "ORDER_CANCELLED", "c", "s", "r", "b", "USD"),
         ("t", 0, 3, "o2", "ORDER_FILL", "c", "s", "r", "b", "AED"), ("t", 0, 4, "o9", "ORDER_FILL", "c", "s", "r", "b", "AED"),
         ("t", 0, 5, "o1", "ORDER_CREATED", "c", "s", "r", "b", "AED")],
        "topic string, partition int, offset long, reference_id string, event_type string, customer_id string, "
        "settled_cash_account_id string, reserved_cash_account_id string, unsettled_cash_buys_account_id string, currency string",
    )
    got = {r.offset: r.reason for r in check_order_ownership(cmds, orders).collect()}
    assert got == {1: None, 2: "ORDER_OWNERSHIP_MISMATCH", 3: "ORDER_OWNERSHIP_MISMATCH"}
