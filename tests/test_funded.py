"""The parallel replay against one sequential fold over the same made-up feed."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgerloom import schemas
from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators.funded import FEED_ORDER
from tests.test_lifecycle import CUST, IDS, T0, _cmd, _schema

KINDS = ["ORDER_CREATED"] * 3 + ["ORDER_FILL"] * 5 + ["ORDER_CANCELLED", "ORDER_REJECTED", "VA_CREDITED"] + ["WITHDRAWAL_REQUESTED"] * 2 + ["WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED"]


def feed(seed: int, events: int, share: bool) -> list[dict]:
    """Events of few orders, withdrawals and deposits, so that repeats, conflicts and overfills abound."""
    rnd, rows = random.Random(seed), []
    uuid = lambda kind, n: f"00000000-0000-4000-8000-00000000{kind}{n:02d}"
    for i in range(events):
        kind, who = rnd.choice(KINDS), rnd.randrange(6)
        row = {"amount": rnd.choice(["10", "20"]), "event_id": uuid("ee", rnd.randrange(8))}
        if kind.startswith("ORDER"):
            row |= {"reference_id": uuid(f"0{who}", rnd.randrange(4)), "held_amount": rnd.choice(["50", "50", "60"]), "fill_amount": rnd.choice(["10", "25", "50", None]),
                    "fill_id": rnd.choice(["f1", "f2", "f3", "f4", None]), "release_amount": rnd.choice([None, None, "50", "25"])}
        elif kind.startswith("WITHDRAWAL"):
            row |= {"withdrawal_id": uuid(f"1{who}", rnd.randrange(3)), "callback_id": uuid("cb", i % 100) if share else f"callback-{i}"}
        row["customer_id"] = f"{CUST[:-1]}{who}"
        for name in lc.ACCOUNT_FIELDS:
            kind_of = IDS[name.removesuffix("_account_id").upper()]
            row[name] = f"{kind_of[:-3]}{who}{kind_of[-2:]}"
        if rnd.random() < 0.05:
            row["reserved_cash_account_id"] = row["settled_cash_account_id"]
        rows.append(_cmd(i, kind, **row))
    return rows


def ledger(spark, funds: int) -> dict:
    accounts, balances = [], []
    for who in range(6):
        for kind, account in IDS.items():
            name = f"{account[:-3]}{who}{account[-2:]}"
            accounts.append((name, f"{CUST[:-1]}{who}", kind, "AED", "CLOSED" if (who, kind) == (5, "UNSETTLED_CASH_BUYS") else "ACTIVE", None))
            if kind == "SETTLED_CASH":
                balances.append((name, Decimal(funds), 0, None, None))
    order = f"00000000-0000-4000-8000-000000000000"
    own = {n: f"{IDS[n.removesuffix('_account_id').upper()][:-3]}0{IDS[n.removesuffix('_account_id').upper()][-2:]}" for n in lc.ACCOUNT_FIELDS}
    orders = [(order, "PARTIALLY_FILLED", Decimal(50), Decimal(10), "AED", T0, f"{CUST[:-1]}0", own["settled_cash_account_id"], own["reserved_cash_account_id"], own["unsettled_cash_buys_account_id"], None)]
    keys = [(f"ORDER_FILL-{order}-f1", "g", "ORDER_FILL", order, T0), (f"ORDER_FILL-{order}-f2", "g", "ORDER_FILL", "other", T0)]
    rows = {"accounts": accounts, "balances": balances, "postings": keys, "orders": orders, "withdrawals": []}
    names = {"accounts": "accounts", "balances": "account_balances", "postings": "ledger_postings", "orders": "order_states", "withdrawals": "withdrawal_requests"}
    return {k: spark.createDataFrame(r, schemas.TABLES[names[k]]) for k, r in rows.items()}


@pytest.mark.parametrize("seed, funds, dedupe, share", [(2, 300, False, True), (3, 120, True, False)])
def test_equals_one_fold_in_order(spark, monkeypatch, seed, funds, dedupe, share):
    monkeypatch.setattr(lc, "MOST_FOLDED", 20)
    monkeypatch.setattr(lc, "ROUNDS", 3)
    t, commands = ledger(spark, funds), spark.createDataFrame(feed(seed, 400, share), _schema())
    prepared = lc.attach_prior_state(commands, **t).checkpoint()
    folder, want = lc.LifecycleFolder(dedupe), {}
    folder.start(None, None)
    for row in sorted((r.asDict(recursive=True) for r in prepared.collect()), key=lambda r: [r[c] for c in FEED_ORDER]):
        want[row["offset"]] = {k: v for k, v in folder.step(row).items()}
    found = {r["offset"]: r for r in (r.asDict(recursive=True) for r in lc.replay(commands, **t, dedupe_fills=dedupe).collect())}
    assert found.keys() == want.keys()
    for at in sorted(want):
        assert found[at] == want[at], at
    assert len({r["reason"] for r in want.values()}) > 4


def test_hot_customer_is_decided_in_parallel(spark):
    """A customer with every event of the feed needs no fold at all, also when hundreds of holds are refused."""
    rows = [_cmd(3 * i + k, kind, reference_id=f"order-{i}", held_amount="5", fill_amount="5", fill_id="f") for i in range(300) for k, kind in enumerate(("ORDER_CREATED", "ORDER_FILL", "ORDER_CANCELLED"))]
    accounts = spark.createDataFrame([(i, CUST, t, "AED", "ACTIVE", None) for t, i in IDS.items()], schemas.ACCOUNTS)
    empty = lambda name: spark.createDataFrame([], schemas.TABLES[name])
    balances = spark.createDataFrame([(IDS["SETTLED_CASH"], Decimal(103), 0, None, None)], schemas.ACCOUNT_BALANCES)
    prepared = lc.attach_prior_state(spark.createDataFrame(rows, _schema()), accounts, balances, empty("ledger_postings"), empty("order_states"), empty("withdrawal_requests")).checkpoint()
    decided = lc.settle_refusals(prepared, accounts, balances)
    assert decided.where("certain AND stable").count() == len(rows)
    assert decided.where("event_type = 'ORDER_CREATED' AND status = 'APPLIED'").count() == 103 // 5


def test_a_round_decides_only_what_the_last_one_changed(spark, monkeypatch):
    """Of 100 holds the last three lack funds: no round but the first and the final one takes up any other order."""
    rows = [_cmd(2 * i + k, kind, reference_id=f"order-{i}", held_amount="5", fill_amount="5", fill_id="f") for i in range(100) for k, kind in enumerate(("ORDER_CREATED", "ORDER_FILL"))]
    accounts = spark.createDataFrame([(i, CUST, t, "AED", "ACTIVE", None) for t, i in IDS.items()], schemas.ACCOUNTS)
    empty = lambda name: spark.createDataFrame([], schemas.TABLES[name])
    balances = spark.createDataFrame([(IDS["SETTLED_CASH"], Decimal(5 * 97), 0, None, None)], schemas.ACCOUNT_BALANCES)
    prepared = lc.attach_prior_state(spark.createDataFrame(rows, _schema()), accounts, balances, empty("ledger_postings"), empty("order_states"), empty("withdrawal_requests")).checkpoint()
    sizes, decide = [], lc.funded_outcomes
    monkeypatch.setattr(lc, "funded_outcomes", lambda taken, *how: (sizes.append(taken.count()), decide(taken, *how))[1])
    decided = lc.settle_refusals(prepared, accounts, balances)
    assert decided.where("status = 'REJECTED'").count() == 6
    assert sizes[0] == sizes[-1] == len(rows)
    assert sizes[1:-1] and max(sizes[1:-1]) <= 6


def test_stored_tables_are_not_sent_to_every_task(spark):
    """They grow with the ledger, even if they are small enough for it here."""
    t, commands = ledger(spark, 100), lc._with_key(spark.createDataFrame(feed(1, 20, True), _schema()))
    found = [*lc._prior_rows(commands, "_rid", t["postings"], t["orders"], t["withdrawals"]), lc._account_rows(t["accounts"].select("id"), t["accounts"], t["balances"])]
    for rows in found:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_round_sends_nothing_to_every_task(spark):
    """There may be many rounds, and what is sent to every task passes through Spark's driver."""
    t, store = ledger(spark, 100), lc._stored
    prepared = lc.attach_prior_state(spark.createDataFrame(feed(1, 60, False), _schema()), **t).withColumns({"_own": lc.subject(), "_void": lc.F.lit(False)})
    tried = store(lc._attempts(prepared, False))
    short = lc.shortfalls(tried, store(lc.standing(t["accounts"], t["balances"])))
    assert "Broadcast" not in lc._refusals(tried, short)._jdf.queryExecution().executedPlan().toString()


def test_the_tables_after_the_feed_are_merged(spark):
    """Changed orders and withdrawals grow with the feed, so they are not sent to every task."""
    t, none = ledger(spark, 100), spark.createDataFrame([], lc.OUTCOME)
    for rows in (lc.current_orders(none, t["orders"]), lc.current_withdrawals(none, t["withdrawals"])):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
