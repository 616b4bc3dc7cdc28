"""Generated posting batches: the parallel rounds plus fold equal one sequential pass."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerloom import schemas
from ledgerloom.operators import posting as po

FLOORED = {"SETTLED_CASH", "RESERVED_CASH"}


def _book(rnd):
    accounts, balances = [], []
    for c in range(4):
        for t in ("SETTLED_CASH", "RESERVED_CASH", "BROKERAGE_OMNIBUS"):
            aid = f"00000000-0000-4000-8000-{c:04d}{len(accounts):08d}"
            accounts.append((aid, f"c{c}", t, "AED", "ACTIVE", None))
            if t == "SETTLED_CASH" or rnd.random() < 0.3:
                balances.append((aid, Decimal(rnd.choice(["0", "50", "100", "500"])), 0, None, None))
    return accounts, balances


def _commands(rnd, accounts, n):
    when = dt.datetime(2026, 12, 1, 10, 0)
    keys = [f"K{i}" for i in range(n // 2)]
    rows = []
    for i in range(n):
        a, b = rnd.sample(accounts, 2)
        amount = Decimal(rnd.choice(["10", "40", "75", "120", "300"]))
        legs = [(a[0], "CREDIT", amount, "AED"), (b[0], "DEBIT", amount, "AED")]
        if rnd.random() < 0.3:
            legs.reverse()
        rows.append((1000 + i, when, rnd.choice(keys), "T", rnd.choice(["r1", "r2"]), when.date(), legs))
    return rows


def _sequential(accounts, balances, rows, use_keys):
    kind = {a[0]: a[2] for a in accounts}
    bal = {b[0]: b[1] for b in balances}
    keys = {}
    out = {}
    for seq, _, key, et, ref, _, legs in sorted(rows):
        if use_keys and key in keys:
            out[seq] = "DUPLICATE" if keys[key] == (et, ref) else "IDEMPOTENCY_COLLISION"
            continue
        trial, ok = {}, True
        for acct, d, amt, _ in legs:
            v = trial.get(acct, bal.get(acct, Decimal(0))) + (amt if d == "DEBIT" else -amt)
            trial[acct] = v
            if kind[acct] in FLOORED and v < 0:
                ok = False
                break
        if ok:
            bal.update(trial)
            if use_keys:
                keys[key] = (et, ref)
            out[seq] = "APPLIED"
        else:
            out[seq] = "INSUFFICIENT_FUNDS"
    return out


CMD = ("seq long, processed_at timestamp, idempotency_key string, event_type string, reference_id string, "
       "effective_date date, legs array<struct<account_id:string,direction:string,amount:decimal(20,8),currency:string>>")


@pytest.mark.parametrize("seed", [3, 4, 5])
@pytest.mark.parametrize("use_keys", [True, False])
def test_generated_batches(spark, seed, use_keys):
    rnd = random.Random(seed)
    accounts, balances = _book(rnd)
    rows = _commands(rnd, accounts, 80)
    acc = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    bal = spark.createDataFrame(balances, schemas.ACCOUNT_BALANCES)
    checked = po.with_checks(spark.createDataFrame(rows, CMD), acc)
    empty = spark.createDataFrame([], schemas.LEDGER_POSTINGS)
    got = {r.seq: (r.reason or r.status) for r in po.fold_postings(checked, acc, bal, empty, use_keys).collect()}
    assert got == _sequential(accounts, balances, rows, use_keys)


@pytest.mark.parametrize("rounds", [2, 20])
def test_refusals_in_parallel(spark, monkeypatch, rounds):
    """Groups too large for one task: refusals are decided in rounds, and only what these leave is folded."""
    monkeypatch.setattr(po, "MOST_FOLDED", 0)
    monkeypatch.setattr(po, "ROUNDS", rounds)
    rnd = random.Random(rounds)
    accounts, balances = _book(rnd)
    rows = _commands(rnd, accounts, 80)
    # Two legs on one account: only the second takes it below zero.
    aid = accounts[0][0]
    rows.append((999, rows[0][1], "twice", "T", None, rows[0][5], [(aid, "DEBIT", Decimal(5), "AED"), (aid, "CREDIT", Decimal(900), "AED"), (accounts[2][0], "DEBIT", Decimal(895), "AED")]))
    acc = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    bal = spark.createDataFrame(balances, schemas.ACCOUNT_BALANCES)
    checked = po.with_checks(spark.createDataFrame(rows, CMD), acc)
    empty = spark.createDataFrame([], schemas.LEDGER_POSTINGS)
    want = _sequential(accounts, balances, rows, True)
    assert {r.seq: (r.reason or r.status) for r in po.fold_postings(checked, acc, bal, empty, True).collect()} == want
    if rounds == 20:
        placed = po.settle_in_rounds(checked, po.fold_groups(checked, acc), empty, acc, bal)
        assert placed.where("NOT early").isEmpty() and list(want.values()).count("INSUFFICIENT_FUNDS") > 10
