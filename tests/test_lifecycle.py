"""Order and cash lifecycles on small hand-built books, and grouping on the sample feed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerloom import schemas
from ledgerloom.operators import intake
from ledgerloom.operators import lifecycle as lc
from ledgerloom.plans import replay

CUST = "00000000-0000-4000-8000-000000000001"
IDS = {t: f"00000000-0000-4000-8000-0000000000{i + 10}" for i, t in enumerate(schemas.ACCOUNT_TYPES)}
T0 = dt.datetime(2026, 12, 1, 9, 0, tzinfo=dt.timezone.utc)
ORDER = "00000000-0000-4000-8000-0000000000a1"
WD = "00000000-0000-4000-8000-0000000000b1"


def _cmd(i, event_type, **kw):
    row = {c: None for c in intake.COMMAND_COLUMNS}
    row.update(
        topic="t", partition=0, offset=i, record_time=T0 + dt.timedelta(minutes=i), event_type=event_type,
        command_kind="ORDER" if event_type.startswith("ORDER") else "CASH", customer_id=CUST, currency="AED",
        settled_cash_account_id=IDS["SETTLED_CASH"], reserved_cash_account_id=IDS["RESERVED_CASH"],
        unsettled_cash_buys_account_id=IDS["UNSETTLED_CASH_BUYS"], unsettled_cash_sales_account_id=IDS["UNSETTLED_CASH_SALES"],
        settlement_pending_account_id=IDS["SETTLEMENT_PENDING"], brokerage_omnibus_account_id=IDS["BROKERAGE_OMNIBUS"],
        fill_fields_missing=False,
    )
    for k, v in kw.items():
        row[k] = Decimal(v) if k in ("amount", "held_amount", "fill_amount", "release_amount") and v is not None else v
    if event_type.startswith("ORDER"):
        row["reference_id"] = row["reference_id"] or ORDER
    return row


def _schema():
    types = {"topic": "string", "partition": "int", "offset": "bigint", "record_time": "timestamp", "command_kind": "string",
             "occurred_at": "timestamp", "fill_fields_missing": "boolean"}
    out = []
    for c in intake.COMMAND_COLUMNS:
        if c in types:
            out.append(f"{c} {types[c]}")
        elif c in ("amount", "held_amount", "fill_amount", "release_amount"):
            out.append(f"{c} decimal(20,8)")
        else:
            out.append(f"{c} string")
    return ", ".join(out)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _run(spark, rows, opening="10000", closed=()):
    accounts = spark.createDataFrame(
        [(i, CUST, t, "AED", "CLOSED" if t in closed else "ACTIVE", None) for t, i in IDS.items()], schemas.ACCOUNTS
    )
    balances = spark.createDataFrame([(IDS["SETTLED_CASH"], Decimal(opening), 0, None, None)], schemas.ACCOUNT_BALANCES)
    cmds = spark.createDataFrame(rows, _schema())
    out = lc.replay(cmds, accounts, balances, _empty(spark, schemas.LEDGER_POSTINGS), _empty(spark, schemas.ORDER_STATES_T),
                    _empty(spark, schemas.WITHDRAWAL_REQUESTS))
    got = sorted(out.collect(), key=lambda r: r.offset)
    bal = {}
    for r in got:
        for leg in r.legs or []:
            bal[leg.account_id] = bal.get(leg.account_id, Decimal(0)) + (leg.amount if leg.direction == "DEBIT" else -leg.amount)
    bal[IDS["SETTLED_CASH"]] = bal.get(IDS["SETTLED_CASH"], Decimal(0)) + Decimal(opening)
    return got, {t: bal.get(i, Decimal(0)) for t, i in IDS.items()}


def test_fill_after_cancel_is_an_invalid_transition(spark):
    got, bal = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="5000"), _cmd(2, "ORDER_CANCELLED"),
                            _cmd(3, "ORDER_FILL", fill_amount="1000", fill_id="f1")])
    assert [r.status for r in got] == ["APPLIED", "APPLIED", "REJECTED"]
    assert got[2].reason == "INVALID_STATE_TRANSITION" and bal["SETTLED_CASH"] == 10000


def test_partial_fill_then_cancel(spark):
    got, bal = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="5000"), _cmd(2, "ORDER_FILL", fill_amount="3000", fill_id="f1"),
                            _cmd(3, "ORDER_CANCELLED")])
    assert bal["SETTLED_CASH"] == 7000 and bal["RESERVED_CASH"] == 0 and bal["UNSETTLED_CASH_BUYS"] == 3000


def test_overfill_refused_whole(spark):
    got, _ = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="5000"), _cmd(2, "ORDER_FILL", fill_amount="3000", fill_id="f1"),
                          _cmd(3, "ORDER_FILL", fill_amount="3000", fill_id="f2"), _cmd(4, "ORDER_FILL", fill_amount="2000", fill_id="f3")])
    assert [r.reason for r in got] == [None, None, "INVALID_ORDER_EVENT", None]
    assert got[3].order_after.state == "FILLED"


def test_repeats_are_no_ops(spark):
    got, _ = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="100"), _cmd(2, "ORDER_CREATED", held_amount="100"),
                          _cmd(3, "ORDER_CANCELLED"), _cmd(4, "ORDER_CANCELLED"), _cmd(5, "ORDER_CREATED", held_amount="100")])
    assert [r.status for r in got] == ["APPLIED", "NO_OP", "APPLIED", "NO_OP", "REJECTED"]
    assert sum(len(r.legs or []) for r in got) == 4


def test_ownership_and_release_amount(spark):
    other = "00000000-0000-4000-8000-0000000000ff"
    got, _ = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="5000"),
                          _cmd(2, "ORDER_FILL", fill_amount="10", fill_id="f1", reserved_cash_account_id=other),
                          _cmd(3, "ORDER_CANCELLED", release_amount="1234")])
    assert got[1].reason == "ORDER_OWNERSHIP_MISMATCH" and got[2].reason == "INVALID_ORDER_EVENT"


def test_reject_after_partial_fill_ends_cancelled(spark):
    got, bal = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="100"), _cmd(2, "ORDER_FILL", fill_amount="40", fill_id="f1"),
                            _cmd(3, "ORDER_REJECTED")])
    assert got[2].order_after.state == "CANCELLED" and got[2].idempotency_key.startswith("ORDER_REJECTED-")
    assert bal["RESERVED_CASH"] == 0 and bal["SETTLED_CASH"] == 9960


def test_repeated_fill_id_still_adds_to_filled(spark):
    got, bal = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="100"), _cmd(2, "ORDER_FILL", fill_amount="40", fill_id="f1"),
                            _cmd(3, "ORDER_FILL", fill_amount="40", fill_id="f1"), _cmd(4, "ORDER_CANCELLED")])
    assert got[2].status == "DUPLICATE" and got[2].order_after.filled_amount == 80
    assert bal["UNSETTLED_CASH_BUYS"] == 40 and bal["RESERVED_CASH"] == 40


def test_withdrawal_confirm_reject_and_funds(spark):
    w2 = "00000000-0000-4000-8000-0000000000b2"
    w3 = "00000000-0000-4000-8000-0000000000b3"
    got, bal = _run(spark, [
        _cmd(1, "WITHDRAWAL_REQUESTED", withdrawal_id=WD, amount="1000"),
        _cmd(2, "WITHDRAWAL_CONFIRMED", withdrawal_id=WD, callback_id="cb1"),
        _cmd(3, "WITHDRAWAL_CONFIRMED", withdrawal_id=WD, callback_id="cb2"),
        _cmd(4, "WITHDRAWAL_REQUESTED", withdrawal_id=w2, amount="800"),
        _cmd(5, "WITHDRAWAL_REJECTED", withdrawal_id=w2, callback_id="cb3"),
        _cmd(6, "WITHDRAWAL_REQUESTED", withdrawal_id=w3, amount="99999"),
        _cmd(7, "WITHDRAWAL_REQUESTED", withdrawal_id=WD, amount="1000"),
        _cmd(8, "WITHDRAWAL_REQUESTED", withdrawal_id=w2, amount="801"),
    ], opening="5000")
    assert [r.status for r in got] == ["APPLIED", "APPLIED", "NO_OP", "APPLIED", "APPLIED", "REJECTED", "REJECTED", "REJECTED"]
    assert [r.reason for r in got][5:] == ["INSUFFICIENT_FUNDS", "INVALID_WITHDRAWAL_STATE", "INVALID_CASH_MOVEMENT_EVENT"]
    assert bal["SETTLED_CASH"] == 4000 and bal["SETTLEMENT_PENDING"] == 0 and bal["BROKERAGE_OMNIBUS"] == 1000


def test_deposit_once_per_event_and_hold_beyond_funds(spark):
    ev = "00000000-0000-4000-8000-0000000000c1"
    got, bal = _run(spark, [_cmd(1, "VA_CREDITED", event_id=ev, amount="200"), _cmd(2, "VA_CREDITED", event_id=ev, amount="200"),
                            _cmd(3, "ORDER_CREATED", held_amount="99999")], opening="5000")
    assert [r.status for r in got] == ["APPLIED", "DUPLICATE", "REJECTED"] and bal["SETTLED_CASH"] == 5200
    assert got[2].reason == "INSUFFICIENT_FUNDS"


def test_deposit_lands_on_an_overdrawn_account(spark):
    ev = "00000000-0000-4000-8000-0000000000c2"
    got, bal = _run(spark, [_cmd(1, "VA_CREDITED", event_id=ev, amount="200")], opening="-500")
    assert got[0].status == "APPLIED" and bal["SETTLED_CASH"] == -300


def test_stored_ids_may_differ_in_case():
    stored = {"customer_id": CUST.replace("4", "A"), "currency": "AED"}
    event = {"customer_id": CUST.replace("4", "a"), "currency": "AED"}
    assert lc._agrees(stored, event, ("customer_id", "currency"))
    assert not lc._agrees({**stored, "currency": "aed"}, event, ("customer_id", "currency"))
    assert not lc._agrees({**stored, "customer_id": None}, {**event, "customer_id": None}, ("customer_id", "currency"))


def test_closed_account_refuses_the_hold(spark):
    got, _ = _run(spark, [_cmd(1, "ORDER_CREATED", held_amount="10")], closed=("RESERVED_CASH",))
    assert got[0].reason == "ACCOUNT_CLOSED"


def test_groups_do_not_change_results(spark):
    """The partitioned fold gives what one fold over the whole feed in order gives."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark_out = {(r.partition, r.offset): (r.status, r.reason) for r in replay.outcomes(spark, root).collect()}
    from ledgerloom.plans.feed import feed_commands
    from ledgerloom.sources.tables import Tables

    t = Tables(spark, root)
    prepared = lc.attach_prior_state(feed_commands(spark, root), t.accounts, t.account_balances, t.ledger_postings,
                                     t.order_states, t.withdrawal_requests).select(*lc.FOLD_COLUMNS)
    rows = sorted((r.asDict(recursive=True) for r in prepared.collect()), key=lambda r: (r["record_time"], r["partition"], r["offset"]))
    folder = lc.LifecycleFolder()
    folder.start(None, None)
    one = {}
    for r in rows:
        o = folder.step(r)
        one[(o["partition"], o["offset"])] = (o["status"], o["reason"])
    assert spark_out == one


def test_outcome_counts_add_up(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    counts = replay.replay_outcome_counts(spark, root).collect()
    outs = replay.outcomes(spark, root).collect()
    assert sum(r.events for r in counts) == len(outs)
    applied = sum(sum(leg.amount for leg in (o.legs or []) if leg.direction == "DEBIT") for o in outs if o.status == "APPLIED")
    assert sum(r.posted_amount for r in counts if r.status == "APPLIED") == applied
