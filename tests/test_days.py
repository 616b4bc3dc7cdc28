"""Two days in a row: each works on the ledger that the one before left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators import posting as po
from ledgerloom.plans import days
from ledgerloom.plans.feed import classified_feed
from ledgerloom.plans.replay import apply_commands
from ledgerloom.session import store_root
from ledgerloom.sources.tables import Tables
from tests.test_lifecycle import CUST, IDS, _cmd, _schema


def test_days_hand_on_one_ledger(spark, small):
    records = classified_feed(spark, small)
    first, second = [r[0] for r in records.select(F.to_date("record_time").cast("string").alias("day")).distinct().orderBy(F.col("day")).limit(2).collect()]
    start = Tables(spark, small)
    out = store_root(spark) + "/two-days"
    ledger = start
    for day in (first, second):
        opening = {r.account_id: r.balance for r in ledger.account_balances.collect()}
        report, ledger = days.run_day(spark, ledger, records, day, f"{out}/{day}")
        closing = {r.account_id: r.balance for r in ledger.account_balances.collect()}
        rows = report.collect()
        assert rows
        for r in rows:
            assert r.opening_balance == opening.get(r.account_id, 0) and r.closing_balance == closing[r.account_id]
            assert r.closing_balance == r.opening_balance + r.feed_change + r.sweep_change + r.settlement_change
        touched = {r.account_id for r in rows}
        assert all(closing[a] == b for a, b in opening.items() if a not in touched)

    keys = ledger.ledger_postings
    assert keys.count() == keys.select("idempotency_key").distinct().count() > start.ledger_postings.count()
    new = ledger.journal_entries.join(start.journal_entries.select("id"), "id", "left_anti")
    assert new.select("seq").distinct().count() == new.select("entry_group_id").distinct().count()


def test_feed_and_postings_share_one_order(spark, tmp_path):
    """A fee fits only after the deposit of the same day, and a hold only before the next fee."""
    at = lambda hour: dt.datetime(2026, 12, 1, hour, tzinfo=dt.timezone.utc)
    accounts = spark.createDataFrame([(i, CUST, t, "AED", "ACTIVE", None) for t, i in IDS.items()], schemas.ACCOUNTS)
    fee = lambda seq, hour, key: (seq, at(hour), key, "FEE", None, at(0).date(), [(IDS["BROKERAGE_OMNIBUS"], "DEBIT", Decimal(60), "AED"), (IDS["SETTLED_CASH"], "CREDIT", Decimal(60), "AED")])
    postings = spark.createDataFrame([fee(1, 8, "early"), fee(2, 10, "fits"), fee(3, 10, "fits"), fee(4, 12, "late")], schemas.TABLES["posting_commands"])
    feed = [_cmd(1, "VA_CREDITED", event_id="e", amount="100", record_time=at(9)), _cmd(2, "ORDER_CREATED", held_amount="40", record_time=at(10)), _cmd(3, "ORDER_CREATED", held_amount="1", reference_id="o2", record_time=at(11))]
    commands = spark.createDataFrame(feed, _schema()).unionByName(lc.posting_rows(po.with_checks(postings, accounts), accounts), allowMissingColumns=True)
    empty = lambda name: spark.createDataFrame([], schemas.TABLES[name])
    t = Tables(spark, "/nowhere", accounts=accounts, **{n: empty(n) for n in ("account_balances", "ledger_postings", "order_states", "withdrawal_requests", "journal_entries")})
    outcomes, t = apply_commands(spark, t, commands, str(tmp_path))
    found = {(r.topic, r.offset): r.reason or r.status for r in outcomes.collect()}
    assert [found["t", i] for i in (1, 2, 3)] == ["APPLIED", "APPLIED", "INSUFFICIENT_FUNDS"]
    assert [found["posting-commands", i] for i in (1, 2, 3, 4)] == ["INSUFFICIENT_FUNDS", "APPLIED", "DUPLICATE", "INSUFFICIENT_FUNDS"]
    assert {r.account_id: r.balance for r in t.account_balances.collect()}[IDS["SETTLED_CASH"]] == 0
    assert t.journal_entries.where("currency IS NULL OR effective_date <> DATE'2026-12-01'").isEmpty()


def test_closing_a_day(spark, small):
    report = days.close_ledger_day(spark, small)
    rows = report.collect()
    assert report.columns == ["account_id", "opening_balance", "feed_change", "command_change", "sweep_change", "settlement_change", "closing_balance"]
    for r in rows:
        assert r.closing_balance == r.opening_balance + r.feed_change + r.command_change + r.sweep_change + r.settlement_change
    assert any(r.command_change for r in rows) and any(r.feed_change for r in rows) and any(r.sweep_change for r in rows)
    # Every posting balances, so each step adds nothing to the whole ledger.
    assert {sum(r[c] for r in rows) for c in ("feed_change", "command_change", "sweep_change", "settlement_change")} == {0}
    assert sorted(days.close_ledger_day(spark, small).collect()) == sorted(rows)
