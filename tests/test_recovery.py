"""Tables and postings restored from the journal."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import recovery as rc
from ledgerloom.plans import recovery
from ledgerloom.session import job_dir
from ledgerloom.sources.tables import Tables


def test_restored_tables_name_the_stored_parties(spark, sf001):
    """Owner, currency and accounts come out as the lost tables had them."""
    t = Tables(spark, sf001)
    recovery.restore_ledger_state(spark, sf001)
    out = job_dir(spark, "restore_ledger_state", sf001)
    for name, key in (("order_states", "reference_id"), ("withdrawal_requests", "id")):
        stored, restored = getattr(t, name), spark.read.parquet(f"{out}/{name}")
        assert restored.columns == stored.columns
        parties = [c for c in stored.columns if c in ("customer_id", "currency") or c.endswith("_account_id")]
        both = stored.alias("s").join(restored.alias("r"), key)
        unlike = both.where(" OR ".join(f"s.{c} IS NOT NULL AND NOT s.{c} <=> r.{c}" for c in parties))
        assert both.count() > 20 and unlike.isEmpty()
    keys = spark.read.parquet(out + "/ledger_postings")
    posted = t.journal_entries.where("idempotency_key IS NOT NULL").select("idempotency_key").distinct()
    assert keys.count() == keys.select("idempotency_key").distinct().count() == posted.count()


def test_correcting_legs(spark):
    """One posting has a sole fitting account, one has two, and two postings share the last one."""
    day, at = dt.date(2026, 11, 3), dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
    leg = lambda n, group, account, side, amount, place=0: (f"leg{n}", group, account, side, Decimal(amount), "AED", "FEE", None, day, at, group, n, place)
    journal = spark.createDataFrame([
        leg(1, "sole", "a1", "DEBIT", 10), leg(2, "either", "b1", "CREDIT", 20), leg(3, "shared", "c1", "DEBIT", 30), leg(4, "shared too", "c1", "DEBIT", 30),
        leg(5, "whole", "a1", "DEBIT", 5), leg(6, "whole", "a1", "CREDIT", 5, 1),
    ], schemas.JOURNAL_ENTRIES)
    accounts = spark.createDataFrame([(i, i[0], "SETTLED_CASH", "AED", "ACTIVE", None) for i in ("a1", "a2", "b1", "b2", "b3", "c1", "c2", "d1")], schemas.ACCOUNTS)
    money = {"a1": 10, "a2": -10, "b1": -20, "b2": 20, "b3": 20, "c1": 60, "c2": -30, "d1": -10}
    balances = spark.createDataFrame([(i, Decimal(b), 0, None, None) for i, b in money.items()], schemas.ACCOUNT_BALANCES)
    found = rc.broken_postings(journal, balances, accounts).checkpoint()
    assert {(r.entry_group_id, r.status, r.account_id, r.direction) for r in found.collect()} == {
        ("sole", "CORRECTED", "a2", "CREDIT"), ("either", "MANUAL", None, None), ("shared", "MANUAL", None, None), ("shared too", "MANUAL", None, None),
    }
    legs = rc.correcting_legs(found, journal, "2026-12-01T00:00:00Z")
    assert [(r.entry_group_id, r.account_id, r.amount, r.leg_no, r.effective_date) for r in legs.collect()] == [("sole", "a2", 10, 1, day)]
    mended = journal.unionByName(legs)
    assert rc.broken_postings(mended, balances, accounts).where("entry_group_id = 'sole'").isEmpty()


def test_corrections_are_appended_once(spark, sf001):
    rows = [sorted(recovery.correct_broken_postings(spark, sf001).collect()) for _ in range(2)]
    store = spark.read.parquet(job_dir(spark, "correct_broken_postings", sf001) + "/journal")
    assert rows[0] == rows[1]
    assert store.count() == store.select("id").distinct().count() == sum(r.status == "CORRECTED" for r in rows[0]) > 0
