"""Nothing is posted, counted or settled twice, however often and on whatever input a job runs again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas, session
from ledgerloom.plans import reconciliation, settlement, sweeps
from ledgerloom.sources.sinks import append_postings
from ledgerloom.sources.tables import Tables, read_table

AS_OF = "2026-12-01T00:00:00Z"
LONG_AGO = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def test_earlier_keys_in_a_grown_input_leave_old_legs_alone(spark, small, tmp_path):
    journal = read_table(spark, small, "journal_entries").where("idempotency_key IS NOT NULL")
    middle = journal.agg(F.percentile_approx(F.crc32("idempotency_key"), 0.5)).first()[0]
    later = journal.where(F.crc32("idempotency_key") > middle)
    for batch in (later, journal, later):
        append_postings(batch, str(tmp_path), "feed-replay")
    stored = spark.read.parquet(str(tmp_path))
    assert stored.count() == stored.select("id").distinct().count() == journal.count()


def book(spark, held: str | None, funds: int = 50) -> Tables:
    """One overdue withdrawal and one idle order of 10 each; ``held`` is what their keys were posted for before."""
    accounts = [(t.lower(), "c", t, "AED", "ACTIVE", LONG_AGO) for t in schemas.ACCOUNT_TYPES]
    balances = [(a[0], Decimal(funds), 0, None, LONG_AGO) for a in accounts]
    order = [("o", "HOLD", Decimal(10), Decimal(0), "AED", LONG_AGO, "c", "settled_cash", "reserved_cash", "unsettled_cash_buys", None)]
    withdrawal = [("w", "c", "settled_cash", "settlement_pending", "brokerage_omnibus", Decimal(10), "AED", "PENDING", LONG_AGO, LONG_AGO)]
    keys = [("WITHDRAWAL_TIMEOUT-w", "g1", "WITHDRAWAL_TIMEOUT", held, LONG_AGO), ("ORDER_CANCELLED-o-v1", "g2", "ORDER_CANCELLED", held and "o" if held == "w" else held, LONG_AGO)]
    rows = {
        "accounts": accounts, "account_balances": balances, "order_states": order, "withdrawal_requests": withdrawal,
        "ledger_postings": keys if held else [], "journal_entries": [], "settlement_batches": [], "reconciliation_issues": [],
    }
    return Tables(spark, "/nowhere", **{name: spark.createDataFrame(r, schemas.TABLES[name]) for name, r in rows.items()})


@pytest.mark.parametrize("held, moved, ends", [(None, 10, ("TIMED_OUT", "CANCELLED")), ("w", 0, ("TIMED_OUT", "CANCELLED")), ("else", 0, ("PENDING", "HOLD"))])
def test_sweeps_honour_accepted_keys(spark, tmp_path, held, moved, ends):
    t = book(spark, held)
    decided, t = sweeps.time_out_on(spark, t, AS_OF, str(tmp_path / "timeout"))
    assert decided.count() == 1
    _, t = sweeps.expire_on(spark, t, AS_OF, str(tmp_path / "expiry"))
    outcome = spark.read.parquet(str(tmp_path / "expiry/outcomes")).first()
    assert outcome.outcome == {None: "APPLIED", "w": "DUPLICATE", "else": "REJECTED"}[held]
    assert (t.withdrawal_requests.first().status, t.order_states.first().state) == ends
    balance = {r.account_id: r.balance for r in t.account_balances.collect()}
    assert (balance["settled_cash"], balance["settlement_pending"], balance["reserved_cash"]) == (50 + 2 * moved, 50 - moved, 50 - moved)
    assert t.ledger_postings.count() == t.ledger_postings.select("idempotency_key").distinct().count() == 2
    # Once more on what is left: nothing is due, unless a key stands in the way.
    again, _ = sweeps.time_out_on(spark, t, AS_OF, str(tmp_path / "again"))
    assert again.count() == (held == "else")


def test_runs_share_one_issue_table(spark, odd):
    total = lambda: reconciliation.stored_issues(spark, odd)[0].agg(F.sum("occurrence_count"), F.count("*")).first()
    found = [reconciliation.periodic_reconciliation(spark, odd, AS_OF).agg(F.sum("times_found")).first()[0] or 0]
    first = total()
    reconciliation.periodic_reconciliation(spark, odd, AS_OF)
    assert total() == first
    found.append(reconciliation.periodic_reconciliation(spark, odd, "2026-12-01T01:00:00Z").agg(F.sum("times_found")).first()[0] or 0)
    bank = reconciliation.daily_bank_reconciliation(spark, odd, AS_OF).count()
    last = total()
    assert found[1] > 0 and last[0] == first[0] + found[1] + bank and last[1] >= first[1]


def test_recovered_batches_are_done(spark, small, tmp_path):
    recovered, t = settlement.recover_on(spark, Tables(spark, small), str(tmp_path / "one"))
    ends = {r.batch_id: r.status for r in recovered.collect()}
    assert ends and {r.batch_id: r.status for r in t.settlement_batches.where(F.col("batch_id").isin(*ends)).collect()} == ends
    again, _ = settlement.recover_on(spark, t, str(tmp_path / "two"))
    assert {r.batch_id for r in again.collect()} == {b for b, status in ends.items() if status == "FAILED"}


def test_an_error_leaves_a_failed_batch(spark, tmp_path):
    with pytest.raises(Exception):
        settlement.settle_on(spark, Tables(spark, "/nowhere"), "2026-12-01", str(tmp_path))
    batch, run = (spark.read.parquet(f"{tmp_path}/{name}").first() for name in ("settlement_batch", "reconciliation_runs"))
    assert batch.status == run.status == "FAILED" and "nowhere" in batch.error_message


def test_store_stays_where_it_is():
    """The first checkpoint of a session without settings doesn't move the store."""
    settings, context = {"spark.sql.warehouse.dir": "file:/shared/warehouse"}, SimpleNamespace(dir=None)
    context.getCheckpointDir = lambda: context.dir and context.dir + "/id-of-application"
    context.setCheckpointDir = lambda path: setattr(context, "dir", path)
    bare = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)
    before = session.store_root(bare)
    session.ensure_checkpoint_dir(bare)
    assert context.dir and session.store_root(bare) == before == "file:/shared/warehouse/ledgerloom-store"
