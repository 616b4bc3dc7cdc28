"""Outcome reports of the posting batch, the replay and the recovery of settlement batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerloom.operators import lifecycle as lc
from ledgerloom.plans import posting, replay, settlement
from ledgerloom.session import job_dir
from ledgerloom.sources.tables import Tables

TABLES = ("accounts", "journal_entries", "order_states", "reconciliation_issues")


def test_duplicates_name_the_command_they_repeat(spark, sf001):
    t = Tables(spark, sf001)
    keys = {r.seq: r.idempotency_key for r in t.posting_commands.select("seq", "idempotency_key").collect()}
    stored = {r.idempotency_key for r in t.ledger_postings.select("idempotency_key").collect()}
    got = {r.seq: r for r in posting.posting_outcomes(spark, sf001).collect()}
    assert got.keys() == keys.keys()
    duplicates = [r for r in got.values() if r.status == "DUPLICATE"]
    assert duplicates and all(r.original_seq is None for r in got.values() if r.status != "DUPLICATE")
    for r in duplicates:
        if keys[r.seq] in stored:
            assert r.original_seq is None
        else:
            assert got[r.original_seq].status == "APPLIED" and keys[r.original_seq] == keys[r.seq] and r.original_seq < r.seq


def test_every_record_has_one_outcome(spark, odd):
    got = replay.replay_outcomes(spark, odd)
    records = Tables(spark, odd).ledger_events.select("topic", "partition", "offset").distinct()
    assert got.count() == got.select("topic", "partition", "offset").distinct().count() == records.count()
    assert got.where("(reason is null) = (status = 'REJECTED') or (posted_amount is not null and status <> 'APPLIED')").count() == 0


def test_reports_see_changed_tables(spark, small):
    root = tempfile.mkdtemp(prefix="changed-root-")
    for name in ("accounts", "account_balances", "ledger_postings", "order_states", "withdrawal_requests"):
        os.symlink(f"{small}/{name}.parquet", f"{root}/{name}.parquet")
    feed = pq.read_table(f"{small}/ledger_events.parquet")
    pq.write_table(feed, f"{root}/ledger_events.parquet")
    assert replay.outcomes(spark, root).count() > 0
    pq.write_table(feed.slice(0, 0), f"{root}/ledger_events.parquet")
    spark.catalog.refreshByPath(root)
    assert replay.outcomes(spark, root).count() == 0 and lc.changed_orders(replay.outcomes(spark, root)).count() == 0


def test_recovery_posts_what_is_missing_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="recover-root-")
    for name in TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet")
    # Made-up balances that cover every fill.
    balances = pq.read_table(f"{sf001}/account_balances.parquet")
    ample = pa.array([b + 10**8 for b in balances["balance"].to_pylist()], pa.decimal128(20, 8))
    pq.write_table(balances.set_column(balances.schema.get_field_index("balance"), "balance", ample), f"{root}/account_balances.parquet")
    # Leave two batches open, and forget two of the keys that one of them posted.
    batches = pq.read_table(f"{sf001}/settlement_batches.parquet")
    pq.write_table(batches.filter(pc.is_in(batches["batch_id"], pc.cast(["settlement-2026-10-19", "settlement-2026-10-20"], "string"))), f"{root}/settlement_batches.parquet")
    keys = pq.read_table(f"{sf001}/ledger_postings.parquet")
    own = [k for k in keys["idempotency_key"].to_pylist() if "settlement-2026-10-19" in k]
    pq.write_table(keys.filter(pc.invert(pc.is_in(keys["idempotency_key"], pc.cast(own[:2], "string")))), f"{root}/ledger_postings.parquet")

    got = {r.batch_id: r for r in settlement.recover_settlement_batches(spark, root).collect()}
    open_batches = {b for b, s in zip(batches["batch_id"].to_pylist(), batches["status"].to_pylist()) if s != "DONE"}
    assert got.keys() == open_batches & {"settlement-2026-10-19", "settlement-2026-10-20"}
    for r in got.values():
        assert r.candidates == r.posted + r.already_posted + r.skipped + r.not_processed + (r.status == "FAILED")
    first = got["settlement-2026-10-19"]
    assert (first.status, first.posted) == ("DONE", 2)
    legs = spark.read.parquet(job_dir(spark, "recover_settlement_batches", root) + "/2026-10-19/journal")
    assert legs.count() == 4
