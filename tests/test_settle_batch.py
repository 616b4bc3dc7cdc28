"""The settlement batch posts its due fills when the stored batch is not DONE."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerloom.plans import settlement
from ledgerloom.session import job_dir

TABLES = ("accounts", "journal_entries", "account_balances", "ledger_postings", "order_states", "reconciliation_issues")


def test_failed_batch_is_resumed_and_posts(spark, sf001):
    root = tempfile.mkdtemp(prefix="settle-root-")
    for name in TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet")
    batches = pq.read_table(f"{sf001}/settlement_batches.parquet")
    status = pc.if_else(pc.equal(batches["batch_id"], "settlement-2026-12-01"), "FAILED", batches["status"])
    pq.write_table(batches.set_column(batches.schema.get_field_index("status"), "status", status), f"{root}/settlement_batches.parquet")

    outcomes = {r.journal_entry_id: r.outcome for r in settlement.settle_trade_date(spark, root).collect()}
    candidates = settlement.settlement_candidates(spark, root).count()
    assert len(outcomes) == candidates and "BATCH_DONE" not in outcomes.values()
    out = job_dir(spark, "settle_trade_date", root)
    legs = spark.read.parquet(out + "/legs")
    posted = [k for k, v in outcomes.items() if v == "POSTED"]
    assert legs.count() == 2 * len(posted)
    batch = spark.read.parquet(out + "/settlement_batch").first()
    assert batch.status in ("DONE", "FAILED") and batch.batch_id == "settlement-2026-12-01"
