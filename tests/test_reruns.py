"""Jobs that write tables replace their own output when run again."""

from __future__ import annotations

from ledgerloom.plans import feed, posting
from ledgerloom.session import job_dir


def test_intake_rerun_replaces_its_tables(spark, sf001):
    first = feed.decode_and_quarantine_feed(spark, sf001).count()
    again = feed.decode_and_quarantine_feed(spark, sf001).count()
    out = job_dir(spark, "decode_and_quarantine_feed", sf001)
    assert first == again == spark.read.parquet(out + "/commands").count()
    dead = spark.read.parquet(out + "/dead_letters").count()
    assert dead == feed.dead_letter_records(spark, sf001).count()


def test_posting_batch_rerun_writes_the_same_journal(spark, sf001):
    posting.post_command_batch(spark, sf001)
    out = job_dir(spark, "post_command_batch", sf001)
    journal = spark.read.parquet(out + "/journal")
    first = sorted(r.id for r in journal.select("id").collect())
    posting.post_command_batch(spark, sf001)
    second = sorted(r.id for r in spark.read.parquet(out + "/journal").select("id").collect())
    assert first == second and len(first) == len(set(first))
    keys = spark.read.parquet(out + "/ledger_postings")
    assert keys.count() == keys.select("idempotency_key").distinct().count()
