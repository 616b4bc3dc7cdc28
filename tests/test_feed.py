"""Feed intake against a record-at-a-time Python statement of the same rules."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import feed
from tests import feed_reference as ref
from tests.conftest import norm


def _distinct(root):
    t = pq.read_table(f"{root}/ledger_events.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_root(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_dead_letters_match_reference(spark, feed_root):
    recs = _distinct(feed_root)
    want = {}
    for k, r in recs.items():
        reason = ref.reason(r["key"], ref.decode(r["value"]))
        if reason:
            want[k] = (r["key"], r["value"], reason, ref.error_hash(reason), ref.event_id_of(r["value"]))
    got = {
        (r.topic, r.partition, r.offset): (r.key, r.value, r.reason, r.error_hash, r.event_id)
        for r in feed.dead_letter_records(spark, feed_root).collect()
    }
    assert got == want


def test_decoded_fields_match_reference(spark, feed_root):
    recs = _distinct(feed_root)
    rows = feed.decode_events(spark, feed_root).collect()
    assert len(rows) == len(recs)
    for r in rows:
        e = ref.decode(recs[(r.topic, r.partition, r.offset)]["value"])
        assert r.malformed == (e is None)
        if e is not None:
            for c in ("event_id", "event_type", "customer_id", "fill_id", "amount", "held_amount", "fill_amount", "currency"):
                assert norm(r[c]) == norm(e[c]), c
            if e["occurred_at"] is not None:
                assert norm(r.occurred_at) == e["occurred_at"]


def test_counts_and_staleness_match_reference(spark, feed_root):
    recs = _distinct(feed_root)
    counts = collections.Counter()
    dead = collections.Counter()
    stale = {}
    for k, r in recs.items():
        e = ref.decode(r["value"])
        et = None if e is None else e["event_type"]
        counts[(k[0], et)] += 1
        if ref.reason(r["key"], e):
            dead[(k[0], et)] += 1
        if e is not None and e["_occ_ms"] is not None:
            ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            rec_ms = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            stale[k] = max(0, (rec_ms - e["_occ_ms"]) // 1000)
    got = {(r.topic, r.event_type): (r.records, r.dead_lettered, r.passed) for r in feed.processing_counts(spark, feed_root).collect()}
    assert got == {k: (n, dead[k], n - dead[k]) for k, n in counts.items()}
    got_s = {(r.topic, r.partition, r.offset): r.staleness_seconds for r in feed.event_staleness(spark, feed_root).collect()}
    assert got_s == stale


def test_intake_law_commands_plus_dead_letters(spark, feed_root):
    n = len(_distinct(feed_root))
    cmds = feed.decode_and_quarantine_feed(spark, feed_root).count()
    dlq = feed.dead_letter_records(spark, feed_root).count()
    assert cmds + dlq == n
