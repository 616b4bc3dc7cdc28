"""Generated feed records, odd ones included, decoded by Spark and by the Python statement alike."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest

from ledgerloom.operators import intake
from tests import feed_reference as ref

TYPES = ["ORDER_CREATED", "ORDER_FILL", "ORDER_CANCELLED", "ORDER_REJECTED", "VA_CREDITED",
         "WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED"]


def _money(rnd):
    return rnd.choice([
        "12.5", "0.000000005", "123456789012.123456789", "1e3", "-4", "0", "1234567890123", "99.999999995",
        '"12.50"', '"12,50"', '"abc"', '"1e3"', '"-7.25"', "true", "null", '" 12"', "3.14159265358979",
    ])


def _id(rnd, same=None):
    u = same or str(uuid.UUID(int=rnd.getrandbits(128)))
    return rnd.choice([json.dumps(u), json.dumps(u.upper()), json.dumps(u[:30]), "null", "12345", json.dumps(u)])


def _record(rnd, i):
    """A made-up feed record for the test, sometimes deliberately broken."""
    cust = str(uuid.UUID(int=rnd.getrandbits(128)))
    fields = {"customerId": rnd.choice([json.dumps(cust)] * 5 + [json.dumps(cust.upper()), "null"])}
    fields["eventType"] = rnd.choice([json.dumps(t) for t in TYPES] * 3 + ['" VA_CREDITED"', '"order_fill"', "7", '"X"', "null"])
    for name in ("eventId", "referenceId", "settledCashAccountId", "reservedCashAccountId", "unsettledCashBuysAccountId",
                 "settlementPendingAccountId", "brokerageOmnibusAccountId", "withdrawalId", "callbackId", "fillId"):
        if rnd.random() < 0.7:
            fields[name] = _id(rnd) if rnd.random() < 0.15 else json.dumps(str(uuid.UUID(int=rnd.getrandbits(128))))
    for name in ("amount", "heldAmount", "fillAmount", "releaseAmount"):
        if rnd.random() < 0.4:
            fields[name] = _money(rnd)
    fields["currency"] = rnd.choice(['"AED"', '"USD"', '"KWD"', '"aed"', '"EUR"', "5", "null"])
    if rnd.random() < 0.8:
        fields["occurredAtEpochMs"] = rnd.choice(["1796182065879", "1.5", '"1796182065879"', "null", "1796182065000"])
    if rnd.random() < 0.2:
        fields["note"] = json.dumps("made-up note " * rnd.randint(1, 50))
    items = list(fields.items())
    rnd.shuffle(items)
    value = "{" + ",".join(f'"{k}":{v}' for k, v in items) + "}"
    roll = rnd.random()
    if roll < 0.03:
        value = value[: rnd.randint(1, len(value) - 1)]
    elif roll < 0.05:
        value = rnd.choice(["[1,2]", "null", '"text"', "{}"])
    key = rnd.choice([cust] * 6 + [cust.upper(), None, str(uuid.UUID(int=rnd.getrandbits(128)))])
    return ("t", i % 4, i, dt.datetime(2026, 12, 1, 0, 0, i % 60), key, value)


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_generated_records_match_reference(spark, seed):
    rnd = random.Random(seed)
    rows = [_record(rnd, i) for i in range(400)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, record_time timestamp, key string, value string")
    got = {r.offset: r for r in intake.classify(df).collect()}
    for _, _, off, _, key, value in rows:
        e = ref.decode(value)
        r = got[off]
        assert r.malformed == (e is None), value
        assert r.reason == ref.reason(key, e), value
        if e is not None:
            for c in ("amount", "held_amount", "fill_amount", "release_amount", "event_id", "customer_id", "currency", "event_type"):
                assert r[c] == e[c], (c, value)
