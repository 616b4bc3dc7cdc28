"""Bulk command loading: request-shaped JSON into the ledger's command columns."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

from ledgerloom.sources.commands import load_all


def test_json_commands_load_exactly(spark):
    d = tempfile.mkdtemp(prefix="commands-")
    # Made-up request bodies for the test; amounts come quoted and unquoted.
    postings = [
        {"seq": 1, "processedAt": "2026-12-01T10:00:00Z", "idempotencyKey": "FEE-1", "eventType": "FEE", "referenceId": None,
         "effectiveDate": "2026-12-01", "legs": [
             {"accountId": "a", "direction": "DEBIT", "amount": "EXACT", "currency": "AED"},
             {"accountId": "b", "direction": "CREDIT", "amount": "123456789012.12345678", "currency": "AED"}]},
    ]
    cash = [{"seq": 2, "processedAt": "2026-12-01T10:01:00Z", "eventType": "VA_CREDITED", "eventId": "E1",
             "customerId": "C1", "amount": "10.5", "currency": "USD", "unknownField": 1}]
    with open(f"{d}/postings.json", "w") as f:
        # The first amount is written as a bare JSON number with 20 digits.
        f.write("\n".join(json.dumps(p) for p in postings).replace('"EXACT"', "123456789012.12345678"))
    with open(f"{d}/cash.json", "w") as f:
        f.write("\n".join(json.dumps(c) for c in cash))
    df = load_all(spark, {"posting": f"{d}/postings.json", "cash": f"{d}/cash.json"})
    rows = {r.seq: r for r in df.collect()}
    assert [leg.amount for leg in rows[1].legs] == [Decimal("123456789012.12345678")] * 2
    assert rows[2].amount == Decimal("10.5") and rows[2].event_id == "e1" and rows[2].legs is None
    assert rows[1].command_kind == "posting" and rows[2].command_kind == "cash"
