"""A plain-Python statement of the feed intake rules, used to check the Spark jobs.

It decodes each record with the standard ``json`` module and exact
``Decimal`` arithmetic, one record at a time, and applies the checks in
their documented order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
IDS = {
    "eventId": "event_id", "referenceId": "reference_id", "customerId": "customer_id",
    "settledCashAccountId": "settled_cash_account_id", "reservedCashAccountId": "reserved_cash_account_id",
    "unsettledCashBuysAccountId": "unsettled_cash_buys_account_id", "unsettledCashSalesAccountId": "unsettled_cash_sales_account_id",
    "settlementPendingAccountId": "settlement_pending_account_id", "brokerageOmnibusAccountId": "brokerage_omnibus_account_id",
    "withdrawalId": "withdrawal_id", "callbackId": "callback_id", "fillId": "fill_id",
}
MONEY = {"amount": "amount", "heldAmount": "held_amount", "fillAmount": "fill_amount", "releaseAmount": "release_amount"}
CURRENCIES = {"AED", "SAR", "USD", "KWD", "EGP"}
ORDER = {"ORDER_CREATED", "ORDER_FILL", "ORDER_CANCELLED", "ORDER_REJECTED"}
CASH = {"VA_CREDITED", "WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED"}
Q = Decimal("0.00000001")


def _money(v):
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        if not PLAIN.match(v):
            return None, True
        d = Decimal(v)
    else:
        return None, True
    try:
        r = d.quantize(Q, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(r) >= Decimal(10) ** 12:
        return None, True
    return r, False


def decode(value: str) -> dict | None:
    """The decoded envelope, or None when the value is malformed."""
    try:
        obj = json.loads(value, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f, c in IDS.items():
        v = obj.get(f)
        if v is None:
            out[c] = None
        elif isinstance(v, str) and UUID.match(v):
            out[c] = v.lower()
        else:
            return None
    for f, c in MONEY.items():
        v = obj.get(f)
        if v is None:
            out[c] = None
        else:
            m, bad = _money(v)
            if bad:
                return None
            out[c] = m
    et = obj.get("eventType")
    if et is not None and not isinstance(et, str):
        return None
    out["event_type"] = et
    cur = obj.get("currency")
    if cur is not None and cur not in CURRENCIES:
        return None
    out["currency"] = cur
    occ = obj.get("occurredAtEpochMs")
    if occ is not None and (isinstance(occ, bool) or not isinstance(occ, int)):
        return None
    out["occurred_at"] = None if occ is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=occ)
    out["_occ_ms"] = occ
    return out


REQUIRED = {
    "ORDER_CREATED": ["held_amount"],
    "VA_CREDITED": ["event_id", "settled_cash_account_id", "brokerage_omnibus_account_id", "currency", "amount"],
    "WITHDRAWAL_REQUESTED": ["withdrawal_id", "settled_cash_account_id", "settlement_pending_account_id", "brokerage_omnibus_account_id", "currency", "amount"],
    "WITHDRAWAL_CONFIRMED": ["callback_id", "withdrawal_id"],
    "WITHDRAWAL_REJECTED": ["callback_id", "withdrawal_id"],
}
ORDER_REQUIRED = ["reference_id", "currency", "settled_cash_account_id", "reserved_cash_account_id", "unsettled_cash_buys_account_id"]


def reason(key, e) -> str | None:
    if e is None:
        return "MALFORMED_EVENT"
    if e["customer_id"] is None or key is None or key != e["customer_id"]:
        return "BAD_PARTITION_KEY"
    et = e["event_type"]
    if et not in ORDER and et not in CASH:
        return "UNSUPPORTED_EVENT_TYPE"
    need = (ORDER_REQUIRED if et in ORDER else []) + REQUIRED.get(et, [])
    if any(e[c] is None for c in need):
        return "INVALID_FIELD"
    if any(e[c] is not None and e[c] < Q for c in MONEY.values()):
        return "INVALID_FIELD"
    return None


def event_id_of(value: str):
    try:
        obj = json.loads(value, parse_float=Decimal)
    except ValueError:
        return None
    if isinstance(obj, dict) and isinstance(obj.get("eventId"), str) and UUID.match(obj["eventId"]):
        return obj["eventId"].lower()
    return None


def error_hash(r: str) -> str:
    return hashlib.sha256(r.encode("utf-8")).hexdigest()[:16]
