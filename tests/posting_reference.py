"""Plain-Python statement of the posting rules, one command at a time in seq order."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow.parquet as pq

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
CURRENCIES = {"AED", "SAR", "USD", "KWD", "EGP"}
FLOORED = {"SETTLED_CASH", "RESERVED_CASH", "UNSETTLED_CASH_BUYS", "UNSETTLED_CASH_SALES", "SETTLEMENT_PENDING"}


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def blank(s):
    return s is None or s.strip() == "" and re.fullmatch(r"\s*", s) is not None


def structure(c):
    legs = c["legs"]
    if blank(c["idempotency_key"]) or blank(c["event_type"]) or c["effective_date"] is None or not legs:
        return "INVALID_FIELD"
    for l in legs:
        if l is None or any(l[f] is None for f in ("account_id", "direction", "amount", "currency")):
            return "INVALID_FIELD"
        if l["direction"] not in ("DEBIT", "CREDIT") or l["currency"] not in CURRENCIES or not UUID.match(l["account_id"]):
            return "INVALID_FIELD"
    if len(legs) == 1 or any(l["amount"] <= 0 for l in legs):
        return "INVALID_POSTING_STRUCTURE"
    return None


def balance(c):
    tot = {}
    for l in c["legs"]:
        d = tot.setdefault(l["currency"], [Decimal(0), Decimal(0)])
        d[0 if l["direction"] == "DEBIT" else 1] += l["amount"]
    return None if all(a == b for a, b in tot.values()) else "UNBALANCED_POSTING"


def date_check(c):
    return "INVALID_POSTING_STRUCTURE" if c["effective_date"] > c["processed_at"].date() else None


def accounts_check(c, accounts):
    for l in c["legs"]:
        a = accounts.get(l["account_id"])
        if a is None:
            return "ACCOUNT_NOT_FOUND", l["account_id"]
        if a["status"] == "CLOSED":
            return "ACCOUNT_CLOSED", l["account_id"]
    return None, None


def checked(root):
    accounts = {a["id"]: a for a in load(root, "accounts")}
    out = []
    for c in sorted(load(root, "posting_commands"), key=lambda c: c["seq"]):
        r = structure(c) or balance(c) or date_check(c) or accounts_check(c, accounts)[0]
        out.append((c, r))
    return out, accounts


def enforce_floor(root):
    cmds, accounts = checked(root)
    bal = {b["account_id"]: b["balance"] for b in load(root, "account_balances")}
    result = {}
    for c, r in cmds:
        if r is not None:
            continue
        trial = {}
        breach = None
        for l in c["legs"]:
            a = l["account_id"]
            v = trial.get(a, bal.get(a, Decimal(0))) + (l["amount"] if l["direction"] == "DEBIT" else -l["amount"])
            trial[a] = v
            if accounts[a]["type"] in FLOORED and v < 0:
                breach = (a, -v)
                break
        if breach is None:
            bal.update(trial)
            result[c["seq"]] = (True, None, None)
        else:
            result[c["seq"]] = (False, breach[0], breach[1])
    return result


def post_batch(root):
    """Status and reason per command with keys and floors decided in seq order."""
    cmds, accounts = checked(root)
    bal = {b["account_id"]: b["balance"] for b in load(root, "account_balances")}
    keys = {p["idempotency_key"]: (p["event_type"], p["reference_id"]) for p in load(root, "ledger_postings")}
    result = {}
    for c, r in cmds:
        if r is not None:
            result[c["seq"]] = ("REJECTED", r)
            continue
        k = c["idempotency_key"]
        if k in keys:
            same = keys[k] == (c["event_type"], c["reference_id"])
            result[c["seq"]] = ("DUPLICATE", None) if same else ("REJECTED", "IDEMPOTENCY_COLLISION")
            continue
        trial = {}
        ok = True
        for l in c["legs"]:
            a = l["account_id"]
            v = trial.get(a, bal.get(a, Decimal(0))) + (l["amount"] if l["direction"] == "DEBIT" else -l["amount"])
            trial[a] = v
            if accounts[a]["type"] in FLOORED and v < 0:
                ok = False
                break
        if ok:
            bal.update(trial)
            keys[k] = (c["event_type"], c["reference_id"])
            result[c["seq"]] = ("APPLIED", None)
        else:
            result[c["seq"]] = ("REJECTED", "INSUFFICIENT_FUNDS")
    return result


def components(root):
    accounts = {a["id"]: a for a in load(root, "accounts")}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for c in load(root, "posting_commands"):
        owners = set()
        for l in c["legs"] or []:
            if l is None or l["account_id"] is None:
                continue
            a = accounts.get(l["account_id"])
            if a is not None and a["type"] in FLOORED:
                owners.add(a["customer_id"])
        for o in owners:
            parent.setdefault(o, o)
        owners = sorted(owners)
        for o in owners[1:]:
            union(owners[0], o)
        if c["idempotency_key"] is not None and owners:
            by_key.setdefault(c["idempotency_key"], []).append(owners[0])
    for members in by_key.values():
        for o in members[1:]:
            union(members[0], o)
    return {n: find(n) for n in parent}
