"""Posting commands against a one-command-at-a-time Python statement of the rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerloom.operators import posting as po
from ledgerloom.plans import posting
from tests import posting_reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_stateless_checks_match_reference(spark, root):
    cmds, accounts = ref.checked(root)
    got = {r.seq: r.reason for r in posting.validate_posting_structure(spark, root).collect()}
    assert got == {c["seq"]: ref.structure(c) for c, _ in cmds}
    got = {r.seq: r.reason for r in posting.validate_posting_balance(spark, root).collect()}
    assert got == {c["seq"]: ref.balance(c) for c, _ in cmds if ref.structure(c) is None}
    got = {r.seq: r.reason for r in posting.validate_effective_date(spark, root).collect()}
    assert got == {c["seq"]: ref.date_check(c) for c, _ in cmds if c["effective_date"] is not None}
    got = {r.seq: (r.reason, r.bad_account_id) for r in posting.validate_posting_accounts(spark, root).collect()}
    assert got == {c["seq"]: ref.accounts_check(c, accounts) for c, _ in cmds if ref.structure(c) is None}


def test_enforce_floor_matches_sequential_fold(spark, root):
    got = {r.seq: (r.accepted, r.breach_account_id, r.shortfall) for r in posting.enforce_floor(spark, root).collect()}
    assert got == ref.enforce_floor(root)


def test_post_command_batch_matches_sequential_fold(spark, root):
    got = {r.seq: (r.status, r.reason) for r in posting.post_command_batch(spark, root).collect()}
    assert got == ref.post_batch(root)


def test_components_match_union_find(spark, root):
    got = {r.customer_id: r.group_id for r in posting.fold_group_components(spark, root).collect()}
    assert got == ref.components(root)


ACC = "id string, customer_id string, type string, currency string, status string, created_at timestamp"
CMD = ("seq long, processed_at timestamp, idempotency_key string, event_type string, reference_id string, "
       "effective_date date, legs array<struct<account_id:string,direction:string,amount:decimal(20,8),currency:string>>")
BAL = "account_id string, balance decimal(20,8), version long, last_entry_id string, updated_at timestamp"
S = "00000000-0000-0000-0000-00000000000a"
R = "00000000-0000-0000-0000-00000000000b"
X = "00000000-0000-0000-0000-00000000000c"


def _book(spark, closed_reserved=False):
    import datetime as dt

    accounts = spark.createDataFrame([
        (S, "c1", "SETTLED_CASH", "AED", "ACTIVE", None),
        (R, "c1", "RESERVED_CASH", "AED", "CLOSED" if closed_reserved else "ACTIVE", None),
        (X, "c1", "BROKERAGE_OMNIBUS", "AED", "ACTIVE", None),
    ], ACC)
    balances = spark.createDataFrame([(S, Decimal("5000"), 0, None, None)], BAL)
    return accounts, balances, dt


def _hold(seq, key, amount, ref_id="o1", when=None):
    import datetime as dt

    when = when or dt.datetime(2026, 12, 1, 10, 0)
    legs = [(R, "DEBIT", Decimal(amount), "AED"), (S, "CREDIT", Decimal(amount), "AED")]
    return (seq, when, key, "ORDER_CREATED", ref_id, when.date(), legs)


def _run(spark, rows, closed=False, stored=None):
    accounts, balances, _ = _book(spark, closed)
    cmds = spark.createDataFrame(rows, CMD)
    stored = stored or spark.createDataFrame([], "idempotency_key string, entry_group_id string, event_type string, reference_id string, created_at timestamp")
    out = po.fold_postings(po.with_checks(cmds, accounts), accounts, balances, stored, use_keys=True)
    return {r.seq: r for r in out.collect()}


def test_holds_are_refused_on_what_was_accepted_before(spark):
    # Holds of 3,000, 3,000, 1,500 on 5,000: only the second is refused, short 1,000.
    out = _run(spark, [_hold(1, "k1", "3000", "o1"), _hold(2, "k2", "3000", "o2"), _hold(3, "k3", "1500", "o3")])
    assert [out[i].status for i in (1, 2, 3)] == ["APPLIED", "REJECTED", "APPLIED"]
    assert out[2].shortfall == Decimal("1000") and out[2].breach_account_id == S


def test_refused_first_use_leaves_its_key_free(spark):
    out = _run(spark, [_hold(1, "K", "6000"), _hold(2, "K", "100")])
    assert out[1].reason == "INSUFFICIENT_FUNDS" and out[2].status == "APPLIED"


def test_duplicate_and_collision(spark):
    out = _run(spark, [_hold(1, "K", "100", "o1"), _hold(2, "K", "100", "o1"), _hold(3, "K", "100", "o2")])
    assert out[2].status == "DUPLICATE" and out[2].entry_group_id == out[1].entry_group_id
    assert out[3].reason == "IDEMPOTENCY_COLLISION"


def test_unbalanced_closed_and_future(spark):
    import datetime as dt

    when = dt.datetime(2026, 12, 1, 10, 0)
    unbalanced = (1, when, "u", "T", None, when.date(), [(S, "DEBIT", Decimal("120"), "AED"), (X, "CREDIT", Decimal("100"), "AED")])
    two_ccy = (2, when, "v", "T", None, when.date(), [(S, "DEBIT", Decimal("10"), "AED"), (X, "CREDIT", Decimal("10"), "USD")])
    future = (3, when, "w", "T", None, when.date() + dt.timedelta(days=1), [(S, "DEBIT", Decimal("1"), "AED"), (X, "CREDIT", Decimal("1"), "AED")])
    out = _run(spark, [unbalanced, two_ccy, future, _hold(4, "z", "10")], closed=True)
    assert out[1].reason == "UNBALANCED_POSTING" and out[2].reason == "UNBALANCED_POSTING"
    assert out[3].reason == "INVALID_POSTING_STRUCTURE" and out[4].reason == "ACCOUNT_CLOSED"


def test_floor_applies_after_each_leg(spark):
    import datetime as dt

    when = dt.datetime(2026, 12, 1, 10, 0)
    credit_first = (1, when, "a", "T", None, when.date(), [(S, "CREDIT", Decimal("6000"), "AED"), (S, "DEBIT", Decimal("6000"), "AED")])
    debit_first = (2, when, "b", "T", None, when.date(), [(S, "DEBIT", Decimal("6000"), "AED"), (S, "CREDIT", Decimal("6000"), "AED")])
    out = _run(spark, [credit_first, debit_first])
    assert out[1].reason == "INSUFFICIENT_FUNDS" and out[2].status == "APPLIED"


def test_balance_check_sees_the_eighth_decimal(spark):
    import datetime as dt

    when = dt.datetime(2026, 12, 1, 10, 0)
    off = (1, when, "e", "T", None, when.date(), [(S, "DEBIT", Decimal("10.00000001"), "AED"), (X, "CREDIT", Decimal("10.00000002"), "AED")])
    big = (2, when, "f", "T", None, when.date(), [(S, "DEBIT", Decimal("999999999999.99999999"), "AED"),
                                                  (X, "CREDIT", Decimal("999999999999.99999998"), "AED"),
                                                  (X, "CREDIT", Decimal("0.00000001"), "AED")])
    out = _run(spark, [off, big])
    assert out[1].reason == "UNBALANCED_POSTING" and out[2].reason is None
