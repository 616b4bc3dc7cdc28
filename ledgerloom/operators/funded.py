"""What each feed event comes to, given which events are refused for their amount.

Once it is known which events lack funds or overfill their order, an event
depends only on earlier events of the same order, withdrawal or deposit. Their
states are then window sums and first matches over the events of one id: a hot
customer's orders are decided side by side. :func:`shortfalls` tells in turn
which events lack funds, from running sums of the legs. The two are repeated
until they agree. Each decision follows from the earlier ones, so what agrees
with itself is what one pass in order would decide.

* An order exists from its first good create on. The amount filled is the sum
  of the good fills before; it ends with the fill that completes it or the first
  good cancel or reject.
* A withdrawal exists from its first good request on and ends with the first
  good callback.
* A deposit posts once per event id.

``certain`` is false for callbacks whose id another withdrawal uses as well. The
events of one id are sorted in one task, which holds one row at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import name_uuid, signed_amount
from ledgerloom.operators.outcomes import LEG_STRUCT, ORDER_STRUCT, ORDER_TERMS, OUTCOME, WITHDRAWAL_STRUCT, WITHDRAWAL_TERMS
from ledgerloom.operators.prefix import running_sum
from ledgerloom.schemas import FLOORED_TYPES, MONEY, OPEN_ORDER_STATES

FEED_ORDER = ["record_time", "partition", "offset"]
CALLBACKS = {"WITHDRAWAL_CONFIRMED": "CONFIRMED", "WITHDRAWAL_REJECTED": "REJECTED"}
# The accounts that an event's posting debits and credits, in the order of its legs.
OWN_LEGS = {
    "ORDER_CREATED": (("reserved_cash_account_id", "DEBIT"), ("settled_cash_account_id", "CREDIT")),
    "ORDER_FILL": (("reserved_cash_account_id", "CREDIT"), ("unsettled_cash_buys_account_id", "DEBIT")),
    "ORDER_CANCELLED": (("settled_cash_account_id", "DEBIT"), ("reserved_cash_account_id", "CREDIT")),
    "ORDER_REJECTED": (("settled_cash_account_id", "DEBIT"), ("reserved_cash_account_id", "CREDIT")),
    "VA_CREDITED": (("settled_cash_account_id", "DEBIT"), ("brokerage_omnibus_account_id", "CREDIT")),
    "WITHDRAWAL_REQUESTED": (("settlement_pending_account_id", "DEBIT"), ("settled_cash_account_id", "CREDIT")),
    "WITHDRAWAL_CONFIRMED": (("brokerage_omnibus_account_id", "DEBIT"), ("settlement_pending_account_id", "CREDIT")),
    "WITHDRAWAL_REJECTED": (("settled_cash_account_id", "DEBIT"), ("settlement_pending_account_id", "CREDIT")),
}


def _yes(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _agrees(stored: Column, terms: tuple[str, ...]) -> Column:
    """Whether the event repeats all terms of the stored row; ids may differ in case."""
    value = lambda t: F.lower(stored[t]) if t.endswith("_id") else stored[t]
    return reduce(lambda a, b: a & b, [_yes(value(t) == F.col(t)) for t in terms])


def _by_type(pick, types=OWN_LEGS) -> Column:
    """``pick(event type)`` of each row's own event type, null for other types."""
    return reduce(lambda rest, t: F.when(F.col("event_type") == t, pick(t)).otherwise(rest), types, F.lit(None))


def subject() -> Column:
    """The order, withdrawal or deposit that an event is about."""
    other = F.when(F.col("event_type") == "VA_CREDITED", F.concat(F.lit("e"), "event_id")).otherwise(F.concat(F.lit("w"), "withdrawal_id"))
    return F.when(F.col("command_kind") == "ORDER", F.concat(F.lit("o"), "reference_id")).otherwise(other)


def funded_outcomes(prepared: DataFrame, dedupe_fills: bool = False) -> DataFrame:
    """The outcome of each command with its prior state.

    ``_void`` marks the commands taken to be refused for their amount. Returns
    the outcome with ``_rid``, its :func:`subject` as ``_own``, ``_void``, whether
    it is ``certain``, whether it is an ``overfill``, and the legs it would like to
    post as ``attempt``.
    """
    et = F.col("event_type")
    is_order, is_callback = F.col("command_kind") == "ORDER", et.isin(*CALLBACKS)
    shared = prepared.where(is_callback).groupBy("_pkey").agg(F.countDistinct("withdrawal_id").alias("_uses")).where("_uses > 1")
    x = prepared.withColumn("_own", subject()).join(shared, "_pkey", "left")
    before = Window.partitionBy("_own").orderBy(*FEED_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda condition, value: F.first(F.when(condition, value), ignorenulls=True).over(before)

    # What the ledger says about the key, whatever the feed holds.
    reference = F.when(is_order, F.col("reference_id")).when(et == "VA_CREDITED", F.col("event_id")).otherwise(F.col("withdrawal_id"))
    same = F.col("_key.event_type").eqNullSafe(et) & F.col("_key.reference_id").eqNullSafe(reference)
    x = x.withColumns({"_reference": reference, "_taken": F.when(F.col("_key").isNotNull(), F.when(same, "DUPLICATE").otherwise("COLLISION"))})
    x = _with_accounts(x, _by_type(lambda t: F.col(OWN_LEGS[t][0][0])), _by_type(lambda t: F.col(OWN_LEGS[t][1][0])), F.col("_accts"))
    valid = F.col("_problem").isNull() & ~_yes(F.col("_taken") == "COLLISION")
    sound = valid & ~F.col("_void")

    # The order or withdrawal that the event finds.
    fresh = {"state": F.lit("HOLD"), "filled_amount": F.lit(0), "updated_at": F.col("record_time"), "unsettled_cash_sales_account_id": F.lit(None)}
    new_order = F.struct(*[fresh.get(k, F.col(k) if k in prepared.columns else F.lit(None)).alias(k) for k in ORDER_STRUCT.fieldNames()]).cast(ORDER_STRUCT)
    fresh = {"id": F.col("withdrawal_id"), "status": F.lit("PENDING"), "pending_since": F.col("record_time"), "updated_at": F.col("record_time")}
    new_withdrawal = F.struct(*[fresh.get(k, F.col(k) if k in prepared.columns else F.lit(None)).alias(k) for k in WITHDRAWAL_STRUCT.fieldNames()]).cast(WITHDRAWAL_STRUCT)
    requests = (et == "WITHDRAWAL_REQUESTED") & F.col("_wd").isNull() & sound
    x = x.withColumns({"_new_order": new_order, "_new_wd": new_withdrawal, "_requests": requests, "_creates": (et == "ORDER_CREATED") & F.col("_order").isNull() & sound})
    x = x.withColumns({
        "_o": F.coalesce("_order", earlier(F.col("_creates"), F.col("_new_order"))),
        "_w": F.coalesce("_wd", earlier(F.col("_requests"), F.col("_new_wd"))),
        "_known": F.concat(F.coalesce("_accts", F.array()), F.coalesce(earlier(F.col("_requests"), F.col("_accts")), F.array())),
    })
    # A callback posts to the accounts of its withdrawal.
    ids = [F.when(is_callback, _by_type(lambda t, i=i: F.col("_w")[OWN_LEGS[t][i][0]], CALLBACKS)).otherwise(F.col(("_first", "_second")[i])) for i in (0, 1)]
    x = _with_accounts(x, *ids, F.col("_known"))

    # How far the order is filled, and what ends it.
    o, w = F.col("_o"), F.col("_w")
    fill, filled, held = F.col("fill_amount"), F.col("_filled"), o["held_amount"]
    own_order = is_order & o.isNotNull() & _agrees(o, ORDER_TERMS)
    good_fill = (et == "ORDER_FILL") & _yes(fill > 0) & F.col("fill_id").isNotNull()
    x = x.withColumns({"_mine": own_order, "_counts": sound & ((own_order & good_fill) | (et == "VA_CREDITED"))})
    again = F.count(F.when(F.col("_counts"), 1)).over(Window.partitionBy("_own", "fill_id").orderBy(*FEED_ORDER).rowsBetween(Window.unboundedPreceding, -1)) > 0
    x = x.withColumn("_again", et.isin("ORDER_FILL", "VA_CREDITED") & again)
    repeats = F.col("_again") | _yes(F.col("_taken") == "DUPLICATE")
    adds = F.col("_counts") & is_order & (~repeats if dedupe_fills else F.lit(True))
    x = x.withColumn("_adds", adds)
    x = x.withColumn("_filled", (o["filled_amount"] + F.coalesce(F.sum(F.when(F.col("_adds"), fill)).over(before), F.lit(0))).cast(MONEY))
    left = held - filled
    released = et.isin("ORDER_CANCELLED", "ORDER_REJECTED")
    fits = F.col("release_amount").isNull() | (F.col("release_amount") == left)
    closes = (F.col("_adds") & (fill == left)) | (released & F.col("_mine") & ((left <= 0) | (fits & sound)))
    x = x.withColumn("_closes", closes)
    settles = is_callback & (w["status"] == "PENDING") & sound
    x = x.withColumns({
        "_ended": earlier(F.col("_closes"), F.lit(True)),
        "_status": F.coalesce(earlier(settles, _by_type(lambda t: F.lit(CALLBACKS[t]), CALLBACKS)), w["status"]),
    })
    return _decided(x, valid, repeats, left, fits, dedupe_fills)


def _with_accounts(x: DataFrame, first: Column, second: Column, known: Column) -> DataFrame:
    """Add the accounts of both legs and the first ``_problem`` with them, in leg order."""
    status = lambda account: F.get(F.filter(known, lambda a: a["id"] == F.col(account)), F.lit(0))["status"]
    problem = lambda account: F.when(status(account).isNull(), "ACCOUNT_NOT_FOUND").when(status(account) == "CLOSED", "ACCOUNT_CLOSED")
    x = x.withColumns({"_first": first, "_second": second}).withColumns({"_p1": problem("_first"), "_p2": problem("_second")})
    return x.withColumns({"_problem": F.coalesce("_p1", "_p2"), "_bad_account": F.when(F.col("_p1").isNotNull(), F.col("_first")).when(F.col("_p2").isNotNull(), F.col("_second"))})


def _decided(x: DataFrame, valid: Column, repeats: Column, left: Column, fits: Column, dedupe_fills: bool) -> DataFrame:
    et, o, w = F.col("event_type"), F.col("_o"), F.col("_w")
    is_order, is_fill, is_callback = F.col("command_kind") == "ORDER", et == "ORDER_FILL", et.isin(*CALLBACKS)
    is_open = o["state"].isin(*OPEN_ORDER_STATES) & F.col("_ended").isNull()
    untouched = is_open & (o["state"] == "HOLD") & (F.col("_filled") == 0) & _agrees(o, ("held_amount",))
    done = _by_type(lambda t: F.lit(CALLBACKS[t]), CALLBACKS)
    # The first that applies; POST hands the event to the posting rules.
    verdict = (
        F.when((et == "ORDER_CREATED") & o.isNotNull(), F.when(F.col("_mine") & untouched, "NO_OP").otherwise("INVALID_STATE_TRANSITION"))
        .when((et == "ORDER_CREATED") | (et == "VA_CREDITED"), "POST")
        .when(is_order & o.isNull(), "INVALID_STATE_TRANSITION")
        .when(is_order & ~F.col("_mine"), "ORDER_OWNERSHIP_MISMATCH")
        .when(is_fill & ~(_yes(F.col("fill_amount") > 0) & F.col("fill_id").isNotNull()), "INVALID_ORDER_EVENT")
        .when(is_fill & ~is_open, "INVALID_STATE_TRANSITION")
        .when(is_fill & (F.col("fill_amount") > left), "INVALID_ORDER_EVENT")
        .when(is_fill, "POST")
        .when(is_order & ~is_open, "NO_OP")
        .when(is_order & (left <= 0), "CLOSE")
        .when(is_order & ~fits, "INVALID_ORDER_EVENT")
        .when(is_order, "POST")
        .when(w.isNull(), F.when(is_callback, "WITHDRAWAL_NOT_FOUND").otherwise("POST"))
        .when(~is_callback & ~_agrees(w, WITHDRAWAL_TERMS), "INVALID_CASH_MOVEMENT_EVENT")
        .when(is_callback & (F.col("_status") == done), "NO_OP")
        .when(F.col("_status") != "PENDING", "INVALID_WITHDRAWAL_STATE")
        .when(is_callback, "POST")
        .otherwise("NO_OP")
    )
    x = x.withColumn("_verdict", verdict)
    post, void = F.col("_verdict") == "POST", F.col("_void")
    # A request is checked for funds before anything else about its posting.
    is_request = et == "WITHDRAWAL_REQUESTED"
    broke = void & (is_request | (valid & ~repeats))
    status = (
        F.when(post, F.when(broke | ~valid, "REJECTED").when(repeats, "DUPLICATE").otherwise("APPLIED"))
        .when(F.col("_verdict") == "CLOSE", "APPLIED").when(F.col("_verdict") == "NO_OP", "NO_OP").otherwise("REJECTED")
    )
    reason = F.when(post & broke, "INSUFFICIENT_FUNDS").when(post, F.coalesce("_problem", F.when(F.col("_taken") == "COLLISION", "IDEMPOTENCY_COLLISION"))).when(~F.col("_verdict").isin("CLOSE", "NO_OP"), F.col("_verdict"))
    x = x.withColumns({"status": status, "reason": reason})
    accepted, applied = F.col("status").isin("APPLIED", "DUPLICATE"), post & (F.col("status") == "APPLIED")

    amount = (
        F.when(et == "ORDER_CREATED", F.col("held_amount")).when(is_fill, F.col("fill_amount")).when(is_order, left)
        .when(is_callback, w["amount"]).otherwise(F.col("amount")).cast(MONEY)
    )
    currency = F.when(is_callback, w["currency"]).otherwise(F.col("currency"))
    leg = lambda i: F.struct(F.lit(i), F.col(("_first", "_second")[i]), _by_type(lambda t: F.lit(OWN_LEGS[t][i][1])), amount, currency).cast(LEG_STRUCT)
    total = (F.col("_filled") + F.col("fill_amount")).cast(MONEY)
    now = F.col("record_time")
    after_fill = o.withField("state", F.when(total == o["held_amount"], "FILLED").otherwise("PARTIALLY_FILLED")).withField("filled_amount", total).withField("updated_at", now)
    end = F.when((et == "ORDER_REJECTED") & (F.col("_filled") == 0), "REJECTED").otherwise("CANCELLED")
    after_end = o.withField("state", end).withField("filled_amount", F.col("_filled")).withField("updated_at", now)
    # The order's own row may have been filled since; what it says otherwise holds.
    order_after = F.when(is_order & accepted, F.when(et == "ORDER_CREATED", F.col("_new_order")).when(is_fill, F.when(~repeats if dedupe_fills else F.lit(True), after_fill)).otherwise(after_end))
    withdrawal_after = F.when(accepted & is_callback, w.withField("status", done).withField("updated_at", now)).when(accepted & (et == "WITHDRAWAL_REQUESTED"), F.col("_new_wd"))
    made = {
        "idempotency_key": F.col("_pkey"),
        "entry_group_id": F.when(post & accepted, F.coalesce("_key.entry_group_id", name_uuid(F.col("_pkey")))),
        "posting_reference_id": F.when(applied, F.col("_reference")),
        "breach_account_id": F.when(post & ~broke, F.col("_bad_account")),
        "shortfall": F.lit(None),
        "legs": F.when(applied, F.array(leg(0), leg(1))),
        "order_after": order_after,
        "withdrawal_after": withdrawal_after,
    }
    overfill = is_fill & F.col("_mine") & valid & is_open & (F.col("fill_amount") > left)
    attempt = F.when(post & (is_request | (valid & ~repeats)), F.array(leg(0), leg(1)))
    return x.select(
        "_rid", "_own", "_void", F.col("_uses").isNull().alias("certain"), _yes(overfill).alias("overfill"), attempt.alias("attempt"),
        *[made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in OUTCOME],
    )


def standing(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """``(account_id, _floored, balance)``: whether an account has a floor, and its snapshot balance."""
    floored = accounts.where(F.col("type").isin(*FLOORED_TYPES)).select(F.col("id").alias("account_id"), F.lit(True).alias("_floored"))
    return floored.join(balances.select("account_id", "balance").hint("merge"), "account_id", "full_outer")


def shortfalls(decided: DataFrame, known: DataFrame) -> DataFrame:
    """The commands that lack funds on the accounts ``known`` (see :func:`standing`).

    Returns ``_rid``, ``_own`` and ``_void`` as they came, and as ``short`` the account
    and how much is missing. Every balance is the snapshot plus the running sum of the
    applied legs before. No floored account may end a leg below 0, except by deposits.
    """
    leg = F.col("leg")
    change = lambda x: signed_amount(x["direction"], x["amount"])
    legs = decided.where("attempt IS NOT NULL").select(
        "_rid", "_own", "_void", "event_type", *FEED_ORDER, (F.col("status") == "APPLIED").alias("_applied"), F.col("attempt")[0].alias("_one"), F.explode("attempt").alias("leg")
    )
    # What a refused posting would have moved on the account up to this leg.
    twice = (leg["leg_no"] == 1) & (F.col("_one")["account_id"] == leg["account_id"])
    own = change(leg) + F.when(twice, change(F.col("_one"))).otherwise(F.lit(0))
    legs = legs.select(
        "_rid", "_own", "_void", "event_type", *FEED_ORDER, leg["leg_no"].alias("leg_no"), leg["account_id"].alias("account_id"),
        F.when(F.col("_applied"), change(leg)).otherwise(F.lit(0)).cast(MONEY).alias("_change"),
        F.when(F.col("_applied"), F.lit(0)).otherwise(own).cast(MONEY).alias("_wanted"),
    )
    # A request asks for the balance first, whatever the account is.
    asks = (F.col("event_type") == "WITHDRAWAL_REQUESTED") & (F.col("leg_no") == 1)
    run = running_sum(legs, "account_id", [*FEED_ORDER, "leg_no"], "_change", "_run", facts=known).where(F.col("_floored") | asks)
    after = F.coalesce("balance", F.lit(0)) + F.col("_run") + F.col("_wanted")
    low = run.withColumn("_after", after).where((F.col("_after") < 0) & (F.col("event_type") != "VA_CREDITED"))
    return low.groupBy("_rid", "_own", "_void").agg(F.min_by(F.struct("account_id", (-F.col("_after")).cast(MONEY).alias("missing")), F.when(asks, -1).otherwise(F.col("leg_no"))).alias("short"))
