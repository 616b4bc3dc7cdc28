"""Order and cash lifecycles: the mixed event feed applied in order.

Orders and withdrawals compete for the same settled cash, so a refusal can
change everything that follows it, and the commands of a group are applied as
an ordered fold. That takes one task per group. A group too large for it, such
as that of a customer with a tenth of the feed, is decided in parallel
(:mod:`ledgerloom.operators.funded`): in rounds, each of which takes the
refusals of the one before for given, until nothing changes.

In the fold, each command is decided against the state
its group has reached: balances, accepted idempotency keys, orders and
withdrawals. The stored rows that a group can touch come before its commands,
once each, so the fold never reads a table and commands move only once. For
the parallel rounds they are attached to each command instead.

Fold groups are connected components: a command joins its customer, the
owners of floored accounts it names, its order, withdrawal, callback and
event ids, and a stored order or withdrawal joins its own owner. Commands
that could influence each other therefore always share a group, even when
an event names another customer's accounts.

Decisions follow the ledger's rules:

* ORDER_CREATED reserves the held amount (DEBIT reserved, CREDIT settled)
  and opens the order in HOLD; an identical repeat of an unfilled HOLD is a
  no-op, any other repeat an invalid transition.
* ORDER_FILL checks ownership, the fill's own fields, the state and the
  remaining hold, then moves the fill from reserved to unsettled buys. A
  repeated fill id posts nothing but still adds to the filled amount, as
  the ledger does; ``dedupe_fills=True`` makes it a pure duplicate.
* ORDER_CANCELLED and ORDER_REJECTED release held minus filled back to
  settled cash; a reject after a partial fill ends CANCELLED; a terminal
  order makes them no-ops.
* VA_CREDITED adds to settled cash once per event id, whatever the balances.
* WITHDRAWAL_REQUESTED moves the amount to pending when settled cash covers
  it; confirmations pay out to the omnibus account, rejections return it.

Every posting then passes the posting rules: accounts exist and are
ACTIVE, the key is new (a repeat with the same type and reference is a
DUPLICATE, anything else a collision), and no floored account goes below 0
after any leg.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import linked_components, local_stars
from ledgerloom.operators.fold import MOST_FOLDED, ROUNDS, Folder, ordered_fold
from ledgerloom.operators.funded import FEED_ORDER, funded_outcomes, shortfalls, standing, subject
from ledgerloom.operators.outcomes import ORDER_KEYS, ORDER_TERMS, OUTCOME, WITHDRAWAL_KEYS, WITHDRAWAL_TERMS
from ledgerloom.operators.posting import _group_uuid
from ledgerloom.functions import signed_amount
from ledgerloom.schemas import FLOORED_TYPES
from ledgerloom.session import ensure_checkpoint_dir, run_dir
from ledgerloom.sources.sinks import materialize

ACCOUNT_FIELDS = (
    "settled_cash_account_id", "reserved_cash_account_id", "unsettled_cash_buys_account_id",
    "settlement_pending_account_id", "brokerage_omnibus_account_id",
)
def posting_key() -> F.Column:
    """The idempotency key each event's posting would use."""
    et, ref = F.col("event_type"), F.col("reference_id")
    return (
        F.when(et == "VA_CREDITED", F.concat(F.lit("VA_CREDITED-"), F.col("event_id")))
        .when(et == "ORDER_CREATED", F.concat(F.lit("ORDER_CREATED-"), ref, F.lit("-v1")))
        .when(et == "ORDER_FILL", F.concat(F.lit("ORDER_FILL-"), ref, F.lit("-"), F.col("fill_id")))
        .when(et.isin("ORDER_CANCELLED", "ORDER_REJECTED"), F.concat(et, F.lit("-"), ref, F.lit("-v1")))
        .when(et == "WITHDRAWAL_REQUESTED", F.concat(F.lit("WITHDRAWAL_REQUESTED-"), F.col("withdrawal_id")))
        .when(et.isin("WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED"), F.concat(et, F.lit("-"), F.col("callback_id")))
    )


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written down, so that Spark knows its true size when it plans a join."""
    return materialize(df.sparkSession, df, run_dir(df.sparkSession, "replay-parts"))


def _with_key(commands: DataFrame) -> DataFrame:
    """Add ``_pkey``, the key of each command's posting, and its place in the feed as ``_rid``."""
    own = posting_key()
    if "posting_legs" in commands.columns:
        own = F.when(F.col("command_kind") == "POSTING", F.col("idempotency_key")).otherwise(own)
    return commands.withColumns({"_pkey": own, "_rid": F.concat_ws("|", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))})


def _named_accounts(commands: DataFrame) -> Column:
    """The accounts that a command names itself."""
    named = F.array(*[F.col(a) for a in ACCOUNT_FIELDS])
    if "posting_legs" in commands.columns:
        named = F.concat(named, F.coalesce("posting_legs.account_id", F.array().cast("array<string>")))
    return named


def _account_rows(ids: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """``ids`` with status, type and snapshot balance (``opening``) of the accounts there are."""
    found = ids.join(accounts.select("id", "status", "type").hint("merge"), "id")
    return found.join(balances.select(F.col("account_id").alias("id"), F.col("balance").alias("opening")).hint("merge"), "id", "left")


def _prior_rows(commands: DataFrame, by: str, postings: DataFrame, orders: DataFrame, withdrawals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored keys, orders and withdrawals that the commands of each ``by`` name, once each.

    The stored tables grow with the ledger, so they are merged and never sent to every task.
    Most keys are new, so repeats are dropped from what was found and not from all that is named.
    """
    found = lambda rows, key, stored: rows.where(F.col(key).isNotNull()).select(by, key).join(stored.hint("merge"), key).distinct()
    k = postings.select(F.col("idempotency_key").alias("_pkey"), F.struct("event_type", "reference_id", "entry_group_id").alias("_key"))
    o = orders.select("reference_id", F.struct(*[F.col(k) for k in ORDER_KEYS]).alias("_order"))
    w = withdrawals.select(F.col("id").alias("withdrawal_id"), F.struct(*[F.col(k) for k in WITHDRAWAL_KEYS]).alias("_wd"))
    return (
        found(commands, "_pkey", k),
        found(commands.where("command_kind = 'ORDER'"), "reference_id", o),
        found(commands.where(F.col("event_type").startswith("WITHDRAWAL_")), "withdrawal_id", w),
    )


def _touched_accounts(commands: DataFrame, by: str, withdrawals: DataFrame) -> DataFrame:
    """``(by, id)``: the accounts that the commands of each ``by`` may post to, those of the stored ``withdrawals`` they name included."""
    theirs = F.array("_wd.settled_cash_account_id", "_wd.settlement_pending_account_id", "_wd.brokerage_omnibus_account_id")
    ids = commands.select(by, F.explode(_named_accounts(commands)).alias("id")).unionByName(withdrawals.select(by, F.explode(theirs).alias("id")))
    return ids.where("id IS NOT NULL").distinct()


def attach_prior_state(
    commands: DataFrame, accounts: DataFrame, balances: DataFrame, postings: DataFrame, orders: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Attach to each command the stored rows it can touch.

    ``_order`` and ``_wd`` are the stored order and withdrawal it names,
    ``_key`` the stored posting of its key, and ``_accts`` every account it
    may post to (its own account fields and its stored withdrawal's) with
    status, type and snapshot balance.
    """
    c = _with_key(commands)
    keys, named_orders, named_withdrawals = _prior_rows(c, "_rid", postings, orders, withdrawals)
    touched = _touched_accounts(c, "_rid", named_withdrawals)
    # Many commands name the same few accounts.
    known = _stored(_account_rows(touched.select("id").distinct(), accounts, balances))
    per = touched.join(known, "id", "left").groupBy("_rid").agg(F.collect_list(F.struct("id", "status", "type", "opening")).alias("_accts"))
    for found, column in ((keys, "_key"), (named_orders, "_order"), (named_withdrawals, "_wd")):
        c = c.join(found.select("_rid", column).hint("merge"), "_rid", "left")
    return c.join(per.hint("merge"), "_rid", "left")


def lifecycle_groups(
    commands: DataFrame, accounts: DataFrame, touched: DataFrame, orders: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """``(_who, _group)`` of the customers who share a fold group with others (see module notes).

    The graph is first reduced to customers: the accounts, orders and
    withdrawals that a customer's commands name link them to their owners, and
    an order, withdrawal, callback or event id links the customers of all
    commands naming it. Normally these links are a tiny set; every other
    customer is a group of its own.
    """
    floored = accounts.where(F.col("type").isin(*FLOORED_TYPES)).select("id", F.col("customer_id").alias("b"))
    owners = [
        touched.join(floored.hint("merge"), "id").select(F.col("_who").alias("a"), "b"),
        orders.select(F.col("_who").alias("a"), F.col("_order.customer_id").alias("b")),
        withdrawals.select(F.col("_who").alias("a"), F.col("_wd.customer_id").alias("b")),
    ]
    ids = [("o:", F.when(F.col("command_kind") == "ORDER", F.col("reference_id"))), ("w:", F.col("withdrawal_id")),
           ("b:", F.col("callback_id")), ("e:", F.when(F.col("event_type") == "VA_CREDITED", F.col("event_id")))]
    if "posting_legs" in commands.columns:
        ids.append(("k:", F.col("_pkey")))
    edges = F.array_compact(F.array(*[F.concat(F.lit(prefix), v) for prefix, v in ids]))
    named = commands.select(F.explode(edges).alias("edge"), "_who")
    shared = _stored(named.groupBy("edge").agg(F.min("_who").alias("b"), F.max("_who").alias("_last")).where("b <> _last").select("edge", "b"))
    links = reduce(DataFrame.unionByName, [named.join(shared, "edge").select(F.col("_who").alias("a"), "b"), *owners]).where("a <> b").distinct()
    return _stored(linked_components(local_stars(links)).select(F.col("node").alias("_who"), F.col("component").alias("_group")))


ZERO = Decimal(0)
# The kind of the rows that bring a group its stored state.
PRIOR = "PRIOR"


def _agrees(stored: dict, event: dict, terms: tuple[str, ...]) -> bool:
    """Whether all stored terms are known and equal the event's; ids may differ in case."""
    known = [stored[t].lower() if t.endswith("_id") and stored[t] else stored[t] for t in terms]
    return None not in known and known == [event[t] for t in terms]


class LifecycleFolder(Folder):
    """State of one fold group and the rules that move it."""

    def __init__(self, dedupe_fills: bool = False):
        self.dedupe_fills = dedupe_fills

    def start(self, key, row):
        self.balances: dict[str, Decimal] = {}
        self.accounts: dict[str, tuple] = {}
        self.keys: dict[str, tuple] = {}
        self.orders: dict[str, dict] = {}
        self.withdrawals: dict[str, dict] = {}

    # prior state ------------------------------------------------------------
    def _take_up(self, row):
        for a in row["_accts"] or []:
            if a["id"] not in self.accounts:
                self.accounts[a["id"]] = (a["status"], a["type"])
                self.balances[a["id"]] = a["opening"] if a["opening"] is not None else ZERO
        k = row["_pkey"]
        if row["_key"] and k not in self.keys:
            s = row["_key"]
            self.keys[k] = (s["event_type"], s["reference_id"], s["entry_group_id"])
        if row["_order"] and row["reference_id"] not in self.orders:
            self.orders[row["reference_id"]] = dict(row["_order"])
        if row["_wd"] and row["withdrawal_id"] not in self.withdrawals:
            self.withdrawals[row["withdrawal_id"]] = dict(row["_wd"])

    # posting rules ----------------------------------------------------------
    def _post(self, key, event_type, reference_id, legs, currency, floors=FLOORED_TYPES):
        """Apply a posting all-or-nothing. Returns (status, reason, group, legs, breach, shortfall).

        No account of a type in ``floors`` may end a leg below 0.
        """
        for acct, _, _ in legs:
            info = self.accounts.get(acct)
            if info is None or info[0] is None:
                return "REJECTED", "ACCOUNT_NOT_FOUND", None, None, acct, None
            if info[0] == "CLOSED":
                return "REJECTED", "ACCOUNT_CLOSED", None, None, acct, None
        seen = self.keys.get(key)
        if seen is not None:
            if seen[0] == event_type and seen[1] == reference_id:
                return "DUPLICATE", None, seen[2], None, None, None
            return "REJECTED", "IDEMPOTENCY_COLLISION", None, None, None, None
        trial: dict[str, Decimal] = {}
        for acct, direction, amount in legs:
            bal = trial.get(acct, self.balances.get(acct, ZERO))
            bal = bal + amount if direction == "DEBIT" else bal - amount
            trial[acct] = bal
            if self.accounts[acct][1] in floors and bal < 0:
                return "REJECTED", "INSUFFICIENT_FUNDS", None, None, acct, -bal
        self.balances.update(trial)
        group = _group_uuid(key)
        self.keys[key] = (event_type, reference_id, group)
        out = [{"leg_no": i, "account_id": a, "direction": d, "amount": m, "currency": currency} for i, (a, d, m) in enumerate(legs)]
        self.last_reference = reference_id
        return "APPLIED", None, group, out, None, None

    # events -----------------------------------------------------------------
    def step(self, row):
        self._take_up(row)
        if row["command_kind"] == PRIOR:
            return None
        out = {k: row.get(k) for k in ("topic", "partition", "offset", "record_time", "customer_id", "event_type", "command_kind")}
        out.update(status=None, reason=None, idempotency_key=row["_pkey"], entry_group_id=None, posting_reference_id=None, breach_account_id=None,
                   shortfall=None, legs=None, order_after=None, withdrawal_after=None)
        et = row["event_type"]
        if row["command_kind"] == "POSTING":
            self._command(row, out)
        elif row["command_kind"] == "ORDER":
            self._order(row, out)
        elif et == "VA_CREDITED":
            self._posted(out, self._post(row["_pkey"], et, row["event_id"], [
                (row["settled_cash_account_id"], "DEBIT", row["amount"]),
                (row["brokerage_omnibus_account_id"], "CREDIT", row["amount"])], row["currency"], floors=()))
        elif et == "WITHDRAWAL_REQUESTED":
            self._request(row, out)
        else:
            self._callback(row, out)
        return out

    def _posted(self, out, result):
        status, reason, group, legs, breach, shortfall = result
        out.update(status=status, reason=reason, entry_group_id=group, legs=legs, breach_account_id=breach, shortfall=shortfall)
        if status == "APPLIED":
            out["posting_reference_id"] = self.last_reference
        return status in ("APPLIED", "DUPLICATE")

    def _command(self, row, out):
        """A balanced posting that was checked before, but for its key and the funds."""
        if row["refused"] is not None:
            return self._refuse(out, row["refused"])
        legs = row["posting_legs"]
        self._posted(out, self._post(row["_pkey"], row["event_type"], row["reference_id"], [(x["account_id"], x["direction"], x["amount"]) for x in legs], None))
        for made, asked in zip(out["legs"] or [], legs):
            made["currency"] = asked["currency"]
        return None

    @staticmethod
    def _refuse(out, reason):
        out.update(status="REJECTED", reason=reason)

    def _order(self, row, out):
        ref, et, now = row["reference_id"], row["event_type"], row["record_time"]
        cur = self.orders.get(ref)
        if cur is None and et != "ORDER_CREATED":
            return self._refuse(out, "INVALID_STATE_TRANSITION")
        if et == "ORDER_CREATED":
            if cur is not None:
                same = _agrees(cur, row, (*ORDER_TERMS, "held_amount")) and (cur["state"], cur["filled_amount"]) == ("HOLD", 0)
                if same:
                    out.update(status="NO_OP")
                    return None
                return self._refuse(out, "INVALID_STATE_TRANSITION")
            ok = self._posted(out, self._post(row["_pkey"], et, ref, [
                (row["reserved_cash_account_id"], "DEBIT", row["held_amount"]),
                (row["settled_cash_account_id"], "CREDIT", row["held_amount"])], row["currency"]))
            if ok:
                order = {
                    "reference_id": ref, "state": "HOLD", "held_amount": row["held_amount"], "filled_amount": ZERO,
                    "currency": row["currency"], "updated_at": now, "customer_id": row["customer_id"],
                    "settled_cash_account_id": row["settled_cash_account_id"], "reserved_cash_account_id": row["reserved_cash_account_id"],
                    "unsettled_cash_buys_account_id": row["unsettled_cash_buys_account_id"], "unsettled_cash_sales_account_id": None,
                }
                self.orders[ref] = order
                out["order_after"] = dict(order)
            return None
        if not _agrees(cur, row, ORDER_TERMS):
            return self._refuse(out, "ORDER_OWNERSHIP_MISMATCH")
        if et == "ORDER_FILL":
            if row["fill_amount"] is None or row["fill_amount"] <= 0 or row["fill_id"] is None:
                return self._refuse(out, "INVALID_ORDER_EVENT")
            if cur["state"] not in ("HOLD", "PARTIALLY_FILLED"):
                return self._refuse(out, "INVALID_STATE_TRANSITION")
            filled = cur["filled_amount"] + row["fill_amount"]
            if filled > cur["held_amount"]:
                return self._refuse(out, "INVALID_ORDER_EVENT")
            ok = self._posted(out, self._post(row["_pkey"], et, ref, [
                (row["reserved_cash_account_id"], "CREDIT", row["fill_amount"]),
                (row["unsettled_cash_buys_account_id"], "DEBIT", row["fill_amount"])], row["currency"]))
            if not ok or (out["status"] == "DUPLICATE" and self.dedupe_fills):
                return None
            nxt = dict(cur, state="FILLED" if filled == cur["held_amount"] else "PARTIALLY_FILLED", filled_amount=filled, updated_at=row["record_time"])
            self.orders[ref] = nxt
            out["order_after"] = dict(nxt)
            return None
        if cur["state"] in ("CANCELLED", "REJECTED", "FILLED"):
            out.update(status="NO_OP")
            return None
        remaining = cur["held_amount"] - cur["filled_amount"]
        target = "REJECTED" if et == "ORDER_REJECTED" and cur["filled_amount"] == 0 else "CANCELLED"
        if remaining > 0:
            if row["release_amount"] is not None and row["release_amount"] != remaining:
                return self._refuse(out, "INVALID_ORDER_EVENT")
            ok = self._posted(out, self._post(row["_pkey"], et, ref, [
                (row["settled_cash_account_id"], "DEBIT", remaining),
                (row["reserved_cash_account_id"], "CREDIT", remaining)], row["currency"]))
            if not ok:
                return None
        else:
            out.update(status="APPLIED")
        nxt = dict(cur, state=target, updated_at=row["record_time"])
        self.orders[ref] = nxt
        out["order_after"] = dict(nxt)
        return None

    def _request(self, row, out):
        wid = row["withdrawal_id"]
        cur = self.withdrawals.get(wid)
        if cur is not None:
            if not _agrees(cur, row, WITHDRAWAL_TERMS):
                return self._refuse(out, "INVALID_CASH_MOVEMENT_EVENT")
            if cur["status"] != "PENDING":
                return self._refuse(out, "INVALID_WITHDRAWAL_STATE")
            out.update(status="NO_OP")
            return None
        settled = row["settled_cash_account_id"]
        if self.balances.get(settled, ZERO) < row["amount"]:
            out.update(status="REJECTED", reason="INSUFFICIENT_FUNDS", breach_account_id=settled,
                       shortfall=row["amount"] - self.balances.get(settled, ZERO))
            return None
        ok = self._posted(out, self._post(row["_pkey"], "WITHDRAWAL_REQUESTED", wid, [
            (row["settlement_pending_account_id"], "DEBIT", row["amount"]),
            (settled, "CREDIT", row["amount"])], row["currency"]))
        if ok:
            w = {
                "id": wid, "customer_id": row["customer_id"], "settled_cash_account_id": settled,
                "settlement_pending_account_id": row["settlement_pending_account_id"],
                "brokerage_omnibus_account_id": row["brokerage_omnibus_account_id"], "amount": row["amount"],
                "currency": row["currency"], "status": "PENDING", "pending_since": row["record_time"], "updated_at": row["record_time"],
            }
            self.withdrawals[wid] = w
            out["withdrawal_after"] = dict(w)
        return None

    def _callback(self, row, out):
        et, wid = row["event_type"], row["withdrawal_id"]
        cur = self.withdrawals.get(wid)
        if cur is None:
            return self._refuse(out, "WITHDRAWAL_NOT_FOUND")
        done = "CONFIRMED" if et == "WITHDRAWAL_CONFIRMED" else "REJECTED"
        if cur["status"] == done:
            out.update(status="NO_OP")
            return None
        if cur["status"] != "PENDING":
            return self._refuse(out, "INVALID_WITHDRAWAL_STATE")
        if et == "WITHDRAWAL_CONFIRMED":
            legs = [(cur["brokerage_omnibus_account_id"], "DEBIT", cur["amount"]), (cur["settlement_pending_account_id"], "CREDIT", cur["amount"])]
        else:
            legs = [(cur["settled_cash_account_id"], "DEBIT", cur["amount"]), (cur["settlement_pending_account_id"], "CREDIT", cur["amount"])]
        ok = self._posted(out, self._post(row["_pkey"], et, wid, legs, cur["currency"]))
        if ok:
            nxt = dict(cur, status=done, updated_at=row["record_time"])
            self.withdrawals[wid] = nxt
            out["withdrawal_after"] = dict(nxt)
        return None


FOLD_COLUMNS = [
    "topic", "partition", "offset", "record_time", "customer_id", "event_type", "command_kind", "event_id", "reference_id",
    "settled_cash_account_id", "reserved_cash_account_id", "unsettled_cash_buys_account_id", "settlement_pending_account_id",
    "brokerage_omnibus_account_id", "withdrawal_id", "callback_id", "fill_id", "amount", "held_amount", "fill_amount",
    "release_amount", "currency", "_pkey", "_key", "_order", "_wd", "_accts",
]


def replay(
    commands: DataFrame, accounts: DataFrame, balances: DataFrame, postings: DataFrame, orders: DataFrame,
    withdrawals: DataFrame, dedupe_fills: bool = False,
) -> DataFrame:
    """One outcome per command, with the legs it posted and the order or withdrawal row it left."""
    ensure_checkpoint_dir(commands.sparkSession)
    columns = commands.columns
    c = _with_key(commands).withColumn("_who", F.coalesce("customer_id", F.concat(F.lit("r"), "_rid"))).checkpoint()
    prior = [_stored(rows) for rows in _prior_rows(c, "_who", postings, orders, withdrawals)]
    touched = _stored(_touched_accounts(c, "_who", prior[2]))
    groups = lifecycle_groups(c, accounts, touched, *prior[1:])
    grouped = lambda rows: rows.join(groups, "_who", "left").withColumn("_fold_key", F.coalesce("_group", "_who")).drop("_group", "_who")
    placed = grouped(c)
    state = [*map(grouped, prior), _account_state(grouped(touched).distinct(), accounts, balances)]
    fold = lambda rows, known: _fold_groups(rows, known, dedupe_fills)
    # One row for at least as many commands as a task may fold.
    large = F.broadcast(placed.groupBy("_fold_key").count().where(F.col("count") > MOST_FOLDED).select("_fold_key").checkpoint())
    if "posting_legs" in columns or large.isEmpty():
        return fold(placed, state)

    # Groups share neither money nor ids, so each can be decided in its own way.
    chosen = placed.join(large, "_fold_key", "left_semi").select("_fold_key", *columns)
    hot = attach_prior_state(chosen, accounts, balances, postings, orders, withdrawals).checkpoint()
    own = _stored(hot.select(F.explode("_accts").alias("_a")).select("_a.*").distinct())
    decided = settle_refusals(hot, own, own.where("opening IS NOT NULL").select(F.col("id").alias("account_id"), F.col("opening").alias("balance")), dedupe_fills)
    late = open_commands(decided, hot)
    early = decided.join(late, "_rid", "left_anti").select(*OUTCOME.fieldNames())
    small = lambda rows: rows.join(large, "_fold_key", "left_anti")
    outcomes = fold(small(placed), [small(rows) for rows in state]).unionByName(early)
    if late.isEmpty():
        return outcomes
    # The ledger as the early commands leave it.
    moved = early.where("status = 'APPLIED'").select(F.explode("legs").alias("leg")).groupBy("leg.account_id").agg(F.sum(signed_amount("leg.direction", "leg.amount")).alias("_moved"))
    funds = balances.select("account_id", "balance").join(moved, "account_id", "full_outer").select(
        "account_id", (F.coalesce("balance", F.lit(0)) + F.coalesce("_moved", F.lit(0))).cast("decimal(20,8)").alias("balance")
    )
    key = ["idempotency_key", "event_type", "reference_id", "entry_group_id"]
    posted = early.where("status = 'APPLIED' AND entry_group_id IS NOT NULL").withColumn("reference_id", F.col("posting_reference_id"))
    rest = _with_key(hot.join(late, "_rid", "left_semi").select("_fold_key", *columns)).checkpoint()
    known = _prior_rows(
        rest, "_fold_key", postings.select(*key).unionByName(posted.select(*key)), current_orders(early, orders), current_withdrawals(early, withdrawals),
    )
    return outcomes.unionByName(fold(rest, [*known, _account_state(_touched_accounts(rest, "_fold_key", known[2]), accounts, funds)]))


def _account_state(touched: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """``(_fold_key, _accts)``: each account that a group may post to."""
    return _account_rows(touched, accounts, balances).select("_fold_key", F.array(F.struct("id", "status", "type", "opening")).alias("_accts"))


def _fold_groups(commands: DataFrame, state: list[DataFrame], dedupe_fills: bool) -> DataFrame:
    """Apply the commands of each ``_fold_key`` in order to the stored rows in ``state``, which have no time and so come first."""
    prior = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), state).withColumn("command_kind", F.lit(PRIOR))
    mixed = [c for c in ("posting_legs", "refused") if c in commands.columns]
    rows = commands.unionByName(prior, allowMissingColumns=True).select("_fold_key", *FOLD_COLUMNS, *mixed)
    return ordered_fold(rows, "_fold_key", FEED_ORDER, lambda: LifecycleFolder(dedupe_fills), OUTCOME)


def settle_refusals(prepared: DataFrame, accounts: DataFrame, balances: DataFrame, dedupe_fills: bool = False) -> DataFrame:
    """Decide all commands in parallel, round by round, until the refusals for amounts agree with themselves.

    A round corrects at least the first wrong decision of each group, and as a
    rule nearly all. ``stable`` is false for those that the last round changed.

    What a command comes to depends only on the refusals among the commands of
    its own order, withdrawal or deposit. So a round decides only those anew
    whose refusals have changed, and carries nothing but the legs of the rest.
    What changed is merged with the commands: sent to every task, it would pass
    through Spark's driver again in each round.
    """
    prepared = prepared.withColumn("_own", subject())
    tried = _stored(_attempts(prepared.withColumn("_void", F.lit(False)), dedupe_fills))
    known = _stored(standing(accounts, balances))
    for left in reversed(range(ROUNDS)):
        refusals = _stored(_refusals(tried, shortfalls(tried, known)))
        changed = refusals.where("_refused <> _void").select("_own").distinct()
        if not left or changed.isEmpty():
            break
        changed = _stored(changed).hint("merge")
        void = refusals.where("_refused").select("_rid", F.lit(True).alias("_void")).hint("merge")
        again = prepared.join(changed, "_own", "left_semi").join(void, "_rid", "left").withColumn("_void", F.coalesce("_void", F.lit(False)))
        tried = _stored(tried.join(changed, "_own", "left_anti").unionByName(_attempts(again, dedupe_fills)))
    taken = prepared.join(refusals.drop("_own"), "_rid", "left").withColumn("_void", F.coalesce("_void", F.lit(False)))
    decided = funded_outcomes(taken.drop("_refused", "short"), dedupe_fills).drop("_void", "overfill", "attempt")
    lacking = F.col("reason") == "INSUFFICIENT_FUNDS"
    return _stored(decided.join(refusals.drop("_own"), "_rid", "left").withColumns({
        "stable": F.coalesce(F.col("_refused") == F.col("_void"), F.lit(True)),
        "breach_account_id": F.when(lacking, F.col("short.account_id")).otherwise(F.col("breach_account_id")),
        "shortfall": F.when(lacking, F.col("short.missing")),
    }).drop("_void", "_refused", "short"))


def _refusals(tried: DataFrame, short: DataFrame) -> DataFrame:
    """The commands that are, or were taken to be, refused for their amount, once each."""
    others = tried.where("overfill OR _void").select("_rid", "_own", "_void", "overfill")
    found = short.withColumn("overfill", F.lit(False)).unionByName(others, allowMissingColumns=True)
    return found.groupBy("_rid", "_own", "_void").agg(F.first("short", ignorenulls=True).alias("short"), F.max("overfill").alias("_over")).select(
        "_rid", "_own", "_void", (F.col("_over") | F.col("short").isNotNull()).alias("_refused"), "short"
    )


def _attempts(taken: DataFrame, dedupe_fills: bool) -> DataFrame:
    """The legs that each command would post, and what :func:`shortfalls` needs beside them."""
    return funded_outcomes(taken, dedupe_fills).select("_rid", "_own", "_void", "overfill", "event_type", "status", *FEED_ORDER, "attempt")


def open_commands(decided: DataFrame, placed: DataFrame) -> DataFrame:
    """``_rid`` of the commands that still need the fold: those of each group from its first open decision on."""
    at = F.struct(*FEED_ORDER)
    first = _stored(decided.where(~F.col("certain") | ~F.col("stable")).select("_rid"))
    starts = placed.join(first, "_rid").groupBy("_fold_key").agg(F.min(at).alias("_start"))
    return _stored(placed.join(starts, "_fold_key").where(at >= F.col("_start")).select("_rid"))


def posting_rows(checked: DataFrame, accounts: DataFrame) -> DataFrame:
    """Checked posting commands in the form of feed commands, to be applied in one order with these.

    At equal times they come after the feed, by their own numbers. They stand
    with the owner of their first floored account, or else with their key.
    """
    legs = checked.select("seq", F.posexplode("legs").alias("at", "leg")).select("seq", "at", F.col("leg.account_id").alias("id"))
    floored = accounts.where(F.col("type").isin(*FLOORED_TYPES)).select("id", "customer_id")
    owners = legs.join(floored, "id").groupBy("seq").agg(F.min_by("customer_id", "at").alias("_owner"))
    return checked.join(owners, "seq", "left").select(
        F.lit("posting-commands").alias("topic"), F.lit(2**31 - 1).alias("partition"), F.col("seq").alias("offset"), F.col("processed_at").alias("record_time"),
        F.lit("POSTING").alias("command_kind"), "event_type", "reference_id", "idempotency_key", "effective_date",
        F.coalesce("_owner", F.concat(F.lit("key:"), "idempotency_key")).alias("customer_id"), F.col("legs").alias("posting_legs"), F.col("reason").alias("refused"),
    )


def journal_of(outcomes: DataFrame, first_seq: int, dated: DataFrame | None = None) -> DataFrame:
    """Journal legs of the applied postings, numbered in feed order from ``first_seq``.

    Leg ids derive from the key and leg number, so a rerun writes the same ids.
    ``dated`` has the commands that bring an ``effective_date`` of their own;
    the others take effect on the day of their record.
    """
    from ledgerloom.functions import name_uuid
    from ledgerloom.operators.prefix import global_rank

    applied = outcomes.where(F.col("status") == "APPLIED").withColumn("effective_date", F.to_date("record_time"))
    if dated is not None:
        place = ["topic", "partition", "offset"]
        own = dated.select(*place, F.col("effective_date").alias("_own")).where("_own IS NOT NULL")
        applied = applied.join(own, place, "left").withColumn("effective_date", F.coalesce("_own", "effective_date"))
    # The order and withdrawal rows stay behind.
    applied = applied.select("entry_group_id", "idempotency_key", "event_type", *FEED_ORDER, "posting_reference_id", "effective_date", "legs")
    ranked = global_rank(applied, [F.col("record_time"), F.col("partition"), F.col("offset")], "_n")
    x = ranked.select(
        "entry_group_id", "idempotency_key", "event_type", "record_time", "posting_reference_id", "effective_date",
        (F.lit(first_seq) + F.col("_n")).alias("seq"), F.explode("legs").alias("leg"),
    )
    return x.select(
        name_uuid(F.concat_ws("|", "idempotency_key", F.col("leg.leg_no").cast("string"))).alias("id"), "entry_group_id",
        F.col("leg.account_id").alias("account_id"), F.col("leg.direction").alias("direction"), F.col("leg.amount").alias("amount"),
        F.col("leg.currency").alias("currency"), "event_type", F.col("posting_reference_id").alias("reference_id"),
        "effective_date", F.col("record_time").alias("created_at"), "idempotency_key",
        F.col("seq").cast("long").alias("seq"), F.col("leg.leg_no").cast("int").alias("leg_no"),
    )


def posted_amount() -> Column:
    """The money an outcome moved: the sum of its debit legs, or null where it posted none."""
    wide = "decimal(30,8)"
    total = F.aggregate(
        "legs", F.lit(0).cast(wide),
        lambda acc, leg: (acc + F.when(leg["direction"] == "DEBIT", leg["amount"]).otherwise(F.lit(0))).cast(wide),
    )
    return F.when(F.size("legs") > 0, total)


def changed_orders(outcomes: DataFrame) -> DataFrame:
    """The last row that the feed left of each order it changed."""
    return outcomes.where(F.col("order_after").isNotNull()).groupBy(F.col("order_after.reference_id").alias("reference_id")).agg(
        F.max_by("order_after", F.struct("record_time", "partition", "offset")).alias("_o")
    ).select("_o.*")


def changed_withdrawals(outcomes: DataFrame) -> DataFrame:
    """The last row that the feed left of each withdrawal it changed."""
    return outcomes.where(F.col("withdrawal_after").isNotNull()).groupBy(F.col("withdrawal_after.id").alias("id")).agg(
        F.max_by("withdrawal_after", F.struct("record_time", "partition", "offset")).alias("_w")
    ).select("_w.*")


def current_orders(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """The order table after the feed: each order's last changed row, else the stored one."""
    changed = changed_orders(outcomes)
    return stored.select(*ORDER_KEYS).join(changed.select("reference_id").hint("merge"), "reference_id", "left_anti").unionByName(changed.select(*ORDER_KEYS))


def current_withdrawals(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """The withdrawal table after the feed: each withdrawal's last changed row, else the stored one."""
    changed = changed_withdrawals(outcomes)
    return stored.select(*WITHDRAWAL_KEYS).join(changed.select("id").hint("merge"), "id", "left_anti").unionByName(changed.select(*WITHDRAWAL_KEYS))
