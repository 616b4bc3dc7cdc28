"""Balanced-posting commands: validation, idempotency, floors and balances.

The checks run in this order and the first failure refuses the command:
structure, balance per currency, effective date, accounts, idempotency key,
balance floors. All but the last two are column expressions over one
command (higher-order functions on the legs array, no explode); account
checks are one join. Idempotency and floors depend on which earlier
commands were accepted, so they are decided by an ordered fold per group of
commands that share a floored account or a key.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import as_money, money_sum, name_uuid, signed_amount
from ledgerloom.functions.columns import UUID_PATTERN
from ledgerloom.operators.components import components
from ledgerloom.operators.fold import MOST_FOLDED, ROUNDS, Folder, ordered_fold
from ledgerloom.operators.prefix import running_sum
from ledgerloom.schemas import CURRENCIES, FLOORED_TYPES, LEDGER_POSTINGS, MONEY
from ledgerloom.session import ensure_checkpoint_dir

# Accumulator of leg totals: wide enough for any posting, and narrow enough that
# adding a decimal(20,8) amount keeps all eight fraction digits (a decimal(38,8)
# accumulator would lose scale on every addition).
SUM_TYPE = "decimal(30,8)"


def blank(c: Column) -> Column:
    """Null or only white space."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def structure_reason() -> Column:
    """INVALID_FIELD for missing header fields or incomplete legs;
    INVALID_POSTING_STRUCTURE for one leg or a non-positive amount."""
    legs = F.col("legs")
    bad_leg = F.exists(
        legs,
        lambda l: l.isNull() | l["account_id"].isNull() | l["direction"].isNull() | l["amount"].isNull() | l["currency"].isNull()
        | ~l["direction"].isin("DEBIT", "CREDIT") | ~l["currency"].isin(*CURRENCIES) | ~l["account_id"].rlike(UUID_PATTERN),
    )
    invalid = (
        blank(F.col("idempotency_key")) | blank(F.col("event_type")) | F.col("effective_date").isNull()
        | legs.isNull() | (F.size(legs) == 0) | bad_leg
    )
    shape = (F.size(legs) == 1) | F.exists(legs, lambda l: l["amount"] <= 0)
    return F.when(invalid, F.lit("INVALID_FIELD")).when(shape, F.lit("INVALID_POSTING_STRUCTURE"))


def _side_total(legs: Column, currency: Column, direction: str) -> Column:
    picked = F.filter(legs, lambda l: (l["currency"] == currency) & (l["direction"] == direction))
    return F.aggregate(picked, F.lit(0).cast(SUM_TYPE), lambda acc, l: (acc + l["amount"]).cast(SUM_TYPE))


def balance_reason() -> Column:
    """UNBALANCED_POSTING unless debits equal credits in every currency.

    Amounts are positive once the structure passed, so equal totals per
    currency also mean the same currencies carry debits and credits.
    """
    legs = F.col("legs")
    currencies = F.array_distinct(F.transform(legs, lambda l: l["currency"]))
    unequal = F.exists(currencies, lambda c: _side_total(legs, c, "DEBIT") != _side_total(legs, c, "CREDIT"))
    return F.when(unequal, F.lit("UNBALANCED_POSTING"))


def date_reason() -> Column:
    """INVALID_POSTING_STRUCTURE for a date after the UTC day the command was processed."""
    return F.when(F.col("effective_date") > F.to_date(F.col("processed_at")), F.lit("INVALID_POSTING_STRUCTURE"))


def account_reasons(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(seq, reason, bad_account_id)``: the first leg, in leg order, on an unknown
    (ACCOUNT_NOT_FOUND) or CLOSED (ACCOUNT_CLOSED) account. Commands without a
    bad leg have no row."""
    legs = commands.select("seq", F.posexplode("legs").alias("pos", "leg")).select("seq", "pos", F.col("leg.account_id").alias("account_id"))
    acc = accounts.select(F.col("id").alias("account_id"), F.col("status").alias("_status"))
    bad = legs.join(acc, "account_id", "left").withColumn(
        "reason", F.when(F.col("_status").isNull(), "ACCOUNT_NOT_FOUND").when(F.col("_status") == "CLOSED", "ACCOUNT_CLOSED")
    ).where(F.col("reason").isNotNull())
    return bad.groupBy("seq").agg(F.min_by(F.struct("reason", F.col("account_id").alias("bad_account_id")), "pos").alias("_b")).select(
        "seq", "_b.reason", "_b.bad_account_id"
    )


def with_checks(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reason`` (first stateless failure, or null) and ``bad_account_id``."""
    staged = commands.withColumn("_r", F.coalesce(structure_reason(), balance_reason(), date_reason()))
    acct = account_reasons(staged.where(F.col("_r").isNull()), accounts).withColumnRenamed("reason", "_acct")
    return staged.join(acct, "seq", "left").withColumn("reason", F.coalesce("_r", "_acct")).drop("_r", "_acct")


def explode_legs(commands: DataFrame) -> DataFrame:
    """One journal-shaped row per leg with its 0-based position and signed amount."""
    x = commands.where(F.col("legs").isNotNull()).select(
        "seq", "idempotency_key", "event_type", "reference_id", "effective_date", F.posexplode("legs").alias("leg_no", "leg")
    )
    return x.select(
        "seq", F.col("leg_no").cast("int"), "idempotency_key", "event_type", "reference_id", "effective_date",
        F.col("leg.account_id").alias("account_id"), F.col("leg.direction").alias("direction"),
        F.col("leg.amount").alias("amount"), F.col("leg.currency").alias("currency"),
        signed_amount("leg.direction", "leg.amount").alias("signed_amount"),
    )


def idempotency_gate(commands: DataFrame, stored: DataFrame, refused: Column | None = None) -> DataFrame:
    """Classify keys as FIRST, DUPLICATE or IDEMPOTENCY_COLLISION, assuming first uses succeed.

    Commands marked ``refused`` leave their key free, so a later one may still be its first use.

    A stored key decides against the stored type and reference (null equals
    null). Otherwise the lowest seq of the key is its first use. The first
    use per key is a ``min_by`` aggregate, combined map-side, so one hot key
    costs one row per input partition in the shuffle.
    """
    c = commands.where(~blank(F.col("idempotency_key")))
    s = stored.select("idempotency_key", F.col("entry_group_id").alias("_s_group"), F.col("event_type").alias("_s_type"),
                      F.col("reference_id").alias("_s_ref"), F.lit(True).alias("_stored"))
    takers = c if refused is None else c.where(~refused)
    first = takers.groupBy("idempotency_key").agg(
        F.min_by(F.struct("seq", "event_type", "reference_id"), "seq").alias("_f")
    ).select("idempotency_key", F.col("_f.seq").alias("_f_seq"), F.col("_f.event_type").alias("_f_type"), F.col("_f.reference_id").alias("_f_ref"))
    j = c.join(s, "idempotency_key", "left").join(first, "idempotency_key", "left")
    same_stored = F.col("event_type").eqNullSafe(F.col("_s_type")) & F.col("reference_id").eqNullSafe(F.col("_s_ref"))
    same_first = F.col("event_type").eqNullSafe(F.col("_f_type")) & F.col("reference_id").eqNullSafe(F.col("_f_ref"))
    status = (
        F.when(F.col("_stored").isNotNull(), F.when(same_stored, "DUPLICATE").otherwise("IDEMPOTENCY_COLLISION"))
        .when(F.col("_f_seq").isNull() | (F.col("seq") <= F.col("_f_seq")), "FIRST")
        .when(same_first, "DUPLICATE")
        .otherwise("IDEMPOTENCY_COLLISION")
    )
    return j.select(
        "seq", status.alias("status"),
        F.when(F.col("_stored").isNotNull() & same_stored, F.col("_s_group")).alias("entry_group_id"),
        F.when(F.col("_stored").isNull(), F.col("_f_seq")).alias("first_seq"),
    )


def update_balances(balances: DataFrame, legs: DataFrame) -> DataFrame:
    """Snapshot after ``legs``: balance, version and legs applied per account.

    Untouched accounts keep their version; a touched one adds its new legs;
    a new account starts at ``legs_applied - 1``. The legs are summed per
    account before the full outer join with the snapshot.
    """
    per = legs.groupBy("account_id").agg(money_sum(signed_amount()).alias("_delta"), F.count(F.lit(1)).alias("_n"))
    j = balances.join(per, "account_id", "full_outer")
    return j.select(
        "account_id",
        as_money(F.coalesce("balance", F.lit(0)) + F.coalesce("_delta", F.lit(0))).alias("balance"),
        F.when(F.col("_n").isNull(), F.col("version")).when(F.col("version").isNull(), F.col("_n") - 1)
        .otherwise(F.col("version") + F.col("_n")).cast("long").alias("version"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("legs_applied"),
    )


def floored_owners(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(seq, customer_id)`` for every floored leg account of a command."""
    legs = commands.select("seq", F.explode("legs").alias("leg")).select("seq", F.col("leg.account_id").alias("account_id"))
    floored = accounts.where(F.col("type").isin(*FLOORED_TYPES)).select(F.col("id").alias("account_id"), "customer_id")
    return legs.join(floored, "account_id", "inner").select("seq", "customer_id").distinct()


def _customer_links(commands: DataFrame, accounts: DataFrame, by_key: bool) -> tuple[DataFrame, DataFrame]:
    """Hyperedges over customers, and the owners of each command.

    A command joins the owners of its floored legs; with ``by_key``, a key
    joins the owners of every command carrying it. Only hyperedges with two
    or more customers can merge anything, so only those are returned.
    """
    owners = floored_owners(commands, accounts)
    hyper = owners.select(F.concat(F.lit("c"), F.col("seq").cast("string")).alias("edge"), "customer_id")
    if by_key:
        keys = commands.where(F.col("idempotency_key").isNotNull()).select("seq", "idempotency_key")
        hyper = hyper.unionByName(
            owners.join(keys, "seq").select(F.concat(F.lit("k"), F.col("idempotency_key")).alias("edge"), "customer_id")
        )
    hyper = hyper.distinct()
    multi = hyper.groupBy("edge").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("edge")
    links = hyper.join(multi, "edge", "left_semi").select("edge", F.col("customer_id").alias("node"), F.col("customer_id").alias("label"))
    return links, owners


def fold_groups(commands: DataFrame, accounts: DataFrame, by_key: bool = True) -> DataFrame:
    """``(seq, group_id)``: commands sharing a floored account owner, or a key,
    share a group.

    A command's group is the component of its floored-leg owners; failing
    that, with ``by_key``, the component of the owners of other commands
    with its key, and failing that its key itself. Commands with neither a
    floored leg nor a key get no row.
    """
    links, owners = _customer_links(commands, accounts, by_key)
    comp = components(links).withColumnRenamed("node", "customer_id")
    owned = owners.join(comp, "customer_id", "left").select(
        "seq", F.coalesce("component", "customer_id").alias("_g")
    ).groupBy("seq").agg(F.min("_g").alias("_g"))
    if not by_key:
        return owned.select("seq", F.concat(F.lit("c:"), F.col("_g")).alias("group_id"))
    keys = commands.where(F.col("idempotency_key").isNotNull()).select("seq", "idempotency_key")
    per_key = keys.join(owned, "seq").groupBy("idempotency_key").agg(F.min("_g").alias("_kg"))
    out = keys.join(owned, "seq", "left").join(per_key, "idempotency_key", "left").select(
        "seq",
        F.coalesce(
            F.concat(F.lit("c:"), F.coalesce("_g", "_kg")), F.concat(F.lit("k:"), F.col("idempotency_key"))
        ).alias("group_id"),
    )
    no_key = owned.join(keys, "seq", "left_anti").select("seq", F.concat(F.lit("c:"), F.col("_g")).alias("group_id"))
    return out.unionByName(no_key)


def customer_components(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers whose commands must fold together: ``(customer_id, group_id)``.

    Nodes own a floored account named by some leg; commands join the
    owners of their floored legs, and commands with the same key join
    theirs. ``group_id`` is the smallest customer id of the component.
    """
    links, owners = _customer_links(commands, accounts, by_key=True)
    comp = components(links).withColumnRenamed("node", "customer_id")
    return owners.select("customer_id").distinct().join(comp, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )


def _group_uuid(key: str) -> str:
    """Python twin of :func:`ledgerloom.functions.name_uuid`."""
    h = hashlib.md5(key.encode("utf-8")).hexdigest()
    variant = "89ab"[int(h[16], 16) & 3]
    return f"{h[0:8]}-{h[8:12]}-3{h[13:16]}-{variant}{h[17:20]}-{h[20:32]}"


class PostingFolder(Folder):
    """Applies commands of one group in seq order: keys, then floors.

    A command's legs arrive as a list of (account_id, signed, floored,
    opening). A refused command changes nothing; later ones see only
    accepted ones.
    """

    def __init__(self, use_keys: bool):
        self.use_keys = use_keys

    def start(self, key, row):
        self.balances: dict[str, Decimal] = {}
        self.keys: dict[str, tuple] = {}

    def step(self, row):
        out = {"seq": row["seq"], "status": None, "reason": None, "entry_group_id": None,
               "breach_account_id": None, "shortfall": None}
        if row["reason"] is not None:
            out.update(status="REJECTED", reason=row["reason"])
            return out
        key = row["idempotency_key"]
        if self.use_keys:
            if row["_stored_status"] is not None:
                if row["_stored_status"] == "DUPLICATE":
                    out.update(status="DUPLICATE", entry_group_id=row["_stored_group"])
                else:
                    out.update(status="REJECTED", reason="IDEMPOTENCY_COLLISION")
                return out
            seen = self.keys.get(key)
            if seen is not None:
                if seen[0] == row["event_type"] and seen[1] == row["reference_id"]:
                    out.update(status="DUPLICATE", entry_group_id=seen[2])
                else:
                    out.update(status="REJECTED", reason="IDEMPOTENCY_COLLISION")
                return out
        trial: dict[str, Decimal] = {}
        for leg in row["_legs"]:
            acct = leg["account_id"]
            bal = trial.get(acct, self.balances.get(acct))
            if bal is None:
                bal = leg["opening"] if leg["opening"] is not None else Decimal(0)
            bal = bal + leg["signed"]
            trial[acct] = bal
            if leg["floored"] and bal < 0:
                out.update(status="REJECTED", reason="INSUFFICIENT_FUNDS", breach_account_id=acct, shortfall=-bal)
                return out
        self.balances.update(trial)
        group = _group_uuid(key)
        if self.use_keys:
            self.keys[key] = (row["event_type"], row["reference_id"], group)
        out.update(status="APPLIED", entry_group_id=group)
        return out


OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("entry_group_id", T.StringType()), T.StructField("breach_account_id", T.StringType()),
    T.StructField("shortfall", T.DecimalType(20, 8)),
])


def _legs_for_fold(commands: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Per command, its legs in order with sign, floor flag and opening balance."""
    x = commands.select("seq", F.posexplode("legs").alias("pos", "leg")).select(
        "seq", "pos", F.col("leg.account_id").alias("account_id"), signed_amount("leg.direction", "leg.amount").alias("signed")
    )
    typed = accounts.select(F.col("id").alias("account_id"), F.col("type").isin(*FLOORED_TYPES).alias("floored"))
    snap = balances.select("account_id", F.col("balance").alias("opening"))
    j = x.join(typed, "account_id", "left").join(snap, "account_id", "left")
    return j.groupBy("seq").agg(
        F.sort_array(F.collect_list(F.struct("pos", "account_id", "signed", F.coalesce("floored", F.lit(False)).alias("floored"), "opening"))).alias("_legs")
    )


def presumed(live: DataFrame, refused: DataFrame | None, stored: DataFrame | None, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """What each command comes to if just those in ``refused`` lack funds.

    ``key_status`` is what the gate says of its key (FIRST for all without
    ``stored`` keys), ``short`` the account that would fall below zero and by how
    much. ``stable`` is false where the running balances contradict ``refused``.
    """
    if refused is None:
        tagged = live.withColumn("_refused", F.lit(False))
    else:
        tagged = live.join(refused.select("seq", F.lit(True).alias("_refused")), "seq", "left").withColumn("_refused", F.coalesce("_refused", F.lit(False)))
    if stored is None:
        gate = live.select("seq", F.lit("FIRST").alias("key_status"), F.lit(None).cast("string").alias("entry_group_id"))
    else:
        gate = idempotency_gate(tagged, stored, F.col("_refused")).select("seq", F.col("status").alias("key_status"), "entry_group_id")
    tried = tagged.join(gate.where("key_status = 'FIRST'").select("seq"), "seq", "left_semi")
    legs = tried.select("seq", "_refused", F.posexplode("legs").alias("leg_no", "leg")).select(
        "seq", "_refused", "leg_no", F.col("leg.account_id").alias("account_id"), signed_amount("leg.direction", "leg.amount").alias("_signed")
    )
    # A refused command moves nothing, but is judged by what its own legs would have done.
    own = F.sum("_signed").over(Window.partitionBy("seq", "account_id").orderBy("leg_no"))
    legs = legs.select(
        "seq", "leg_no", "account_id", F.when(F.col("_refused"), F.lit(0)).otherwise(F.col("_signed")).cast(MONEY).alias("_change"),
        F.when(F.col("_refused"), own).otherwise(F.lit(0)).cast(SUM_TYPE).alias("_own"),
    )
    floored = accounts.where(F.col("type").isin(*FLOORED_TYPES)).select(F.col("id").alias("account_id"))
    run = running_sum(legs.join(floored, "account_id", "left_semi"), "account_id", ["seq", "leg_no"], "_change", "_run")
    after = F.coalesce("balance", F.lit(0)) + F.col("_run") + F.col("_own")
    low = run.join(balances.select("account_id", "balance"), "account_id", "left").withColumn("_after", after).where("_after < 0")
    short = low.groupBy("seq").agg(F.min_by(F.struct("account_id", as_money(-F.col("_after")).alias("missing")), "leg_no").alias("short"))
    return tagged.select("seq", "idempotency_key", "_refused").join(gate, "seq").join(short, "seq", "left").select(
        "seq", "idempotency_key", "key_status", "entry_group_id", "short", (F.col("short").isNotNull() == F.col("_refused")).alias("stable")
    )


def settle_in_rounds(
    live: DataFrame, groups: DataFrame, stored: DataFrame | None, accounts: DataFrame, balances: DataFrame
) -> DataFrame:
    """Decide commands in parallel until what is left of each group is small enough for one task.

    The first round takes it that nobody lacks funds, each later one that those
    do who did in the round before. A decision depends only on earlier ones, so
    all before a group's first contradiction are final (``early``), and so is
    the finding on that command itself: each round gets further.
    """
    refused = None
    for _ in range(ROUNDS):
        found = presumed(live, refused, stored, accounts, balances).join(groups, "seq", "left").checkpoint()
        starts = found.where("NOT stable").groupBy("group_id").agg(F.min("seq").alias("_start"))
        placed = found.join(starts, "group_id", "left").withColumn("early", F.col("_start").isNull() | (F.col("seq") < F.col("_start")))
        if placed.where("NOT early").groupBy("group_id").count().where(F.col("count") > MOST_FOLDED).isEmpty():
            break
        refused = found.where("short IS NOT NULL")
    return placed.drop("_start").checkpoint()


def fold_postings(
    checked: DataFrame, accounts: DataFrame, balances: DataFrame, stored_keys: DataFrame | None, use_keys: bool
) -> DataFrame:
    """Outcome per command: keys and floors decided in seq order within each fold group.

    Only the part of a group from its first possible refusal onward needs
    the sequential fold. Until then every first use of a key is accepted,
    so the idempotency gate is exact and every floored balance is the
    snapshot plus a running sum. A group with more than ``MOST_FOLDED``
    commands behind that point is first decided further, refusals included,
    in parallel rounds (:func:`settle_in_rounds`). The fold starts from the
    balances and keys that the commands decided so far leave.
    """
    spark = checked.sparkSession
    ensure_checkpoint_dir(spark)
    checked = checked.checkpoint()
    nothing = F.lit(None).cast("string")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "seq", F.lit("REJECTED").alias("status"), "reason", nothing.alias("entry_group_id"), nothing.alias("breach_account_id"),
        F.lit(None).cast(MONEY).alias("shortfall"),
    )
    live = checked.where(F.col("reason").isNull())
    groups = fold_groups(live, accounts, by_key=use_keys).checkpoint()
    stored = None
    if use_keys:
        stored = stored_keys if stored_keys is not None else spark.createDataFrame([], LEDGER_POSTINGS)
    placed = settle_in_rounds(live, groups, stored, accounts, balances)

    lacking, first = F.col("short").isNotNull(), F.col("key_status") == "FIRST"
    clash = F.col("key_status") == "IDEMPOTENCY_COLLISION"
    prefix = placed.where("early").select(
        "seq", F.when(clash | lacking, "REJECTED").when(first, "APPLIED").otherwise(F.col("key_status")).alias("status"),
        F.when(clash, "IDEMPOTENCY_COLLISION").when(lacking, "INSUFFICIENT_FUNDS").alias("reason"),
        F.when(~clash & ~lacking, F.coalesce("entry_group_id", name_uuid("idempotency_key"))).alias("entry_group_id"),
        F.col("short.account_id").alias("breach_account_id"), F.col("short.missing").alias("shortfall"),
    )

    late = live.join(placed.where("NOT early").select("seq", "group_id"), "seq")
    accepted_early = live.join(placed.where(F.col("early") & first & ~lacking).select("seq"), "seq", "left_semi")
    delta = explode_legs(accepted_early).groupBy("account_id").agg(F.sum("signed_amount").alias("_d"))
    moved = balances.select("account_id", "balance").join(delta, "account_id", "full_outer").select(
        "account_id", as_money(F.coalesce("balance", F.lit(0)) + F.coalesce("_d", F.lit(0))).alias("balance")
    )
    rows = late.join(_legs_for_fold(late, accounts, moved), "seq", "left").withColumnRenamed("group_id", "_fold_key")
    if use_keys:
        known = accepted_early.select(
            "idempotency_key", name_uuid(F.col("idempotency_key")).alias("entry_group_id"), "event_type", "reference_id"
        )
        if stored is not None:
            known = stored.select("idempotency_key", "entry_group_id", "event_type", "reference_id").unionByName(known)
        k = known.select(
            "idempotency_key", F.col("entry_group_id").alias("_stored_group"), F.col("event_type").alias("_s_type"),
            F.col("reference_id").alias("_s_ref"),
        )
        rows = rows.join(k, "idempotency_key", "left").withColumn(
            "_stored_status",
            F.when(F.col("_stored_group").isNull(), F.lit(None))
            .when(F.col("event_type").eqNullSafe(F.col("_s_type")) & F.col("reference_id").eqNullSafe(F.col("_s_ref")), F.lit("DUPLICATE"))
            .otherwise(F.lit("IDEMPOTENCY_COLLISION")),
        )
    else:
        rows = rows.withColumn("_stored_status", F.lit(None).cast("string")).withColumn("_stored_group", F.lit(None).cast("string"))
    rows = rows.select("seq", "_fold_key", "reason", "idempotency_key", "event_type", "reference_id", "_stored_status", "_stored_group", "_legs")
    folded = ordered_fold(rows, "_fold_key", ["seq"], lambda: PostingFolder(use_keys), OUTCOME)
    return rejected.unionByName(prefix).unionByName(folded)


def enforce_floor(checked: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Accept or refuse each valid command on balance floors alone, in seq order."""
    valid = checked.where(F.col("reason").isNull())
    out = fold_postings(valid, accounts, balances, None, use_keys=False)
    return out.select("seq", (F.col("status") == "APPLIED").alias("accepted"), "breach_account_id", "shortfall")


def journal_from_outcomes(commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Journal legs of APPLIED commands, with ids derived from key and leg number."""
    applied = outcomes.where(F.col("status") == "APPLIED").select("seq", "entry_group_id")
    x = commands.join(applied, "seq", "inner").select(
        "seq", "entry_group_id", "idempotency_key", "event_type", "reference_id", "effective_date", "processed_at",
        F.posexplode("legs").alias("leg_no", "leg"),
    )
    return x.select(
        name_uuid(F.concat_ws("|", "idempotency_key", F.col("leg_no").cast("string"))).alias("id"), "entry_group_id",
        F.col("leg.account_id").alias("account_id"), F.col("leg.direction").alias("direction"), F.col("leg.amount").alias("amount"),
        F.col("leg.currency").alias("currency"), "event_type", "reference_id", "effective_date",
        F.col("processed_at").alias("created_at"), "idempotency_key", "seq", F.col("leg_no").cast("int").alias("leg_no"),
    )
