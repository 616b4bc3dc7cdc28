"""Repairs from the journal: lost order, withdrawal and key tables, and postings that lost a leg.

The journal is the source of truth. What other tables hold follows from it,
and a posting that no longer balances can be completed when exactly one
balance snapshot still remembers what is missing. Stored legs never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import as_money, money_sum, name_uuid, signed_amount
from ledgerloom.operators.journal import JOURNAL_COLUMNS
from ledgerloom.schemas import LEDGER_POSTINGS, ORDER_EVENT_TYPES, ORDER_STATES_T, WITHDRAWAL_REQUESTS

WITHDRAWAL_POSTINGS = ("WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED", "WITHDRAWAL_TIMEOUT")


def restored_states(journal: DataFrame) -> DataFrame:
    """State, amounts and times of every order and withdrawal that the journal mentions.

    A posting's amount is the larger of its debits and credits, so it
    survives the loss of a leg. An order without a hold, as of a sale, is as
    large as its fills. Legs without a reference belong to neither.
    """
    event, amount = F.col("event_type"), F.col("amount")
    legs = journal.where(event.isin(*ORDER_EVENT_TYPES, *WITHDRAWAL_POSTINGS) & F.col("reference_id").isNotNull())
    side = lambda d: money_sum(F.when(F.col("direction") == d, amount))
    postings = legs.groupBy("entry_group_id", "event_type", "reference_id").agg(
        F.greatest(side("DEBIT"), side("CREDIT")).alias("amount"), F.min("created_at").alias("_from"), F.max("created_at").alias("_to")
    )
    has = lambda t: F.bool_or(event == t).alias(t)
    total = lambda t: money_sum(F.when(event == t, amount))
    kind = F.when(event.isin(*ORDER_EVENT_TYPES), "ORDER").otherwise("WITHDRAWAL").alias("kind")
    x = postings.groupBy(kind, F.col("reference_id").alias("id")).agg(
        *[has(t) for t in (*ORDER_EVENT_TYPES, *WITHDRAWAL_POSTINGS)],
        total("ORDER_CREATED").alias("_held"), total("ORDER_FILL").alias("_filled"), total("WITHDRAWAL_REQUESTED").alias("_asked"),
        F.max("_to").alias("updated_at"), F.min(F.when(event == "WITHDRAWAL_REQUESTED", F.col("_from"))).alias("pending_since"),
    ).where("kind = 'ORDER' OR WITHDRAWAL_REQUESTED")
    held = F.when(F.col("ORDER_CREATED"), F.col("_held")).otherwise(F.col("_filled"))
    order = (
        F.when(F.col("ORDER_REJECTED") & (F.col("_filled") == 0), "REJECTED").when(F.col("ORDER_CANCELLED") | F.col("ORDER_REJECTED"), "CANCELLED")
        .when(F.col("_filled") >= held, "FILLED").when(F.col("_filled") > 0, "PARTIALLY_FILLED").otherwise("HOLD")
    )
    withdrawal = (
        F.when(F.col("WITHDRAWAL_CONFIRMED"), "CONFIRMED").when(F.col("WITHDRAWAL_REJECTED"), "REJECTED")
        .when(F.col("WITHDRAWAL_TIMEOUT"), "TIMED_OUT").otherwise("PENDING")
    )
    is_order = F.col("kind") == "ORDER"
    return x.select(
        "kind", "id", F.when(is_order, order).otherwise(withdrawal).alias("state"),
        F.when(is_order, held).otherwise(F.col("_asked")).alias("amount"), F.when(is_order, F.col("_filled")).alias("filled_amount"),
        "updated_at", "pending_since",
    )


def with_parties(states: DataFrame, journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """``states`` with the owner, the currency and one account of each type.

    An account that no leg names, such as that for the fills of an order still
    on hold, is the one that the owner has in this currency.
    """
    roles = {
        "settled_cash_account_id": "SETTLED_CASH", "reserved_cash_account_id": "RESERVED_CASH",
        "unsettled_cash_buys_account_id": "UNSETTLED_CASH_BUYS", "unsettled_cash_sales_account_id": "UNSETTLED_CASH_SALES",
        "settlement_pending_account_id": "SETTLEMENT_PENDING", "brokerage_omnibus_account_id": "BROKERAGE_OMNIBUS",
    }
    chosen = lambda ids, mark: [F.min(F.when(F.col("type") == t, F.col(ids))).alias(mark + c) for c, t in roles.items()]
    named = journal.where(F.col("event_type").isin(*ORDER_EVENT_TYPES, *WITHDRAWAL_POSTINGS)).select(F.col("reference_id").alias("id"), "account_id").distinct()
    owners = accounts.select(F.col("id").alias("account_id"), "customer_id", "currency", "type")
    used = named.join(owners, "account_id").groupBy("id").agg(F.min("customer_id").alias("customer_id"), F.min("currency").alias("currency"), *chosen("account_id", "_"))
    book = accounts.groupBy("customer_id", "currency").agg(*chosen("id", "_own_"))
    found = states.join(used, "id", "left").join(book, ["customer_id", "currency"], "left")
    return found.select(*states.columns, "customer_id", "currency", *[F.coalesce(f"_{c}", f"_own_{c}").alias(c) for c in roles])


def restored_orders(states: DataFrame) -> DataFrame:
    """The order table, from states with their parties."""
    x = states.where("kind = 'ORDER'").withColumnsRenamed({"id": "reference_id", "amount": "held_amount"})
    return x.select(*ORDER_STATES_T.fieldNames())


def restored_withdrawals(states: DataFrame) -> DataFrame:
    """The withdrawal table, from states with their parties."""
    return states.where("kind = 'WITHDRAWAL'").withColumnRenamed("state", "status").select(*WITHDRAWAL_REQUESTS.fieldNames())


def restored_keys(journal: DataFrame) -> DataFrame:
    """The accepted keys with the entry group that each one posted first."""
    rest = [c for c in LEDGER_POSTINGS.fieldNames() if c != "idempotency_key"]
    keyed = journal.where("idempotency_key IS NOT NULL").groupBy("idempotency_key").agg(F.min_by(F.struct(*rest), F.struct("seq", "leg_no")).alias("_p"))
    return keyed.select("idempotency_key", "_p.*").select(*LEDGER_POSTINGS.fieldNames())


def broken_postings(journal: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every posting that doesn't balance in a currency, and the account it can be corrected on.

    The snapshot still holds what the journal lost. So an account fits when its
    snapshot differs from its journal sum by just what the posting lacks, and it
    or another account of its customer is in that posting. The posting is
    CORRECTED if one account fits it and fits nothing else, otherwise MANUAL.
    """
    row = ["entry_group_id", "currency"]
    broken = journal.groupBy(*row).agg(money_sum(signed_amount()).alias("imbalance")).where("imbalance <> 0")
    summed = journal.groupBy("account_id").agg(money_sum(signed_amount()).alias("_sum"))
    drift = as_money(F.coalesce("balance", F.lit(0)) - F.coalesce("_sum", F.lit(0)))
    drifted = balances.select("account_id", "balance").join(summed, "account_id", "full_outer").select("account_id", drift.alias("drift")).where("drift <> 0")
    # Accounts that the account table doesn't know stand for themselves.
    customers = accounts.select(F.col("id").alias("account_id"), "customer_id")
    owned = lambda x: x.join(customers, "account_id", "left").withColumn("_owner", F.struct("customer_id", F.when(F.col("customer_id").isNull(), F.col("account_id")).alias("alone")))
    involved = owned(journal.join(broken, "entry_group_id", "left_semi").select("entry_group_id", "account_id").distinct()).select("entry_group_id", "_owner").distinct()
    wanted = broken.join(involved, "entry_group_id").select(*row, "_owner", as_money(-F.col("imbalance")).alias("drift"))
    fits = wanted.join(owned(drifted).select("account_id", "_owner", "drift"), ["_owner", "drift"]).select(*row, "account_id")
    sole = fits.groupBy("account_id").agg(F.count("*").alias("_rows")).where("_rows = 1").select("account_id", F.lit(True).alias("_sole"))
    found = fits.groupBy(*row).agg(F.count("*").alias("_n"), F.min("account_id").alias("account_id")).where("_n = 1").join(sole, "account_id").select(*row, "account_id")
    fixed = F.col("account_id").isNotNull()
    return broken.join(found, row, "left").select(
        *row, "imbalance", F.when(fixed, "CORRECTED").otherwise("MANUAL").alias("status"), "account_id",
        F.when(fixed, F.when(F.col("imbalance") < 0, "DEBIT").otherwise("CREDIT")).alias("direction"),
        F.when(fixed, as_money(F.abs("imbalance"))).alias("amount"),
    )


def correcting_legs(found: DataFrame, journal: DataFrame, created_at: str) -> DataFrame:
    """The legs that complete the CORRECTED postings, numbered behind their own; a rerun makes the same ones."""
    header = ["event_type", "reference_id", "effective_date", "idempotency_key", "seq", "leg_no"]
    fixed = found.where("status = 'CORRECTED'")
    last = journal.join(fixed, "entry_group_id", "left_semi").groupBy("entry_group_id").agg(F.max_by(F.struct(*header), F.struct("leg_no", "seq")).alias("_last"))
    place = F.row_number().over(Window.partitionBy("entry_group_id").orderBy("currency"))
    x = fixed.join(last, "entry_group_id").select(*fixed.columns, "_last.*", place.alias("_place"))
    return x.withColumns({
        "id": name_uuid(F.concat_ws("|", F.lit("correction"), "entry_group_id", "currency")),
        "created_at": F.lit(created_at).cast("timestamp"), "leg_no": (F.col("leg_no") + F.col("_place")).cast("int"),
    }).select(*JOURNAL_COLUMNS)
