"""Checks and postings over typed feed commands that read stored state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWNERSHIP_FIELDS = (
    ("customer_id", "customer_id"), ("settled_cash_account_id", "settled_cash_account_id"),
    ("reserved_cash_account_id", "reserved_cash_account_id"),
    ("unsettled_cash_buys_account_id", "unsettled_cash_buys_account_id"), ("currency", "currency"),
)


def check_order_ownership(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Fills, cancels and rejects whose owner, accounts or currency differ from the stored order.

    Only events naming a stored order are returned. A null stored value is
    a mismatch; ids compare lower-cased; the sales account is not compared.
    """
    ev = commands.where(F.col("event_type").isin("ORDER_FILL", "ORDER_CANCELLED", "ORDER_REJECTED"))
    stored = orders.select(
        "reference_id",
        *[(F.lower(F.col(s)) if s != "currency" else F.col(s)).alias(f"_o_{s}") for _, s in OWNERSHIP_FIELDS],
    )
    j = ev.join(stored, "reference_id", "inner")
    same = reduce(lambda a, b: a & b, [F.coalesce(F.col(e) == F.col(f"_o_{s}"), F.lit(False)) for e, s in OWNERSHIP_FIELDS])
    return j.select(
        "topic", "partition", "offset", "reference_id", "event_type",
        F.when(~same, F.lit("ORDER_OWNERSHIP_MISMATCH")).alias("reason"),
    )


def deposit_postings(commands: DataFrame, accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """One posting per deposit key, from its first event whose two accounts are ACTIVE.

    Keys already stored post nothing. The first event is chosen with a
    ``min_by`` aggregate, which combines map-side, so a key delivered many
    times is reduced before the shuffle.
    """
    dep = commands.where(F.col("event_type") == "VA_CREDITED").withColumn(
        "idempotency_key", F.concat(F.lit("VA_CREDITED-"), F.col("event_id"))
    )
    active = accounts.where(F.col("status") == "ACTIVE").select(F.col("id").alias("_id"))
    dep = dep.join(active.withColumnRenamed("_id", "settled_cash_account_id"), "settled_cash_account_id", "left_semi")
    dep = dep.join(active.withColumnRenamed("_id", "brokerage_omnibus_account_id"), "brokerage_omnibus_account_id", "left_semi")
    dep = dep.join(postings.select("idempotency_key"), "idempotency_key", "left_anti")
    first = dep.groupBy("idempotency_key").agg(
        F.min_by(
            F.struct("event_id", "customer_id", "settled_cash_account_id", "brokerage_omnibus_account_id", "amount", "currency",
                     "record_time", "topic", "partition", "offset"),
            F.struct("record_time", "partition", "offset"),
        ).alias("_f")
    )
    return first.select(
        "idempotency_key", F.col("_f.event_id").alias("reference_id"), F.col("_f.customer_id").alias("customer_id"),
        F.col("_f.settled_cash_account_id").alias("debit_account_id"),
        F.col("_f.brokerage_omnibus_account_id").alias("credit_account_id"),
        F.col("_f.amount").alias("amount"), F.col("_f.currency").alias("currency"),
        F.to_date(F.col("_f.record_time")).alias("effective_date"),
        F.col("_f.topic").alias("topic"), F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"),
    )


def mentioned_withdrawals(commands: DataFrame) -> DataFrame:
    return commands.where(
        F.col("event_type").isin("WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED") & F.col("withdrawal_id").isNotNull()
    ).select("withdrawal_id").distinct()
