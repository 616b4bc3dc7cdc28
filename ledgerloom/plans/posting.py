"""Posting jobs over the raw balanced-posting commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import journal as jr
from ledgerloom.operators import posting as po
from ledgerloom.session import ensure_checkpoint_dir, job_dir
from ledgerloom.sources.sinks import append_postings, materialize, write_table
from ledgerloom.sources.tables import Tables


def validate_posting_structure(spark: SparkSession, root: str) -> DataFrame:
    """Commands with missing fields, too few legs or non-positive amounts are refused."""
    r = po.structure_reason()
    return Tables(spark, root).posting_commands.select("seq", r.isNull().alias("valid"), r.alias("reason"))


def validate_posting_balance(spark: SparkSession, root: str) -> DataFrame:
    """Structurally valid commands whose debits and credits differ in a currency."""
    c = Tables(spark, root).posting_commands.where(po.structure_reason().isNull())
    r = po.balance_reason()
    return c.select("seq", r.isNull().alias("balanced"), r.alias("reason"))


def validate_effective_date(spark: SparkSession, root: str) -> DataFrame:
    """Commands dated after the UTC day they were processed."""
    c = Tables(spark, root).posting_commands.where(F.col("effective_date").isNotNull())
    r = po.date_reason()
    return c.select("seq", r.isNull().alias("in_range"), r.alias("reason"))


def validate_posting_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Structurally valid commands naming an unknown or closed account, first in leg order."""
    t = Tables(spark, root)
    c = t.posting_commands.where(po.structure_reason().isNull())
    bad = po.account_reasons(c, t.accounts)
    return c.select("seq").join(bad, "seq", "left")


def idempotency_gate(spark: SparkSession, root: str) -> DataFrame:
    """Each command's key as first use, duplicate or collision."""
    t = Tables(spark, root)
    return po.idempotency_gate(t.posting_commands, t.ledger_postings)


def explode_legs(spark: SparkSession, root: str) -> DataFrame:
    """One journal-shaped row per command leg with the signed amount."""
    return po.explode_legs(Tables(spark, root).posting_commands)


def _checked(t: Tables) -> DataFrame:
    return po.with_checks(t.posting_commands, t.accounts)


def enforce_floor(spark: SparkSession, root: str) -> DataFrame:
    """Valid commands accepted or refused on balance floors, in arrival order."""
    t = Tables(spark, root)
    return po.enforce_floor(_checked(t), t.accounts, t.account_balances)


def update_balances(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot after applying every valid command's legs, written as the new snapshot."""
    t = Tables(spark, root)
    valid = _checked(t).where(F.col("reason").isNull())
    out = po.update_balances(t.account_balances, po.explode_legs(valid))
    return materialize(spark, out, job_dir(spark, "update_balances", root))


def fold_group_components(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose commands must be folded together."""
    t = Tables(spark, root)
    return po.customer_components(t.posting_commands, t.accounts)


def posting_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each command of the batch comes to, and which earlier command a duplicate repeats.

    A key that the ledger held before is never applied again, so the applied
    command with a duplicate's key, if there is one, is what it repeats.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    decided = po.fold_postings(_checked(t), t.accounts, t.account_balances, t.ledger_postings, use_keys=True).checkpoint()
    keyed = decided.join(t.posting_commands.select("seq", "idempotency_key"), "seq")
    applied = keyed.where("status = 'APPLIED'").select("idempotency_key", F.col("seq").alias("_first"))
    return keyed.join(applied, "idempotency_key", "left").select(
        "seq", "status", "reason", F.when(F.col("status") == "DUPLICATE", F.col("_first")).alias("original_seq"), "breach_account_id", "shortfall"
    )


def post_command_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole posting job: validate, de-duplicate and apply all-or-nothing.

    Returns one outcome per command (APPLIED, DUPLICATE or REJECTED with a
    reason). Writes the journal legs of applied commands under the batch's
    partitions, the new accepted keys and the updated balance snapshot.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "post_command_batch", root)
    commands = t.posting_commands
    outcomes = materialize(
        spark, po.fold_postings(_checked(t), t.accounts, t.account_balances, t.ledger_postings, use_keys=True), out + "/outcomes"
    )
    legs = materialize(spark, po.journal_from_outcomes(commands, outcomes), out + "/legs")
    processed_until = commands.agg(F.max("processed_at").cast("string")).first()[0]
    append_postings(legs, out + "/journal", "posting-batch")
    write_table(t.ledger_postings.unionByName(jr.accepted_keys(legs)), out + "/ledger_postings")
    write_table(jr.apply_legs(t.account_balances, legs, processed_until).drop("legs_applied"), out + "/account_balances")
    return outcomes
