"""Reconciliation: journal against snapshot, journal invariants, bank totals.

Each detector returns issue rows with their fingerprint; ``upsert_issues``
merges them into the stored issue table. Nothing here corrects a balance or
a journal row. Every comparison is exact on decimals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import as_money, as_wide_money, fingerprint, money_sum, name_uuid, plain_decimal, signed_amount

DEFAULT_LOOKBACK_HOURS = 4
SNAPSHOT_WINDOW_DAYS = 7


def _since(as_of: str, lookback_hours: int):
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))


def snapshot_mismatches(
    journal: DataFrame, balances: DataFrame, as_of: str, lookback_hours: int = DEFAULT_LOOKBACK_HOURS, totals: DataFrame | None = None
) -> DataFrame:
    """Recently active accounts whose snapshot differs from their all-time journal sum.

    Impacted accounts have a leg created at or after ``as_of - lookback``
    and dated no more than seven days before ``as_of``. ``totals`` holds the
    journal sums (``account_id, balance``) where they are kept; otherwise the
    whole journal is summed for the impacted accounts.
    """
    since = _since(as_of, lookback_hours)
    first_day = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), SNAPSHOT_WINDOW_DAYS)
    impacted = journal.where((F.col("created_at") >= since) & (F.col("effective_date") >= first_day)).select("account_id").distinct()
    if totals is None:
        ledger = journal.join(impacted, "account_id", "left_semi").groupBy("account_id").agg(money_sum(signed_amount()).alias("ledger_balance"))
    else:
        ledger = totals.join(impacted, "account_id", "left_semi").select("account_id", F.col("balance").alias("ledger_balance"))
    out = ledger.join(balances.select("account_id", "balance"), "account_id", "left").select(
        "account_id", as_money(F.coalesce("balance", F.lit(0))).alias("snapshot_balance"), "ledger_balance"
    )
    return out.where(F.col("snapshot_balance") != F.col("ledger_balance")).select(
        "account_id", "snapshot_balance", "ledger_balance",
        F.lit("SNAPSHOT_MISMATCH").alias("issue_type"), F.lit("HIGH").alias("severity"),
        fingerprint("SNAPSHOT_MISMATCH", "account_id").alias("issue_fingerprint"),
    )


def journal_invariant_violations(journal: DataFrame, as_of: str, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Recent entry groups whose debits and credits differ in some currency.

    Groups are picked by a leg dated on or after the UTC day of
    ``as_of - lookback``; their totals are then taken over all their legs.
    """
    since_day = F.to_date(_since(as_of, lookback_hours))
    impacted = journal.where(F.col("effective_date") >= since_day).select("entry_group_id").distinct()
    totals = journal.join(impacted, "entry_group_id", "left_semi").groupBy("entry_group_id", "currency").agg(
        money_sum(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("total_debit"),
        money_sum(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("total_credit"),
    )
    return totals.where(F.col("total_debit") != F.col("total_credit")).select(
        "entry_group_id", "currency", "total_debit", "total_credit",
        F.lit("JOURNAL_INVARIANT").alias("issue_type"), F.lit("CRITICAL").alias("severity"),
        fingerprint("JOURNAL_INVARIANT", "entry_group_id").alias("issue_fingerprint"),
    )


def bank_mismatches(balances: DataFrame, accounts: DataFrame, statements: DataFrame, statement_day: str) -> DataFrame:
    """Settled cash per currency in the snapshot against the bank's total for the day.

    The comparison starts from the statements, so a currency with no
    statement is skipped and one with no accounts totals 0.
    """
    day = statements.where((F.col("statement_date") == F.lit(statement_day).cast("date")) & F.col("total_settled_cash").isNotNull())
    bank = day.dropDuplicates(["currency", "statement_date"]).select("currency", as_wide_money("total_settled_cash").alias("bank_total"))
    settled = accounts.where(F.col("type") == "SETTLED_CASH").select(F.col("id").alias("account_id"), "currency")
    internal = settled.join(balances.select("account_id", "balance"), "account_id", "left").groupBy("currency").agg(
        money_sum("balance", wide=True).alias("internal_total")
    )
    out = bank.join(internal, "currency", "left").select(
        "currency", as_wide_money(F.coalesce("internal_total", F.lit(0))).alias("internal_total"), "bank_total"
    )
    return out.where(F.col("internal_total") != F.col("bank_total")).select(
        "currency", "internal_total", "bank_total",
        F.lit("BANK_STATEMENT_MISMATCH").alias("issue_type"), F.lit("HIGH").alias("severity"),
        fingerprint("BANK_STATEMENT_MISMATCH", "currency", plain_decimal("internal_total"), plain_decimal("bank_total")).alias("issue_fingerprint"),
    )


ISSUE_COLUMNS = ("issue_type", "issue_fingerprint", "severity", "account_id", "reference_id", "details")


def found_from_snapshot(df: DataFrame) -> DataFrame:
    return df.select(
        "issue_type", "issue_fingerprint", "severity", "account_id", F.lit(None).cast("string").alias("reference_id"),
        F.to_json(F.struct(plain_decimal("snapshot_balance").alias("snapshotBalance"), plain_decimal("ledger_balance").alias("ledgerBalance"))).alias("details"),
    )


def found_from_invariants(df: DataFrame) -> DataFrame:
    return df.select(
        "issue_type", "issue_fingerprint", "severity", F.lit(None).cast("string").alias("account_id"),
        F.col("entry_group_id").alias("reference_id"),
        F.to_json(F.struct("currency", plain_decimal("total_debit").alias("totalDebit"), plain_decimal("total_credit").alias("totalCredit"))).alias("details"),
    )


def found_from_bank(df: DataFrame) -> DataFrame:
    return df.select(
        "issue_type", "issue_fingerprint", "severity", F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("reference_id"),
        F.to_json(F.struct("currency", plain_decimal("internal_total").alias("internalTotal"), plain_decimal("bank_total").alias("bankTotal"))).alias("details"),
    )


def group_found(found: DataFrame) -> DataFrame:
    """One row per (issue_type, fingerprint) with how many times it was found.

    A group unbalanced in two currencies is found twice but is one issue;
    the details of the last currency alphabetically are kept.
    """
    return found.groupBy("issue_type", "issue_fingerprint").agg(
        F.max("severity").alias("severity"),
        F.max("account_id").alias("account_id"),
        F.max("reference_id").alias("reference_id"),
        F.max_by("details", "details").alias("details"),
        F.count(F.lit(1)).cast("int").alias("times_found"),
    )


def upsert_issues(stored: DataFrame, found: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """Merge found issues into the stored issue table on (type, fingerprint).

    A repeat adds the times found to ``occurrence_count`` and refreshes run,
    severity, ids, details and ``last_seen_at``, keeping ``first_seen_at``
    and ``resolved``. Stored rows with a null fingerprint never match and
    pass through unchanged. Returns the whole merged table.
    """
    ts = F.lit(as_of).cast("timestamp")
    g = group_found(found).select(*[F.col(c).alias(f"n_{c}") for c in ("issue_type", "issue_fingerprint", "severity", "account_id", "reference_id", "details", "times_found")])
    keyed = stored.where(F.col("issue_fingerprint").isNotNull())
    unkeyed = stored.where(F.col("issue_fingerprint").isNull())
    j = keyed.join(g, (keyed.issue_type == g.n_issue_type) & (keyed.issue_fingerprint == g.n_issue_fingerprint), "full_outer")
    hit = F.col("n_issue_type").isNotNull()
    is_new = F.col("issue_id").isNull()
    new_id = name_uuid(F.concat_ws("|", F.lit("issue"), "n_issue_type", "n_issue_fingerprint"))
    merged = j.select(
        F.when(is_new, new_id).otherwise(F.col("issue_id")).alias("issue_id"),
        F.when(hit, F.lit(run_id)).otherwise(F.col("run_id")).alias("run_id"),
        F.coalesce("issue_type", "n_issue_type").alias("issue_type"),
        F.when(hit, F.col("n_severity")).otherwise(F.col("severity")).alias("severity"),
        F.when(hit, F.col("n_account_id")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(hit, F.col("n_reference_id")).otherwise(F.col("reference_id")).alias("reference_id"),
        F.when(hit, F.col("n_details")).otherwise(F.col("details")).alias("details"),
        F.when(is_new, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_new, F.lit(False)).otherwise(F.col("resolved")).alias("resolved"),
        F.coalesce("issue_fingerprint", "n_issue_fingerprint").alias("issue_fingerprint"),
        F.when(is_new, ts).otherwise(F.col("first_seen_at")).alias("first_seen_at"),
        F.when(hit, ts).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        (F.coalesce("occurrence_count", F.lit(0)) + F.coalesce("n_times_found", F.lit(0))).cast("int").alias("occurrence_count"),
    )
    return merged.unionByName(unkeyed.select(*merged.columns))


def rebuild_balances(journal: DataFrame) -> DataFrame:
    """Signed journal sum per account; version 0 and no last entry id."""
    return journal.groupBy("account_id").agg(money_sum(signed_amount()).alias("balance")).select(
        "account_id", "balance", F.lit(0).cast("long").alias("version"), F.lit(None).cast("string").alias("last_entry_id")
    )


def verify_rebuild(balances: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Accounts where the stored snapshot and the rebuild differ, a missing side being 0."""
    s = balances.select("account_id", F.col("balance").alias("_s"), F.lit(True).alias("in_snapshot"))
    r = rebuilt.select("account_id", F.col("balance").alias("_r"), F.lit(True).alias("in_journal"))
    j = s.join(r, "account_id", "full_outer").select(
        "account_id",
        as_money(F.coalesce("_s", F.lit(0))).alias("snapshot_balance"),
        as_money(F.coalesce("_r", F.lit(0))).alias("rebuilt_balance"),
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
        F.coalesce("in_journal", F.lit(False)).alias("in_journal"),
    )
    return j.where(F.col("snapshot_balance") != F.col("rebuilt_balance")).select(
        "account_id", "snapshot_balance", "rebuilt_balance",
        as_money(F.col("snapshot_balance") - F.col("rebuilt_balance")).alias("difference"), "in_snapshot", "in_journal",
    )


def union_found(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


ISSUE_AGE_BANDS = (("UNDER_1D", 1), ("1D_TO_7D", 7), ("7D_TO_30D", 30))


def open_issue_aging(issues: DataFrame, as_of: str) -> DataFrame:
    """Unresolved issues by type, severity and age since first seen, for triage.

    Bands: under one day, one to seven days, seven to thirty days, and
    OVER_30D. ``occurrences`` sums how often the issues were found.
    """
    age_days = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("first_seen_at")) / F.lit(86_400_000_000)
    band = F.lit("OVER_30D")
    for name, limit in reversed(ISSUE_AGE_BANDS):
        band = F.when(age_days < limit, F.lit(name)).otherwise(band)
    return (
        issues.where(~F.coalesce(F.col("resolved"), F.lit(False)))
        .withColumn("age_band", band)
        .groupBy("issue_type", "severity", "age_band")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.sum(F.col("occurrence_count").cast("long")).alias("occurrences"),
            F.min("first_seen_at").alias("oldest_first_seen_at"),
        )
    )


def customer_balance_drift(journal: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshot minus journal balance summed per customer and currency, where nonzero.

    The per-account comparison of the snapshot rebuild, rolled up so that
    operations can see which customers' positions are off and by how much.
    Accounts that the account table doesn't know add up under null.
    """
    ledger = journal.groupBy("account_id").agg(money_sum(signed_amount()).alias("_j"))
    both = balances.select("account_id", F.col("balance").alias("_s")).join(ledger, "account_id", "full_outer")
    diff = both.select(
        "account_id", (F.coalesce("_s", F.lit(0)) - F.coalesce("_j", F.lit(0))).alias("_d")
    ).where(F.col("_d") != 0)
    owners = accounts.select(F.col("id").alias("account_id"), "customer_id", "currency")
    return diff.join(owners, "account_id", "left").groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("drifted_accounts"), as_money(F.sum("_d")).alias("drift")
    )
