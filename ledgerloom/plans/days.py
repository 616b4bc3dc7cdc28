"""The ledger's day: every job of a day on the ledger that the job before left."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import __version__, schemas
from ledgerloom.functions import as_money, money_sum, signed_amount
from ledgerloom.operators import intake
from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators import posting as po
from ledgerloom.operators import reconciliation as rec
from ledgerloom.operators import settlement as st
from ledgerloom.plans.feed import classified_feed
from ledgerloom.plans.reconciliation import log_reconciliation, periodic_findings, run_id
from ledgerloom.plans.replay import INPUTS, apply_commands, tables_version
from ledgerloom.plans.settlement import settle_on
from ledgerloom.plans.sweeps import expire_on, time_out_on
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import materialize, read_if_there, write_table
from ledgerloom.sources.tables import Tables

DAY = "2026-12-01"


def run_day(spark: SparkSession, t: Tables, records: DataFrame, day: str, out: str, postings: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """One day on the ledger ``t``: how it changed each account, and the ledger it leaves for the next day.

    With ``postings``, the posting commands processed that day are decided
    among the feed's events, in order of time, and have a column of their own.

    ``records`` are classified feed records; those appended on the UTC day
    ``day`` apply in order. At midnight, idle holds expire and unanswered
    withdrawals time out; then the batch of the next day settles, unless it is
    done already. Everything is written under ``out``, a folder per step, and
    a repeated run of the same day on the same ledger replaces it.
    """
    tomorrow = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    midnight = tomorrow + "T00:00:00Z"
    opening = t.account_balances
    today = materialize(spark, records.where(F.to_date("record_time") == F.lit(day).cast("date")), out + "/records")
    materialize(spark, intake.dead_letters(today), out + "/dead_letters")
    commands = intake.commands(today)
    if postings is not None:
        checked = po.with_checks(postings.where(F.to_date("processed_at") == F.lit(day).cast("date")), t.accounts)
        commands = commands.unionByName(lc.posting_rows(checked, t.accounts), allowMissingColumns=True)
    _, t = apply_commands(spark, t, commands, out + "/feed")
    _, t = expire_on(spark, t, midnight, out + "/expiry")
    _, t = time_out_on(spark, t, midnight, out + "/timeout")
    steps = {"feed": "feed", "expiry": "sweep", "timeout": "sweep"}
    done = t.settlement_batches.where((F.col("batch_id") == st.batch_id_for(tomorrow)) & (F.col("status") == "DONE"))
    if done.isEmpty():
        posted = reduce(DataFrame.unionByName, [spark.read.schema(schemas.JOURNAL_ENTRIES).parquet(f"{out}/{folder}/legs") for folder in steps])
        _, t = settle_on(spark, t, tomorrow, out + "/settlement", posted)
        steps["settlement"] = "settlement"

    own = lambda folder, step: spark.read.parquet(f"{out}/{folder}/legs").select("account_id", "idempotency_key", signed_amount().alias("change"), F.lit(step).alias("step"))
    legs = reduce(DataFrame.unionByName, [own(*s) for s in steps.items()])
    parts = ["feed", "sweep", "settlement"]
    if postings is not None:
        parts.insert(1, "command")
        keys = spark.read.parquet(out + "/feed/outcomes").where("command_kind = 'POSTING' AND status = 'APPLIED'").select("idempotency_key", F.lit("command").alias("_of"))
        legs = legs.join(keys, "idempotency_key", "left").withColumn("step", F.when(F.col("step") == "feed", F.coalesce("_of", "step")).otherwise(F.col("step")))
    change = lambda step: money_sum(F.when(F.col("step") == step, F.col("change"))).alias(f"{step}_change")
    changes = legs.groupBy("account_id").agg(*map(change, parts))
    before = as_money(F.coalesce("balance", F.lit(0)))
    report = changes.join(opening.select("account_id", "balance"), "account_id", "left").select(
        "account_id", before.alias("opening_balance"), *[f"{p}_change" for p in parts],
        as_money(reduce(lambda a, b: a + b, [F.col(f"{p}_change") for p in parts], before)).alias("closing_balance"),
    )
    return report, t


def run_ledger_day(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """What the feed, the sweeps and the settlement of a day changed on each account they posted to."""
    return run_day(spark, Tables(spark, root), classified_feed(spark, root), day, f"{job_dir(spark, 'run_ledger_day', root)}/{day}")[0]


def close_day(spark: SparkSession, t: Tables, records: DataFrame, postings: DataFrame, day: str, out: str) -> tuple[DataFrame, Tables]:
    """:func:`run_day` with posting commands, and then the closed ledger reconciled.

    Snapshot drift, unbalanced postings and differences from the bank's totals
    of the day are merged into the issues of the ledger that is handed on. Each
    check is logged once, under the run that its issues name.
    """
    report, t = run_day(spark, t, records, day, out, postings)
    midnight = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat() + "T00:00:00Z"
    found = materialize(spark, periodic_findings(t, midnight), out + "/found")
    unlike = materialize(spark, rec.bank_mismatches(t.account_balances, t.accounts, t.bank_statements, day), out + "/bank_mismatches")
    issues = rec.upsert_issues(t.reconciliation_issues, found, run_id("PERIODIC", midnight), midnight)
    issues = rec.upsert_issues(issues, rec.found_from_bank(unlike), run_id("BANK_DAILY", midnight), midnight)
    issues = materialize(spark, issues, out + "/reconciliation_issues")
    drifted, broken = found.agg(F.count_if(F.col("issue_type") == "SNAPSHOT_MISMATCH"), F.count_if(F.col("issue_type") == "JOURNAL_INVARIANT")).first()
    log_reconciliation(spark, out + "/reconciliation_runs", midnight, "PERIODIC", "DONE", drifted, broken, None)
    log_reconciliation(spark, out + "/reconciliation_runs", midnight, "BANK_DAILY", "DONE", unlike.count(), 0, None)
    return report, t.having(reconciliation_issues=issues)


def close_ledger_day(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """The end-of-day run over feed and posting commands: what it changed on each account.

    A day that was closed on the same tables is reported again, not decided again.
    """
    t = Tables(spark, root)
    out = f"{job_dir(spark, f'close-ledger-day-v{__version__}', root)}/{day}/{tables_version(t, (*INPUTS, 'posting_commands', 'journal_entries', 'settlement_batches'))}"
    if read_if_there(spark, out + "/closed", "day string").isEmpty():
        report, _ = close_day(spark, t, classified_feed(spark, root), t.posting_commands, day, out)
        write_table(report, out + "/report")
        write_table(spark.createDataFrame([(day,)], "day string"), out + "/closed")
    return spark.read.parquet(out + "/report")
