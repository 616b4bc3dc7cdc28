"""Event replay: the mixed order and cash feed applied to the stored ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import __version__
from ledgerloom.operators import intake
from ledgerloom.operators import journal as jr
from ledgerloom.operators import lifecycle as lc
from ledgerloom.plans.feed import classified_feed, feed_commands
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import append_postings, materialize, write_table
from ledgerloom.sources.tables import Tables

OUTCOME_COLUMNS = [
    "topic", "partition", "offset", "record_time", "customer_id", "event_type", "status", "reason",
    "idempotency_key", "entry_group_id", "breach_account_id", "shortfall",
]


INPUTS = ("ledger_events", "accounts", "account_balances", "ledger_postings", "order_states", "withdrawal_requests")


def decide_commands(commands: DataFrame, t: Tables) -> DataFrame:
    """What each feed command comes to on the ledger ``t``, applied in order."""
    return lc.replay(commands, t.accounts, t.account_balances, t.ledger_postings, t.order_states, t.withdrawal_requests)


def tables_version(t: Tables, names: tuple[str, ...] = INPUTS) -> str:
    """A name for the present state of the tables that a replay reads, from the names, sizes and times of their files."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    files = reduce(DataFrame.unionByName, [getattr(t, name).select(file) for name in names]).distinct()
    found = files.agg(F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return f"{found['n']}-{(found['files'] or 0) % 2**64:016x}"


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per stateless-valid feed command, with posted legs and state rows.

    The replay runs once for each state of the tables. Its outcomes are kept,
    and every report on them reads what is kept; a changed table file or a
    new release of this package starts a new replay.
    """
    store = f"{job_dir(spark, f'replay-outcomes-v{__version__}', root)}/{tables_version(Tables(spark, root))}"
    try:
        spark.read.schema("complete boolean").parquet(store + "/complete")
    except AnalysisException:
        write_table(decide_commands(feed_commands(spark, root), Tables(spark, root)), store + "/outcomes")
        write_table(spark.range(1).select(F.lit(True).alias("complete")), store + "/complete")
    return spark.read.schema(lc.OUTCOME).parquet(store + "/outcomes")


def decisions(decided: DataFrame) -> DataFrame:
    """What was decided on each record, and the money it moved."""
    return decided.select("topic", "partition", "offset", "status", "reason", lc.posted_amount().cast("decimal(20,8)").alias("posted_amount"))


def record_outcomes(decided: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """One row per feed record: what was decided on it, and the money it moved.

    Records refused before any ledger state is read are REJECTED like others.
    """
    return decisions(decided).unionByName(
        dead_letters.select("topic", "partition", "offset", F.lit("REJECTED").alias("status"), "reason", F.lit(None).cast("decimal(20,8)").alias("posted_amount"))
    )


def replay_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What the replay decides on every distinct record of the feed, dead letters included."""
    return record_outcomes(outcomes(spark, root), intake.dead_letters(classified_feed(spark, root)))


def replay_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed in order and write the ledger it leaves.

    Writes the journal legs of applied postings (month and batch
    partitioned), the accepted keys, the balance snapshot, and the order and
    withdrawal tables. Returns one outcome per command: APPLIED, DUPLICATE,
    NO_OP or REJECTED with its reason.
    """
    return apply_commands(spark, Tables(spark, root), feed_commands(spark, root), job_dir(spark, "replay_event_feed", root))[0]


def apply_commands(spark: SparkSession, t: Tables, commands: DataFrame, out: str) -> tuple[DataFrame, Tables]:
    """Apply feed commands to the ledger ``t``: their outcomes, and the ledger they leave, written under ``out``."""
    result = materialize(spark, decide_commands(commands, t), out + "/outcomes")
    return result.select(*OUTCOME_COLUMNS), ledger_after(spark, t, result, commands, out)


def ledger_after(spark: SparkSession, t: Tables, result: DataFrame, commands: DataFrame, out: str) -> Tables:
    """The ledger that the outcomes ``result`` of ``commands`` make of ``t``, written under ``out``."""
    top = t.journal_entries.agg(F.max("seq")).first()[0]
    legs = materialize(spark, lc.journal_of(result, 0 if top is None else int(top) + 1, commands if "effective_date" in commands.columns else None), out + "/legs")
    processed_until = result.agg(F.max("record_time").cast("string")).first()[0]
    append_postings(legs, out + "/journal", "feed-replay")
    left = {
        "ledger_postings": t.ledger_postings.unionByName(jr.accepted_keys(legs)),
        "account_balances": jr.apply_legs(t.account_balances, legs, processed_until).drop("legs_applied"),
        "order_states": lc.current_orders(result, t.order_states),
        "withdrawal_requests": lc.current_withdrawals(result, t.withdrawal_requests),
    }
    left = {name: materialize(spark, rows, f"{out}/{name}") for name, rows in left.items()}
    return t.having(journal_entries=jr.with_legs(t.journal_entries, legs), **left)


def _of(spark: SparkSession, root: str, *event_types: str) -> DataFrame:
    return outcomes(spark, root).where(F.col("event_type").isin(*event_types)).select(*OUTCOME_COLUMNS)


def order_hold_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of ORDER_CREATED events: hold placed, no-op or refused."""
    return _of(spark, root, "ORDER_CREATED")


def order_fill_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of ORDER_FILL events."""
    return _of(spark, root, "ORDER_FILL")


def order_release_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of ORDER_CANCELLED and ORDER_REJECTED events."""
    return _of(spark, root, "ORDER_CANCELLED", "ORDER_REJECTED")


def withdrawal_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of WITHDRAWAL_REQUESTED events."""
    return _of(spark, root, "WITHDRAWAL_REQUESTED")


def withdrawal_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of bank confirmations."""
    return _of(spark, root, "WITHDRAWAL_CONFIRMED")


def withdrawal_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of bank rejections."""
    return _of(spark, root, "WITHDRAWAL_REJECTED")


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table after the feed: one row per order."""
    return lc.current_orders(outcomes(spark, root), Tables(spark, root).order_states)


def current_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """The withdrawal table after the feed: one row per withdrawal."""
    return lc.current_withdrawals(outcomes(spark, root), Tables(spark, root).withdrawal_requests)


def replay_refusal_windows(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of the replayed feed with ten or more decisions and five percent or more refused."""
    from ledgerloom.operators.monitoring import refusal_windows

    return refusal_windows(outcomes(spark, root))


def replay_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Replayed commands per event type, status and reason, with the amount they posted.

    The processing counters of a live consumer, restated over the whole feed:
    how many events were applied, were duplicates or no-ops, or were refused
    and why.
    """
    out = outcomes(spark, root)
    posted = F.coalesce(lc.posted_amount(), F.lit(0))
    return out.groupBy("event_type", "status", "reason").agg(
        F.count(F.lit(1)).alias("events"), F.sum(posted).cast("decimal(30,8)").alias("posted_amount")
    )
