"""Intake and monitoring jobs over the inbound event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import commands as cmd
from ledgerloom.operators import intake, monitoring
from ledgerloom.operators.positions import withdrawal_status as lookup_withdrawals
from ledgerloom.session import job_dir
from ledgerloom.sources import feed
from ledgerloom.sources.sinks import materialize, write_table
from ledgerloom.sources.tables import Tables, read_table


def classified_feed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed records with their typed fields and the first check they fail."""
    return intake.classify(feed.read_event_records(spark, root))


def read_event_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed, each broker record once."""
    return feed.read_event_records(spark, root)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record's JSON payload as the typed envelope, or malformed."""
    d = intake.decode(feed.read_event_records(spark, root))
    return d.select("topic", "partition", "offset", "malformed", *intake.EVENT_COLUMNS)


def check_partition_key(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records whose key is not the customer id are refused."""
    d = intake.decode(feed.read_event_records(spark, root)).where(~F.col("malformed"))
    reason = intake.partition_key_reason(d)
    return d.select("topic", "partition", "offset", reason.isNull().alias("key_ok"), reason.alias("reason"))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed, correctly keyed records routed to ORDER or CASH by exact type."""
    d = intake.decode(feed.read_event_records(spark, root)).where(~F.col("malformed"))
    d = d.where(intake.partition_key_reason(d).isNull())
    kind = intake.command_kind(F.col("event_type"))
    return d.select(
        "topic", "partition", "offset", "event_type", kind.alias("command_kind"),
        F.when(kind.isNull(), F.lit("UNSUPPORTED_EVENT_TYPE")).alias("reason"),
    )


def validate_event_commands(spark: SparkSession, root: str) -> DataFrame:
    """Required fields and positive amounts of routed records."""
    c = classified_feed(spark, root).where(F.col("reason").isNull() | (F.col("reason") == "INVALID_FIELD"))
    return c.select("topic", "partition", "offset", "event_type", "reason", "fill_fields_missing")


def dead_letter_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record refused before ledger state is read, written as the dead-letter table."""
    dlq = intake.dead_letters(classified_feed(spark, root))
    path = job_dir(spark, "dead_letter_records", root)
    write_table(dlq, path)
    return spark.read.schema(dlq.schema).parquet(path)


def decode_and_quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """The whole intake: typed commands out, refused records to the dead letters.

    The classified feed is written once and both tables are derived from it,
    each replacing its previous output, so a rerun never appends twice.
    """
    out = job_dir(spark, "decode_and_quarantine_feed", root)
    classified = materialize(spark, classified_feed(spark, root), out + "/classified")
    write_table(intake.commands(classified), out + "/commands")
    write_table(intake.dead_letters(classified), out + "/dead_letters")
    return spark.read.parquet(out + "/commands")


def feed_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed, stateless-valid commands of the feed (not written)."""
    return intake.commands(classified_feed(spark, root))


def event_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Whole seconds from event time to append time for each well-formed record."""
    return monitoring.event_staleness(intake.decode(feed.read_event_records(spark, root)))


def processing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records passed on and dead-lettered per topic and event type."""
    return monitoring.processing_counts(classified_feed(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-read copies and resent payloads per partition."""
    return monitoring.duplicate_delivery_report(read_table(spark, root, "ledger_events"))


def dead_letter_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Append-time minutes with their dead-letter rate and the breaker flag."""
    return monitoring.failure_windows(classified_feed(spark, root))


def staleness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail staleness per topic."""
    return monitoring.staleness_quantiles(event_staleness(spark, root))


def check_order_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Order events whose owner or accounts differ from the stored order."""
    return cmd.check_order_ownership(feed_commands(spark, root), Tables(spark, root).order_states)


def deposit_postings(spark: SparkSession, root: str) -> DataFrame:
    """Deposit postings, once per event id."""
    t = Tables(spark, root)
    return cmd.deposit_postings(feed_commands(spark, root), t.accounts, t.ledger_postings)


def withdrawal_status(spark: SparkSession, root: str) -> DataFrame:
    """Stored status of every withdrawal the feed mentions, before the feed applies."""
    ids = cmd.mentioned_withdrawals(feed_commands(spark, root))
    return lookup_withdrawals(ids, Tables(spark, root).withdrawal_requests)


def event_contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types per event type and schema version, to check producers against the compatibility policy."""
    return monitoring.event_contract(feed.read_event_records(spark, root))
