"""The event replay as a stream: each micro-batch applied to the ledger that the last one left.

A micro-batch is decided by the same rules as the batch replay, against the
stored tables and all changes of earlier micro-batches. Keys, orders,
withdrawals and accounts are therefore shared by all customers, and nothing is
forgotten with time. Each micro-batch writes its dead letters, outcomes,
journal legs, accepted keys, balances, orders and withdrawals before the
stream notes it as done; one that is repeated after a failure replaces what it
wrote. Records read again are dropped by their place in the feed.

Records apply in the order of micro-batches, and inside one by append time,
partition and offset. When the feed arrives in append-time order, the outcomes
are those of one replay over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import intake
from ledgerloom.operators import journal as jr
from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators.positions import buying_power
from ledgerloom.plans.replay import OUTCOME_COLUMNS, record_outcomes
from ledgerloom.sources.chain import LedgerChain
from ledgerloom.streaming.jobs import DEAD_LETTER_SCHEMA, Paths, _classified
from ledgerloom.streaming.sinks import prefer_rocksdb_state
from ledgerloom.streaming.sources import event_stream, file_pattern

# Journal numbers kept free for the postings of one micro-batch.
NUMBERS = 1_000_000_000
BY_SIZE = "spark.sql.adaptive.enabled"


def apply_records(chain: LedgerChain, records: DataFrame, batch: int, first_seq: int) -> None:
    """Decide the classified ``records`` on the ledger before ``batch`` and write what they change.

    Postings are numbered from ``first_seq`` on, each batch in a range of its own.
    """
    records = chain.save("records", batch, records)
    chain.save("dead_letters", batch, intake.dead_letters(records))
    t = chain.at(batch)
    decided = lc.replay(intake.commands(records), t.accounts, t.account_balances, t.ledger_postings, t.order_states, t.withdrawal_requests)
    outcomes = chain.save("outcomes", batch, decided)
    until = outcomes.agg(F.max("record_time").cast("string")).first()[0]
    legs = chain.save("journal_entries", batch, lc.journal_of(outcomes, first_seq + batch * NUMBERS))
    chain.change("ledger_postings", batch, jr.accepted_keys(legs))
    chain.change("account_balances", batch, jr.apply_legs(t.account_balances, legs, until).where("legs_applied > 0"))
    chain.change("order_states", batch, lc.changed_orders(outcomes))
    chain.change("withdrawal_requests", batch, lc.changed_withdrawals(outcomes))


def start_event_feed(
    spark: SparkSession, source: str, root: str, sink: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Follow the feed in ``source`` from the ledger in ``root`` on, writing all changes under ``sink``."""
    prefer_rocksdb_state(spark)
    chain = LedgerChain(spark, root, sink)
    top = chain.stored.journal_entries.agg(F.max("seq")).first()[0]
    first_seq = 0 if top is None else int(top) + 1
    records = _classified(event_stream(spark, source, files_per_batch))

    def apply(some: DataFrame, batch: int) -> None:
        # A stream's session plans without regard to sizes. The ledger needs them: a customer may have much of the feed.
        conf = some.sparkSession.conf
        before = conf.get(BY_SIZE)
        conf.set(BY_SIZE, "true")
        try:
            apply_records(LedgerChain(some.sparkSession, root, sink), some, batch, first_seq)
        finally:
            conf.set(BY_SIZE, before)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_event_feed(spark: SparkSession, source: str, root: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> LedgerChain:
    """Apply all input there is and return the ledger it leaves."""
    start_event_feed(spark, source, root, sink, checkpoint, files_per_batch=files_per_batch).awaitTermination()
    return LedgerChain(spark, root, sink)


def _followed(spark: SparkSession, root: str) -> LedgerChain:
    p = Paths(spark, "stream_event_feed", root)
    return run_event_feed(spark, file_pattern(root, "ledger_events"), root, p.sink, p.checkpoint)


def stream_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """The replay run as a checkpointed stream: one outcome per feed command."""
    return _followed(spark, root).rows("outcomes", lc.OUTCOME).select(*OUTCOME_COLUMNS)


def stream_event_feed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What the stream decided on every record of the feed, dead letters included."""
    chain = _followed(spark, root)
    return record_outcomes(chain.rows("outcomes", lc.OUTCOME), chain.rows("dead_letters", DEAD_LETTER_SCHEMA))


def stream_buying_power(spark: SparkSession, root: str) -> DataFrame:
    """Buying power kept current as the stream applies the feed."""
    t = _followed(spark, root).at()
    return buying_power(t.accounts, t.account_balances)
