"""The inbound event feed: broker records, read once each.

Records carry ``topic, partition, offset, timestamp, key, value``. A record
read again after a consumer restart repeats the whole row, so the readers
keep one row per (topic, partition, offset). Offline the feed is a Parquet
table; live it is a Kafka topic with the same columns (see
:func:`ledgerloom.streaming.sources.kafka_records`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def as_records(raw: DataFrame) -> DataFrame:
    """Rename the broker append time to ``record_time`` and fix the column order."""
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"), "key", "value")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per broker record; copies of a re-read record are identical."""
    return as_records(raw).dropDuplicates(RECORD_KEY)


def read_event_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with its fixed schema, each broker record once.

    Copies are rare, so dropping them before the shuffle would only sort all
    payloads once more.
    """
    return distinct_records(read_table(spark, root, "ledger_events").repartition(*RECORD_KEY))
