"""Bulk loading of posting, order and cash commands into one command shape.

Commands arrive as JSON lines (or Parquet) in the field names of their
request bodies. Each kind is read with its own explicit schema, money as
``decimal(20,8)`` (exact, quoted or not), and renamed to the snake_case
columns the ledger jobs use. ``unionByName(allowMissingColumns=True)``
then lines the kinds up, absent fields becoming nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import EVENT_ID_FIELDS, EVENT_MONEY_FIELDS, MONEY

POSTING_REQUEST = T.StructType([
    T.StructField("idempotencyKey", T.StringType()), T.StructField("eventType", T.StringType()),
    T.StructField("referenceId", T.StringType()), T.StructField("effectiveDate", T.DateType()),
    T.StructField("legs", T.ArrayType(T.StructType([
        T.StructField("accountId", T.StringType()), T.StructField("direction", T.StringType()),
        T.StructField("amount", MONEY), T.StructField("currency", T.StringType()),
    ]))),
    T.StructField("seq", T.LongType()), T.StructField("processedAt", T.TimestampType()),
])
EVENT_REQUEST = T.StructType(
    [T.StructField(f, T.StringType()) for f, _ in EVENT_ID_FIELDS]
    + [T.StructField(f, MONEY) for f, _ in EVENT_MONEY_FIELDS]
    + [T.StructField("eventType", T.StringType()), T.StructField("currency", T.StringType()),
       T.StructField("seq", T.LongType()), T.StructField("processedAt", T.TimestampType())]
)

KINDS = ("posting", "order", "cash")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def load_commands(spark: SparkSession, path: str, kind: str, fmt: str = "json") -> DataFrame:
    """Commands of one ``kind`` (posting, order or cash) in the ledger's column names."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    if kind == "posting":
        raw = _read(spark, path, POSTING_REQUEST, fmt)
        legs = F.transform("legs", lambda l: F.when(l.isNotNull(), F.struct(
            l["accountId"].alias("account_id"), l["direction"].alias("direction"), l["amount"].alias("amount"),
            l["currency"].alias("currency"),
        )))
        return raw.select(
            "seq", F.col("processedAt").alias("processed_at"), F.col("idempotencyKey").alias("idempotency_key"),
            F.col("eventType").alias("event_type"), F.col("referenceId").alias("reference_id"),
            F.col("effectiveDate").alias("effective_date"), legs.alias("legs"), F.lit(kind).alias("command_kind"),
        )
    raw = _read(spark, path, EVENT_REQUEST, fmt)
    cols = [F.lower(F.col(f)).alias(c) for f, c in EVENT_ID_FIELDS] + [F.col(f).alias(c) for f, c in EVENT_MONEY_FIELDS]
    return raw.select(
        "seq", F.col("processedAt").alias("processed_at"), F.col("eventType").alias("event_type"), "currency", *cols,
        F.lit(kind).alias("command_kind"),
    )


def load_all(spark: SparkSession, paths: dict[str, str], fmt: str = "json") -> DataFrame:
    """Every kind in ``paths`` (kind -> path) in one DataFrame."""
    parts = [load_commands(spark, p, k, fmt) for k, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
