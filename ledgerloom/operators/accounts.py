"""The account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATABLE = ("customer_id", "type", "currency", "status")


def upsert_accounts(accounts: DataFrame, updates: DataFrame, order_by: str | None = None) -> DataFrame:
    """Insert unknown ids; overwrite owner, type, currency and status of known ones.

    A known id keeps its ``created_at``. When an id has several updates,
    the last by ``order_by`` (or any one, if the column is not given) wins,
    picked by a ``max_by`` aggregate rather than a sort.
    """
    if order_by:
        latest = updates.groupBy("id").agg(F.max_by(F.struct(*UPDATABLE, "created_at"), order_by).alias("_u"))
    else:
        latest = updates.groupBy("id").agg(F.max(F.struct(*UPDATABLE, "created_at")).alias("_u"))
    u = latest.select("id", *[F.col(f"_u.{c}").alias(f"_u_{c}") for c in UPDATABLE], F.col("_u.created_at").alias("_u_created_at"), F.lit(True).alias("_has"))
    j = accounts.join(u, "id", "full_outer")
    has = F.col("_has").isNotNull()
    return j.select(
        "id",
        *[F.when(has, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATABLE],
        F.coalesce(F.col("created_at"), F.col("_u_created_at")).alias("created_at"),
    )


__all__ = ["upsert_accounts"]
