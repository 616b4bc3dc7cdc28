"""Session settings and the shared folders a job may write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "ledgerloom.store"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerloom") -> SparkSession:
    """A session with the settings every ledger job assumes.

    The session zone is UTC because effective dates are UTC calendar days,
    and adaptive execution is on so that shuffle partition counts and skewed
    joins are re-planned at runtime.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Dates in the ledger are UTC days; every job runs with a UTC session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    # Spark adds a folder of its own per application; the shared one is its parent.
    found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/").rpartition("/")[0] if found else None


def store_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables.

    ``ledgerloom.store`` wins when set; otherwise the configured checkpoint
    folder, and last the SQL warehouse folder. All three are cluster-wide
    locations, never a machine-local temporary folder.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        # Without any setting, the checkpoints lie inside the store.
        inside = ckpt.rstrip("/").removesuffix("/_checkpoints")
        return inside if inside.endswith("/ledgerloom-store") else ckpt.rstrip("/") + "/ledgerloom-store"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerloom-store"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    found = checkpoint_dir(spark)
    if not found:
        found = store_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Deterministic output folder of ``job`` run over the tables in ``source``.

    A rerun over the same source lands in the same folder and overwrites its
    own output, so a retried job never appends twice.
    """
    tag = hashlib.sha256(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{store_root(spark)}/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job whose output is read back at once."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"
