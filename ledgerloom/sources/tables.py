"""Read ledger tables with their declared schemas.

A folder of tables holds one ``<name>.parquet`` per table. Readers always
pass the schema from :mod:`ledgerloom.schemas`, so a file with a drifted
schema fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``, read with its fixed schema."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a stored table: ``path``, ``length`` and ``modificationTime``. None of them is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(table_path(root, name)).select("path", "length", "modificationTime")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).journal_entries``.

    ``newer`` holds tables as a job left them; they stand in for the stored ones.
    """

    def __init__(self, spark: SparkSession, root: str, **newer: DataFrame):
        self.spark = spark
        self.root = root
        self.newer = newer

    def having(self, **newer: DataFrame) -> Tables:
        """The same ledger after a job that left these tables."""
        return Tables(self.spark, self.root, **{**self.newer, **newer})

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            if name in self.newer:
                return self.newer[name]
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_journal(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Journal legs with ``first_day <= effective_date <= last_day``, read with its schema.

    On a store partitioned by ``effective_month`` (see
    :func:`ledgerloom.sources.sinks.append_journal`) the month predicate
    prunes partitions, so only the months the range touches are listed and
    read; the date predicate is pushed into the Parquet scan as well, where
    row-group statistics skip the rest.
    """
    from pyspark.sql import functions as F

    use_utc(spark)
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    in_range = (F.col("effective_date") >= lo) & (F.col("effective_date") <= hi)
    if _is_month_store(spark, path):
        from pyspark.sql import types as T

        layout = T.StructType(
            schemas.JOURNAL_ENTRIES.fields
            + [T.StructField("effective_month", T.StringType()), T.StructField("batch_id", T.StringType())]
        )
        store = spark.read.schema(layout).parquet(path)
        months = (F.col("effective_month") >= F.date_format(lo, "yyyy-MM")) & (F.col("effective_month") <= F.date_format(hi, "yyyy-MM"))
        return store.where(months & in_range).select(*schemas.JOURNAL_ENTRIES.fieldNames())
    return spark.read.schema(schemas.JOURNAL_ENTRIES).parquet(path).where(in_range)


def _is_month_store(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(s.getPath().getName().startswith("effective_month=") for s in fs.listStatus(hpath))


def scan_table(
    spark: SparkSession, source: str, table: str, dates: tuple[str, str] | None = None, jdbc_options: dict | None = None
) -> DataFrame:
    """A ledger table from a tables folder or, for a ``jdbc:`` source, from a database.

    A date range on the journal reads only the months concerned (see
    :func:`scan_journal`); on a database it becomes a pushed-down predicate.
    """
    from pyspark.sql import functions as F

    if source.startswith("jdbc:"):
        df = spark.read.jdbc(source, table, properties=jdbc_options or {})
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[table].fields])
        if dates and table == "journal_entries":
            df = df.where(F.col("effective_date").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
        return df
    if dates and table == "journal_entries":
        return scan_journal(spark, table_path(source, table), *dates)
    return read_table(spark, source, table)
