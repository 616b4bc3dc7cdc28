"""Kept journal sums: equal to a sum over everything, and made from new files only."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import reconciliation as ops
from ledgerloom.plans import reconciliation as rec
from ledgerloom.sources.tables import read_table


def _sums(df):
    return sorted(map(tuple, df.select("account_id", "balance").collect()), key=repr)


@pytest.fixture
def grown(spark, small, tmp_path):
    """A journal in several files, and legs that arrive later."""
    legs = read_table(spark, small, "journal_entries")
    late = F.crc32("id") % 5 == 0
    path = str(tmp_path / "journal_entries.parquet")
    legs.where(~late).repartition(3).write.parquet(path)
    return str(tmp_path), path, legs.where(late)


def test_only_new_files_are_read(spark, grown):
    root, path, late = grown
    assert _sums(rec.journal_totals(spark, root)) == _sums(ops.rebuild_balances(read_table(spark, root, "journal_entries")))
    late.write.mode("append").parquet(path)
    want = _sums(ops.rebuild_balances(read_table(spark, root, "journal_entries")))
    # Made unreadable on purpose: the files already counted, with their sizes and times as before.
    counted = [Path(r.path.removeprefix("file:")) for r in spark.read.parquet(rec.job_dir(spark, "journal_totals", root) + "/1/files").collect()]
    assert len(counted) == 3
    for file in counted:
        times = os.stat(file)
        file.write_bytes(bytes(times.st_size))
        os.utime(file, ns=(times.st_atime_ns, times.st_mtime_ns))
    assert _sums(rec.journal_totals(spark, root)) == want
    assert _sums(rec.journal_totals(spark, root)) == want


def test_a_replaced_journal_is_summed_anew(spark, grown):
    root, path, late = grown
    late = spark.createDataFrame(late.collect(), late.schema)
    rec.journal_totals(spark, root)
    late.write.mode("overwrite").parquet(path)
    assert _sums(rec.journal_totals(spark, root)) == _sums(ops.rebuild_balances(read_table(spark, root, "journal_entries")))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mismatches_are_those_of_the_whole_journal(spark, request, folder):
    root = request.getfixturevalue(folder)
    journal, balances = read_table(spark, root, "journal_entries"), read_table(spark, root, "account_balances")
    want = ops.snapshot_mismatches(journal, balances, rec.AS_OF)
    assert sorted(map(tuple, rec.snapshot_mismatches(spark, root).collect())) == sorted(map(tuple, want.collect()))
