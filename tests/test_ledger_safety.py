"""What must hold when jobs are stopped, repeated or run at size: ranks, journal batches, strict decoding, stable paths."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerloom.functions.columns import name_uuid, plain_decimal, run_uuid
from ledgerloom.operators.intake import decode, dead_letter_event_id
from ledgerloom.operators.posting import blank
from ledgerloom.operators.prefix import global_rank
from ledgerloom.session import store_root
from ledgerloom.sources.sinks import append_postings
from ledgerloom.sources.tables import read_table
from tests.conftest import data_root


def test_ranks_are_one_to_n(spark):
    legs = read_table(spark, str(data_root() / "sf0.1"), "journal_entries").select("id", "seq", "leg_no")
    ranked = global_rank(legs, [F.col("seq"), F.col("leg_no"), F.col("id")], "n")
    n, distinct, low, high = ranked.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert n == distinct == high == legs.count() and low == 1


def test_resumed_batch_keeps_earlier_legs(spark, small, tmp_path):
    journal = read_table(spark, small, "journal_entries").where("idempotency_key IS NOT NULL AND date_format(effective_date, 'yyyy-MM') = '2026-11'")
    middle = journal.approxQuantile("seq", [0.5], 0.0)[0]
    parts = [journal.where(F.col("seq") <= middle), journal.where(F.col("seq") > middle)]
    for part in [*parts, parts[1], journal]:
        append_postings(part, str(tmp_path), "settlement-2026-12-01")
    assert spark.read.parquet(str(tmp_path)).count() == journal.count()


def test_only_one_json_object_is_an_event(spark):
    # Payloads made up for the test.
    event = "1b4e28ba-2fa1-41d2-883f-0016d3cca427"
    good = json.dumps({"eventId": event, "eventType": "VA_CREDITED"})
    values = {
        good: False, f" {good}\n": False, json.dumps({"eventId": event, "note": "a } in text"}): False, json.dumps({"eventId": event, "more": {"a": 1}}): False,
        good + " tail": True, good + good: True, f"{good},{good}": True, good.replace('"', "'"): True, f"[{good}]": True, "": True, "null": True,
    }
    rows = decode(spark.createDataFrame([(v,) for v in values], "value string")).select("value", "malformed", "event_id", dead_letter_event_id(F.col("value")).alias("dead")).collect()
    assert {r.value: r.malformed for r in rows} == values
    assert all((r.event_id, r.dead) == ((None, None) if r.malformed else (event, event)) for r in rows)


def test_unicode_space_is_blank(spark):
    rows = spark.createDataFrame([("　 ",), (" \t",), (None,), ("a",)], "x string").select(blank(F.col("x")).alias("b")).collect()
    assert [r.b for r in rows] == [True, True, True, False]


def test_plain_decimals_in_any_session(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            row = spark.sql("SELECT CAST(0 AS decimal(30,8)) a, CAST(-1234567.5 AS decimal(30,8)) b, CAST(NULL AS decimal(30,8)) c")
            assert tuple(row.select(*[plain_decimal(c) for c in "abc"]).first()) == ("0.00000000", "-1234567.50000000", None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_store_is_the_same_for_every_application(spark):
    assert store_root(spark) == spark.conf.get("spark.checkpoint.dir") + "/ledgerloom-store"
    assert spark.range(1).select(name_uuid(F.lit("periodic-x"))).first()[0] == run_uuid("periodic-x")
