"""The corpus pipeline on the sample and the odd tables: each decision takes effect."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_letters_without_language_are_dropped(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("n_chars > 200")
    rnd = random.Random(1)
    # Random letters, made up for this test.
    noise = [(-i, " ".join("".join(rnd.choices(string.ascii_lowercase, k=6)) for _ in range(40))) for i in range(1, 21)]
    mixed = docs.unionByName(spark.createDataFrame(noise, "doc_id long, text string"), allowMissingColumns=True)
    kept = {r.doc_id for r in corpus_pipeline.language(spark, mixed, small).collect()}
    assert kept == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stages(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    placed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_columns_named_like_results_keep_their_values(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    own = ["kept", "score", "_clean", "lang_pred", "n_words"]
    marked = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in own})
    for stage in (corpus_pipeline.repetition, corpus_pipeline.language, corpus_pipeline.secrets):
        rows = stage(spark, marked, small)
        assert rows.columns == marked.columns
        assert rows.count() == rows.where(" AND ".join(f"{c} = concat('{c}', doc_id)" for c in own)).count() > 0


def test_a_corpus_without_labels_passes(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.language(spark, docs, small).count() == docs.count()
