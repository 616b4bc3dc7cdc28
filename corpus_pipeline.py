"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the stage before kept, as
``(spark, docs, folder)``, and returns a table of the same columns; the last
returns the place of each document in the sequences. ``run`` writes each
result before the next stage reads it, so a lost executor costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.language import fit_languages, least_likelihoods, predict_language, vocabulary
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import fold_of
from ledgerloom.llm.repetition import judge_repetition
from ledgerloom.llm.secrets import fit_limits, redact_secrets
from ledgerloom.llm.tokens import tokenizer_file
from ledgerloom.session import run_dir
from ledgerloom.sources.sinks import materialize


# What the stages read; they see all other columns under names of their own.
READ = ("doc_id", "text", "lang", "n_chars")


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``stage``, whatever columns it adds: none replaces one of the same name."""
    aside = {c: f"_document_{i}" for i, c in enumerate(docs.columns) if c not in READ}
    return stage(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def repetition(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that don't repeat themselves."""
    return _apart(docs, lambda own: judge_repetition(own).where("kept"))


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages of the corpus.

    Where no document has a language label, there is nothing to learn from, and all stay.
    """
    model = fit_languages(docs.where(fold_of("doc_id", 5) != 0), vocabulary())
    if not model.languages:
        return docs

    def clear(own: DataFrame) -> DataFrame:
        # Stored, since the limits and the choice both need every score.
        scored = materialize(spark, predict_language(own, model), run_dir(spark, "corpus-languages"))
        least = F.lit(float("-inf"))
        for lang, limit in least_likelihoods(scored.where(fold_of("doc_id", 5) != 0)).items():
            least = F.when(F.col("lang_pred") == lang, limit).otherwise(least)
        return scored.where("lang_pred <> 'und' AND score >= 0.5").where(F.col("per_letter") >= least)

    return _apart(docs, clear)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text by a mark."""
    limits = fit_limits(docs)
    return _apart(docs, lambda own: redact_secrets(own, limits).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", repetition),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    store = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
