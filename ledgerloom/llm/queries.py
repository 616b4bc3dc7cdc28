"""The corpus operators applied to the tables of a folder, one function ``(spark, root)`` each.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_documents, token_digests
from ledgerloom.llm.divergence import source_divergence
from ledgerloom.llm.fingerprint import fingerprint_edits, fit_lexicon
from ledgerloom.llm.jaccard import Similarity, near_duplicate_groups
from ledgerloom.llm.language import fit_languages, predict_language, vocabulary
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality, score_quality
from ledgerloom.llm.repetition import judge_repetition
from ledgerloom.llm.search import search, write_index
from ledgerloom.llm.secrets import KINDS, find_secrets, fit_limits
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokens import tokenizer_file
from ledgerloom.llm.urls import judge_urls
from ledgerloom.session import run_dir

# The rules that pages are judged by: hosts with their subdomains, and where their paths start.
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of each row, from the checksum of its key as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans as text."""
    docs = _read(spark, root, "documents")
    found = find_secrets(docs, fit_limits(docs), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return token_digests(encode_documents(_read(spark, root, "documents"), ranks, keep=["doc_id"]), ranks, ["doc_id"])


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(_read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return judge_urls(_read(spark, root, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    folder = run_dir(spark, "token-store")
    write_token_files(_read(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents").withColumn("held_out", fold_of("doc_id", 5) == 0)
    model = fit_languages(docs.where(~F.col("held_out")), vocabulary())
    return predict_language(docs, model, keep=["doc_id", "held_out"]).drop("per_letter")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    docs = _read(spark, root, "documents")
    return fingerprint_edits(docs, fit_lexicon(docs))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = _read(spark, root, "documents").withColumn("held_out", fold_of("doc_id", 3) == 1)
    labels = _read(spark, root, "labels").where(fold_of("doc_id", 3) != 1)
    return score_quality(docs, fit_quality(docs, labels), keep=["doc_id", "held_out"])


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return judge_repetition(_read(spark, root, "documents"), keep=["doc_id"])


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(_read(spark, root, "documents"), Similarity(width=3, percent=90, rows=8))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash over four-word shingles differs in up to four bits."""
    return near_duplicates(_read(spark, root, "documents"), distance=4, width=4)


def passage_search(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best."""
    folder = run_dir(spark, "search-index")
    write_index(_read(spark, root, "documents"), folder)
    return search(spark, folder, _read(spark, root, "benchmark"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return source_divergence(_read(spark, root, "documents"))
