"""Byte-level BPE encoding of whole texts, long ones in parallel, and decoding.

A text up to ``chunk`` characters is encoded where it lies. A longer one is
cut into overlapping chunks, which are split into pre-tokens in parallel. A
pre-token depends only on the text from its start on, so from the first
boundary that two neighbouring chunks share in their overlap they agree for
good: there the text is cut into pieces, and the pieces are encoded in
parallel. Where an overlap holds no shared boundary (one run of letters can be
longer than that), the text stays whole from there on. Decoding joins the raw
bytes of the ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.text import annotate
from ledgerloom.llm.tokens import PATTERN, rank_encoding
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

CHUNK, OVERLAP = 1 << 16, 1 << 10
# A boundary this close to the end of a chunk may depend on what follows.
AHEAD = 3
IDS = [T.StructField("ids", T.BinaryType())]


def encode_documents(
    docs: DataFrame, ranks: bytes, text: str = "text", keep: Sequence[str] | None = None, chunk: int = CHUNK, overlap: int = OVERLAP
) -> tuple[DataFrame, DataFrame]:
    """The short and the long documents, each with the columns ``piece`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A short document, a
    null or empty one too, is one piece, number 0. The pieces of a long one
    are numbered from 0 and carry the number of its row in ``row``; they come
    in order within each partition and are never spread over two.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("piece", "ids", "row")]
    long = F.length(F.col(f"`{text}`")) > chunk

    def make():
        encoding = rank_encoding(ranks)
        return lambda texts: [[bytes(encoding._core_bpe.encode_to_tiktoken_buffer(x, set())) for x in texts.to_pylist()]]

    short = annotate(docs.where(~F.coalesce(long, F.lit(False))), IDS, make, text, kept).withColumn("piece", F.lit(0))
    rest = docs.where(long).select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"), F.monotonically_increasing_id().alias("row")).checkpoint()
    pieces = _cut(rest.join(_cuts(rest, chunk, overlap), "row"), kept)
    encoded = annotate(pieces.repartition("row", "piece"), IDS, make, "_text", [*kept, "row", "piece"])
    return short, encoded.repartition("row").sortWithinPartitions("row", "piece")


def _cuts(rest: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(row, cuts)``: the positions at which each text is cut, without 0 and its end."""
    chunks = rest.select("row", "_text", F.explode(F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / chunk))).alias("chunk")).select(
        "row", "chunk", F.substring(F.col("_text"), F.col("chunk").cast("int") * chunk + 1, F.lit(chunk + overlap)).alias("_text")
    )

    def make():
        split = regex.compile(PATTERN)

        def compute(texts):
            heads, tails = [], []
            for x in texts.to_pylist():
                starts = np.array([m.start() for m in split.finditer(x)], np.int64)
                heads.append(starts[starts < overlap].tolist())
                tails.append((starts[(starts >= chunk) & (starts <= len(x) - AHEAD)] - chunk).tolist())
            return [heads, tails]

        return compute

    places = T.ArrayType(T.LongType())
    ends = annotate(chunks.repartition("row", "chunk"), [T.StructField("head", places), T.StructField("tail", places)], make, "_text", ["row", "chunk"])
    order = Window.partitionBy("row").orderBy("chunk")
    met = ends.withColumn("met", F.array_min(F.array_intersect(F.lag("tail").over(order), "head")))
    # Behind an overlap without a shared boundary, nothing is certain any more.
    sure = F.min((F.col("met").isNotNull() | (F.col("chunk") == 0)).cast("int")).over(order)
    found = met.withColumn("sure", sure).withColumn("cut", F.when((F.col("sure") == 1) & (F.col("chunk") > 0), F.col("chunk") * chunk + F.col("met")))
    return found.groupBy("row").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def _cut(rest: DataFrame, kept: list[str]) -> DataFrame:
    """One row per piece of text."""
    schema = T.StructType([rest.schema[c] for c in [*kept, "row"]] + [T.StructField("piece", T.IntegerType()), T.StructField("_text", T.StringType())])
    types = to_arrow_schema(schema)
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                whole, cuts = batch.column(len(kept) + 1)[i].as_py(), batch.column(len(kept) + 2)[i].as_py()
                bounds = [0, *cuts, len(whole)]
                for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    same = [batch.column(k).slice(i, 1) for k in range(len(kept) + 1)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array([n], pa.int32()), pa.array([whole[a:b]])], names=types.names)

    return rest.select(*[F.col(f"`{c}`") for c in kept], "row", "_text", "cuts").mapInArrow(run, schema)


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The raw bytes of the ids; ``tokens`` holds the bytes of each id."""
    return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def token_digests(encoded: tuple[DataFrame, DataFrame], ranks: bytes, keep: Sequence[str]) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of its decoded bytes.

    Pieces pass one after the other, so a document of any length needs only
    the memory of one piece.
    """
    short, long = encoded
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    schema = T.StructType([short.schema[c] for c in keep] + fields)
    types = to_arrow_schema(schema)
    width = len(keep)
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        tokens = [b""] * (encoding.max_token_value + 1)
        for token, i in encoding._mergeable_ranks.items():
            tokens[i] = token
        same, n, one, two = None, 0, None, None

        def done(rows: list) -> pa.RecordBatch:
            columns = [pa.concat_arrays([r[0][k] for r in rows]) for k in range(width)]
            return pa.RecordBatch.from_arrays(columns + [pa.array([r[k] for r in rows], types.field(width + k - 1).type) for k in (1, 2, 3)], names=types.names)

        for batch in batches:
            rows = []
            for i, (piece, ids) in enumerate(zip(batch.column(width).to_pylist(), batch.column(width + 1))):
                if piece == 0:
                    if same is not None:
                        rows.append((same, n, one.hexdigest(), two.hexdigest()))
                    same, n, one, two = [batch.column(k).slice(i, 1) for k in range(width)], 0, hashlib.sha256(), hashlib.sha256()
                ids = ids.as_py()
                n += len(ids) // 4
                one.update(ids)
                two.update(decode(ids, tokens))
            if rows:
                yield done(rows)
        if same is not None:
            yield done([(same, n, one.hexdigest(), two.hexdigest())])

    columns = [*keep, "piece", "ids"]
    return short.select(*columns).mapInArrow(run, schema).unionByName(long.select(*columns).mapInArrow(run, schema))
