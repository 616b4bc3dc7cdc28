"""Token ids as flat binary files that a training loader can map into memory.

A store is a folder with two files per part and a ``manifest`` table. ``.ids``
holds the ids of its documents one after the other, as little-endian unsigned
integers of 16 bits, or 32 if the vocabulary needs them. ``.idx`` holds, for n
documents, n + 1 offsets into the ids (unsigned, 64 bits), n document keys
(signed, 64 bits) and n bytes that are 0 where the key is null. Documents are
in ascending order of their keys, nulls first, across all parts; the position
of a part in the whole store is the running sum of the tokens before it.

Every attempt of a task writes files of its own name, and the manifest lists
only those of the attempts that counted. A lost executor leaves at most an
unlisted file.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices
from ledgerloom.llm.tokens import WordEndWords
from ledgerloom.operators.fold import ship_by_value

MANIFEST = "part int, name string, width int, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 2, text: str = "text", key: str = "doc_id") -> None:
    """Tokenise ``docs``, close each document with ``end_id`` and write the store in ``folder``.

    A null or empty text becomes the end token alone. Repeated rows and keys
    are all written. Keys are integers.
    """
    spark = docs.sparkSession
    ship_by_value()
    top = max(max(json.loads(tokenizer)["model"]["vocab"].values()), end_id)
    width = 2 if top < 1 << 16 else 4
    ordered = docs.select(F.col(f"`{key}`").cast("long").alias("_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    ordered = ordered.repartitionByRange("_id").sortWithinPartitions("_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, closing = None, np.array([end_id], f"<u{width}").tobytes()
        ends, keys, valid = array("Q", [0]), array("q"), bytearray()
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        ids = None
        for batch in batches:
            for rows in slices(batch, 1):
                if ids is None:
                    store.create_dir(path, recursive=True)
                    words, ids = WordEndWords(tokenizer), store.open_output_stream(f"{path}/{name}.ids")
                for found in words.encode(rows.column(1)):
                    ids.write(np.frombuffer(found, "<u4").astype(f"<u{width}").tobytes() + closing)
                    ends.append(ends[-1] + len(found) // 4 + 1)
                for k in rows.column(0).to_pylist():
                    keys.append(k or 0)
                    valid.append(k is not None)
        if ids is not None:
            ids.close()
            with store.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(np.array(ends, "<u8").tobytes() + np.array(keys, "<i8").tobytes() + bytes(valid))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()), "documents": [len(keys)], "tokens": [ends[-1]]})

    rows = ordered.mapInArrow(write, MANIFEST).collect()
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in a store.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    ship_by_value()
    parts = sorted(spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect(), key=lambda r: r["part"])
    bases = accumulate((r["tokens"] for r in parts), initial=0)
    rows = [(r["name"], r["width"], r["documents"], base) for r, base in zip(parts, bases)]
    placed = spark.createDataFrame(rows, "name string, width int, documents long, base long").repartition(max(1, len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            n = row["documents"]
            index = _mapped(store, f"{path}/{row['name']}.idx")
            ends, keys = index[: 8 * (n + 1)].view("<u8").astype(np.int64), index[8 * (n + 1) : 8 * (2 * n + 1)].view("<i8")
            null = index[8 * (2 * n + 1) :] == 0
            ids = _mapped(store, f"{path}/{row['name']}.ids").view(f"<u{row['width']}")
            at = 0
            while at < n:
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] + (1 << 19), "right")) - 1)
                some = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[at:stop], ends[at + 1 : stop + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:stop], mask=null[at:stop]), pa.array(row["base"] + ends[at:stop]), pa.array(np.diff(ends[at : stop + 1])), pa.array(some, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                at = stop

    return placed.mapInArrow(read, DOCUMENTS)


def _mapped(store: fs.FileSystem, path: str) -> np.ndarray:
    """A file as bytes: mapped into memory where the store is a mounted folder, read from it elsewhere."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), np.uint8)
