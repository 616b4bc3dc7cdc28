"""Shared handling of document text: bounded Arrow slices and numpy word hashes.

Operators on text run as ``mapInArrow`` steps. A step sees one slice of a few
megabytes at a time (or one longer document), so its memory follows the
longest document, never the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.operators.fold import ship_by_value

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of ``batch`` whose text in ``column`` adds up to ``limit`` bytes, or one longer row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    make: Callable[[], Callable[[pa.Array], Sequence]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields``, computed from the text column.

    ``make()`` runs once per task and returns a function from an Arrow array
    of texts (a null text arrives as an empty one) to one array per field.
    ``keep`` names the columns of ``docs`` to carry along, all of them by
    default. A column of ``docs`` that has the name of a result is replaced.
    """
    ship_by_value()
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    carried = [F.col(f"`{c}`") for c in kept]
    at = len(kept)
    if text in kept and isinstance(docs.schema[text].dataType, T.StringType):
        at, source = kept.index(text), docs.select(*carried)
    else:
        source = docs.select(*carried, F.col(f"`{text}`").cast("string").alias("_text"))
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    types = to_arrow_schema(T.StructType(list(fields)))
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at):
                made = [x if isinstance(x, pa.Array) else pa.array(x, types.field(i).type) for i, x in enumerate(compute(pc.fill_null(part.column(at), "")))]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(width)] + made, names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


WORD_BYTES = ~_table(b" \t\n\v\f\r")


class Texts:
    """A run of texts as one byte array, with its words as byte ranges.

    Words are maximal runs of bytes that ``solid`` flags, by default those of
    characters other than space and the control characters 9 to 13; they never
    cross from one text into the next.
    """

    def __init__(self, texts: pa.Array, solid: np.ndarray = WORD_BYTES):
        if pa.types.is_large_string(texts.type):
            texts = texts.cast(pa.string())
        self.count = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + self.count + 1].astype(np.int64)
        data = texts.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        solid = solid[self.data]
        before = np.zeros(len(solid), bool)
        before[1:] = solid[:-1]
        inner = self.bounds[(self.bounds < len(solid))]
        before[inner] = False
        self.starts = np.flatnonzero(solid & ~before)
        after = np.zeros(len(solid), bool)
        after[:-1] = solid[1:]
        after[self.bounds[self.bounds > 0] - 1] = False
        self.ends = np.flatnonzero(solid & ~after) + 1
        self.solid = solid
        self.doc = np.searchsorted(self.bounds, self.starts, "right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        return _sums(flags, self.bounds)

    def characters(self) -> np.ndarray:
        """Flags the first byte of every code point."""
        return (self.data & 0xC0) != 0x80

    def of(self, characters: bytes) -> np.ndarray:
        return _table(characters)[self.data]

    def word_bounds(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.starts, self.bounds, "left")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs share no pattern (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """64-bit polynomial hashes of many byte ranges at once.

    The sum of ``byte * base**position`` over a range, taken from one running
    sum and shifted back to position 0, is the same wherever the range lies.
    """

    BLOCK = 1 << 18

    def __init__(self) -> None:
        base = 0x9E3779B97F4A7C15
        self.base = base
        self.power = self._powers(base)
        self.back = self._powers(pow(base, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        steps = np.full(self.BLOCK + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``; ranges must be in order and not overlap."""
        out = np.zeros(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = int(starts[i])
            j = int(np.searchsorted(ends, low + self.BLOCK, "right"))
            if j <= i:
                out[i] = self._long(data[low : int(ends[i])])
                i += 1
                continue
            sums = self._sums(data[low : int(ends[j - 1])])
            s = starts[i:j] - low
            out[i:j] = (sums[ends[i:j] - low] - sums[s]) * self.back[s]
            i = j
        return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def _sums(self, part: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * self.power[: len(part)], out=sums[1:])
        return sums

    def _long(self, part: np.ndarray) -> int:
        total = 0
        for at in range(0, len(part), self.BLOCK):
            total += int(self._sums(part[at : at + self.BLOCK])[-1]) * pow(self.base, at, 1 << 64)
        return total % (1 << 64)


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, by a rolling combination of word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(total)
