"""The ordered fold: per-group sequential logic, streamed through Arrow batches.

Some ledger decisions depend on earlier decisions: a refused posting changes
no balance, so whether a later one is accepted depends on which earlier ones
were. A window sum cannot express that. Rows are therefore shuffled by their
fold group, sorted by arrival order inside each partition, and passed through
``mapInArrow``. The folder keeps only the state of the group it is in (its
balances, keys and orders), so memory is bounded by a group's state, never by
how many rows the group has; a hot group streams through one task batch by
batch instead of being collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Commands of a group that one task folds; larger groups are decided in parallel.
MOST_FOLDED = 50_000
# Rounds of parallel decisions before the fold takes over what is still open.
ROUNDS = 20


class Folder:
    """Base class of a fold: ``start`` a group, ``step`` each row in order."""

    def start(self, key, row: dict) -> None:
        raise NotImplementedError

    def step(self, row: dict) -> dict | list[dict] | None:
        raise NotImplementedError


def ordered_fold(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    make_folder: Callable[[], Folder],
    out_schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``make_folder()`` over each ``key`` group in ``order``; one output per emitted dict.

    Without ``partitions`` the shuffle uses the session's partition count
    and adaptive execution may coalesce small partitions.
    """
    ship_by_value()
    by_key = df.repartition(partitions, F.col(key)) if partitions else df.repartition(F.col(key))
    arranged = by_key.sortWithinPartitions(key, *order)
    names = out_schema.fieldNames()
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = make_folder()
        current = object()
        for batch in batches:
            cols = batch.to_pydict()
            rows = [dict(zip(cols, vals)) for vals in zip(*cols.values())] if cols else []
            out: dict[str, list] = {n_: [] for n_ in names}
            for row in rows:
                k = row[key]
                if k != current:
                    folder.start(k, row)
                    current = k
                res = folder.step(row)
                if res is None:
                    continue
                for r in res if isinstance(res, list) else [res]:
                    for n_ in names:
                        out[n_].append(r.get(n_))
            if out[names[0]]:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return arranged.mapInArrow(run, out_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported fold output type {dt}")


def ship_by_value() -> None:
    """Send this package's fold code to the Python workers inside the task closure.

    Executors then need no installed copy of the package; where it is
    installed, shipping by value is merely redundant.
    """
    import ledgerloom

    if ledgerloom.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(ledgerloom)
