"""Python worker utilities: size-limited Arrow batches and per-worker caching."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def map_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., Iterable],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_columns`` with the columns defined in ``output_ddl``, computed by ``func``.

    ``func`` takes one Arrow array per input column, totalling about ``BATCH_BYTES``, and returns
    one sequence of values per output column. Other columns pass through.

    Spark's Arrow batches use several times their size in off-heap memory, so this lowers the
    session's batch size limit unless one is already set. The setting is not restored, because the
    result is evaluated lazily.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(BATCH_BYTES)))
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        field
        for field in df.schema
        if field.name not in (*input_columns, *output_schema.names)
    ]
    names = [field.name for field in passthrough]
    output_types = to_arrow_schema(output_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                values = func(*(chunk[name] for name in input_columns))
                arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, output_types)
                ]
                yield pa.record_batch(
                    [*chunk.select(names).columns, *arrays], names + output_schema.names
                )
        _release_freed_memory()

    return df.mapInArrow(map_batches, StructType([*passthrough, *output_schema]))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _release_freed_memory() -> None:
    """Return unused memory to the OS; allocators in reused workers would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list column."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that calls ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size. The worker switches
    to the system allocator because Arrow's default retains entire huge pages for long-lived arrays.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            gc.collect()  # Reference cycles may still hold objects cached by earlier jobs
            _release_freed_memory()
            pa.set_memory_pool(pa.system_memory_pool())
            state["built"] = factory(*state["arguments"])
            _release_freed_memory()
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoize ``compute`` for short keys, clearing the cache when it is full."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
