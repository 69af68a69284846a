"""Utilities for processing Arrow batches of text in bounded-size chunks within Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartlake.session import default_settings

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 600_000


def make_importable(spark: SparkSession) -> None:
    """Add the project root to the workers' PYTHONPATH so an uninstalled checkout is importable."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``.

    Python workers are reused across tasks, so each task releases unused memory when it finishes.
    """

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_spare_memory()

    make_importable(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def release_spare_memory() -> None:
    """Release freed memory held by Arrow's allocator and the system allocator (used by NumPy)."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that ends each Arrow batch once it reaches :data:`BATCH_BYTES`.

    Spark otherwise sends up to 10,000 texts at once, and both the JVM and the worker hold copies.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def chunks(batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES) -> Batches:
    """Yield batch slices with at most ``size`` bytes of ``text`` each, excluding the first row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
            for start, end in pairwise([0, *split_indices.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.values.filter(is_word)
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their ``len(strings) + 1`` offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buf, data = strings.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must run from 0 to ``len(values)``."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def preaggregate_counts(count_tables: Iterable[pa.Table]) -> Batches:
    """Sum ``n`` grouped by the other columns before the shuffle, using bounded memory."""
    pending: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        table = pa.concat_tables(pending)
        pending.clear()
        keys = [name for name in table.column_names if name != "n"]
        summed = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return (
            summed.rename_columns({"n_sum": "n"})
            .select(table.column_names)
            .to_batches(1 << 16)
        )

    for count_table in count_tables:
        pending.append(count_table)
        if sum(table.num_rows for table in pending) >= _MAX_PENDING_COUNTS:
            yield from flush()
    if pending:
        yield from flush()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return well-distributed 64-bit hashes of uint64 values, using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
