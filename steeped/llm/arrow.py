"""Helpers for operators that read texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one call of an operator's batch function gets at most, unless one text is longer.
SLICE_BYTES = 4 << 20


def text_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a binary column, and where each row starts and the last one ends.

    Nulls are rows without bytes.
    """
    if pa.types.is_null(column.type):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with at most ``limit`` bytes in ``column``, one row at least."""
    _, bounds = text_bounds(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def map_slices(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str | StructType,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a batch function to slices of ``df`` of bounded text size.

    ``make`` runs once in each task and returns the function, which may keep
    caches or a model between slices.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in slices(batch, column, limit):
                yield step(part)

    return df.mapInArrow(run, schema)


def _recoded(rows: DataFrame, make: Callable[[], Callable[[bytes], bytes]]) -> DataFrame:
    """``rows`` with a function of each ``text`` in its place; nulls stay."""

    def start():
        code = make()

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = pa.array([None if x is None else code(x) for x in part.column("text").to_pylist()], pa.binary())
            return part.set_column(part.schema.get_field_index("text"), "text", texts)

        return step

    return map_slices(rows, start, rows.schema)


def packed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``text`` compressed, to be shuffled."""
    return _recoded(docs.withColumn("text", F.col("text").cast("binary")), lambda: zstandard.ZstdCompressor(level=1).compress)


def unpacked(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each ``text`` as it was before ``packed``."""
    return _recoded(docs, lambda: zstandard.ZstdDecompressor().decompress)
