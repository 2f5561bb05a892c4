"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let an Arrow batch of this session hold at most ``rows`` rows, since whole texts are long.

    The default of 10,000 rows takes hundreds of megabytes in each task. A smaller setting stays.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)


def utf8_lists(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string of ``column``; null gives no bytes."""
    return [b"" if value is None else value for value in column.cast(pa.large_binary()).to_pylist()]


def slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``; one item may exceed it."""
    start = total = 0
    for at, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def windows_hash(data: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit polynomial hash of the ``width`` bytes that end at each position.

    ``width`` is a power of two. Each step joins two neighbouring windows of half the width,
    so the whole array is hashed in log2(width) vectorised passes.
    """
    hashed = data.astype(np.uint32)
    hashed += np.uint32(1)
    factor, half = 0x9E3779B1, 1
    while half < width:
        joined = hashed.copy()
        joined[half:] += hashed[:-half] * np.uint32(factor)
        hashed, factor, half = joined, factor * factor & 0xFFFFFFFF, half * 2
    return hashed ^ hashed >> np.uint32(15)
