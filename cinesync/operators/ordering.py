"""Ordering without a single-partition step: global sequence numbers, pages and batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
ROWS_PER_BUCKET = 200_000


def sequence(df: DataFrame, order: list[str], name: str = "seq", checkpoint: bool = True) -> DataFrame:
    """Number rows 1..n in the total order of ``order`` (which must be unique per row).

    Rows are range-partitioned on the order columns, each range is numbered on its own,
    and a small table of range sizes gives each range its offset. No task ever sees more
    than one range, so no step collects all rows into one partition.
    """
    total = df.count()
    ranges = max(1, math.ceil(total / ROWS_PER_RANGE))
    ranged = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    if checkpoint:
        # Range bounds come from sampling; fix them so sizes and numbers agree.
        ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_range").count()
    offsets = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")
                                                          .rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(offsets, "_range").withColumn(name, (F.col("_offset") + local).cast("long")) \
        .drop("_range", "_offset")


def top_k(df: DataFrame, order: list[str], k: int, offset: int = 0) -> DataFrame:
    """Rows offset+1..offset+k of the total order, with 1-based ``pos``.

    ``orderBy().limit()`` runs as a distributed top-k: each partition keeps its best
    offset+k rows, so only that many rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(offset + k)
    numbered = head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("pos") > offset)


def bounded_batches(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add ``batch``: no value is shared by more than ``batch_size`` rows.

    Rows are hashed on their unique ``key`` into buckets of about ROWS_PER_BUCKET rows;
    inside a bucket rows are numbered by key and cut into runs of ``batch_size``.
    """
    total = df.count()
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    batch = F.col("_bucket") * F.lit(1 << 32) + F.floor(F.col("_n") / F.lit(batch_size))
    return numbered.withColumn("batch", batch.cast("long")).drop("_bucket", "_n")
