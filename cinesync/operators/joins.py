"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on purpose.
BROADCAST_ROW_LIMIT = 100_000
# Keys are told apart by this many bits, 64 to a row, which bounds what is broadcast for any number of keys.
KEY_BITS = 1 << 25


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when a count proves it holds at most ``max_rows`` rows; otherwise
    ``df`` unchanged, leaving the strategy to the optimizer and adaptive execution."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def split_by_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``column`` may be among ``keys.key``, and those where it surely is not.

    Each key sets the bit of its hash, so the first part holds every match and a few other rows.
    A join with many keys then has to shuffle that part only.
    """
    word, bit = "cast(_hash div 64 as int)", "cast(_hash % 64 as int)"
    hashed = keys.select(F.pmod(F.xxhash64(key), F.lit(KEY_BITS)).alias("_hash"))
    bits = hashed.groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    marked = df.withColumn("_hash", F.pmod(F.xxhash64(column), F.lit(KEY_BITS))).withColumn("_word", F.expr(word)) \
        .join(F.broadcast(bits), "_word", "left")
    possible = F.expr(f"coalesce(shiftright(_bits, {bit}) & 1L, 0L) = 1L")
    return marked.where(possible).select(df.columns), marked.where(~possible).select(df.columns)


def without_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among ``keys.key``; most of them are not shuffled for it."""
    possible, others = split_by_keys(df, column, keys, key)
    return possible.join(keys.select(F.col(key).alias(column)), column, "left_anti").unionByName(others)
