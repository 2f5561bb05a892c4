"""Near-duplicate embeddings: 8-bit products of tiles, with exact cosines only where those leave a doubt."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesync.operators.components import connected_components
from cinesync.session import saved

BLOCK_ROWS = 8192
STRIP_ROWS = 512
PAIRS_AT_ONCE = 1 << 15


class Quantised:
    """Unit vectors, their 8-bit form, and the length of what the rounding took from each."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # squares stay in range
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1, initial=0) / 127
        small = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - small * self.scale[:, None], axis=1) + 1e-9
        # Sums of products of 8-bit numbers are exact in single precision up to 2**24.
        self.small = small.astype(np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64)


def linked_pairs(a: Quantised, b: Quantised, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``a`` in ``rows`` and a row of ``b`` with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, the product x'y' is off by at most |e| + |f| + |e||f|. Pairs
    that this bound rules out or in need no more work; the cosines of the others are computed.
    """
    product = a.small[rows] @ b.small.T
    error, widest = a.error[rows], b.error.max()
    least = (threshold - error - widest - error * widest) / (a.scale[rows] * b.scale.max())
    i, j = np.nonzero(product >= np.where(least > 0, least, -np.inf)[:, None])
    about = product[i, j] * a.scale[rows][i] * b.scale[j]
    i = i + rows.start
    bound = a.error[i] + b.error[j] + a.error[i] * b.error[j]
    sure = about - bound >= threshold
    for at in np.array_split(np.flatnonzero(~sure & (about + bound >= threshold)), max(1, np.count_nonzero(~sure) // PAIRS_AT_ONCE)):
        sure[at] = np.einsum("ij,ij->i", a.unit[i[at]], b.unit[j[at]]) >= threshold
    return i[sure], j[sure]


def merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the same label, the smallest row number among them."""
    while len(i):
        x, y = labels[i], labels[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def tile_links(table: pa.Table, threshold: float) -> pa.Table:
    """Count the links of one pair of blocks, and name the smallest id that each vector reaches in it.

    The second block of a tile has ``second`` set; a block paired with itself has no such rows.
    """
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
    second = table["second"].to_numpy(zero_copy_only=False).astype(bool)
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    left = np.flatnonzero(~second)
    own = bool(table["own"][0].as_py())
    right = left if own else np.flatnonzero(second)
    links, labels = np.zeros(len(table), dtype=np.int64), np.arange(len(table))
    if len(left) and len(right):
        a = Quantised(vectors[left])
        b = a if own else Quantised(vectors[right])
        for at in range(0, len(left), STRIP_ROWS):
            i, j = linked_pairs(a, b, slice(at, min(at + STRIP_ROWS, len(left))), threshold)
            if own:
                i, j = i[i < j], j[i < j]
            i, j = left[i], right[j]
            links += np.bincount(i, copies[j], len(table)).astype(np.int64) + np.bincount(j, copies[i], len(table)).astype(np.int64)
            merge(labels, i, j)
    hit = links > 0
    return pa.table({"id": ids[hit], "links": links[hit], "first": ids[labels[hit]]})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold``; return one row per input row.

    Columns: the id, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    that links reach, its own included) and ``kept``, set on that smallest row. Vectors that are
    null, zero or hold null or non-finite numbers have no links, nor have rows without an id;
    vectors link within their own length only. Rows that repeat an id with another vector count
    as one node of the groups.

    Equal vectors are counted first and compared once. The rest is dealt into blocks, and each
    pair of blocks is one piece of work, which gives one row per linked vector, not one per pair.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    valid = source.where(usable(F.col("vector")) & F.col("id").isNotNull())
    distinct = saved(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    blocks = max(1, -(-distinct.count() // block_rows))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    tiles = distinct.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "id", "vector", "copies", (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("own"),
        F.size("vector").alias("length"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = saved(tiles.groupBy("length", "low", "high").applyInArrow(
        lambda table: tile_links(table, threshold), "id long, links long, first long"), "vectors")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "first"))
    known = (distinct.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(known, "vector").select("id", "n_links", "component_id")
    alone = source.where(~(usable(F.col("vector")) & F.col("id").isNotNull())).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
