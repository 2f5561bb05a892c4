"""Shards of near equal size from a k-d tree over the documents' metadata."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesync.session import saved

BINS = 4096
ROWS_PER_RUN = 500_000


class Node(NamedTuple):
    """A part of the tree that is to become ``shards`` shards, the first of them ``first``."""

    first: int
    shards: int


class Range(NamedTuple):
    """Where the cut of a node lies along its dimension, and the bytes wanted on the left of it."""

    dimension: int
    low: int
    high: int
    wanted: float
    weight: float


def either(cases: dict[int, Column], key: Column) -> Column:
    """The value that belongs to ``key``; null for keys that are not listed."""
    found = F.lit(None)
    for value, result in cases.items():
        found = F.when(key == value, result).otherwise(found)
    return found


def cuts(rows: DataFrame, nodes: dict[int, Node], dimensions: list[str], tolerance: float) -> dict[int, tuple[int, int, float]]:
    """For each node its widest dimension, the last value on the left, and the share of that value that stays left.

    Grouped sums over a few thousand equal ranges narrow the weighted median down, for all nodes
    of a level at once, until the range around it is lighter than ``tolerance`` or one value.
    """
    spans = rows.where(F.col("node").isin(list(nodes))).groupBy("node").agg(
        F.sum("size").alias("weight"), *[f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)],
        *[f(f"width_{d}").alias(f"{f.__name__}_width_{d}") for d in dimensions for f in (F.min, F.max)]).collect()
    state, done = {}, {}
    for r in spans:
        widths = [r[f"max_width_{d}"] - r[f"min_width_{d}"] for d in dimensions]
        widest = max(range(len(dimensions)), key=widths.__getitem__)
        share = (nodes[r.node].shards // 2) / nodes[r.node].shards
        state[r.node] = Range(widest, r[f"min_{dimensions[widest]}"], r[f"max_{dimensions[widest]}"], share * r.weight, r.weight)
    while state:
        value = either({n: F.col(dimensions[s.dimension]) for n, s in state.items()}, F.col("node"))
        low, high, step = (either({n: F.lit(x) for n, x in values.items()}, F.col("node")) for values in (
            {n: s.low for n, s in state.items()}, {n: s.high for n, s in state.items()},
            {n: (s.high - s.low) // BINS + 1 for n, s in state.items()}))
        sums = rows.where(F.col("node").isin(list(state)) & value.between(low, high)).groupBy(
            "node", F.expr("0").alias("zero"), F.floor((value - low).cast("decimal(20,0)") / step).cast("long").alias("bin")).agg(
            F.sum("size").alias("weight")).collect()
        for node, s in list(state.items()):
            step_size, left = (s.high - s.low) // BINS + 1, 0
            for weight_bin, weight in sorted((r.bin, r.weight) for r in sums if r.node == node):
                if left + weight >= s.wanted:
                    break
                left += weight
            start = s.low + weight_bin * step_size
            end = min(s.high, start + step_size - 1)
            if start == end or weight <= 0.1 * tolerance * s.weight:
                after = left + weight - s.wanted
                if min(after, s.wanted - left) <= tolerance * s.weight:  # the nearer edge is near enough
                    done[node] = (s.dimension, end if after <= s.wanted - left else start - 1, 1.0)
                else:
                    done[node] = (s.dimension, end, (s.wanted - left) / weight)
                del state[node]
            else:
                state[node] = s._replace(low=start, high=end, wanted=s.wanted - left)
    return done


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text", tolerance: float = 0.01) -> DataFrame:
    """Deal all documents into shards of near equal bytes: a given number, or as many as ``target_bytes`` asks for.

    A tree over two dimensions of metadata, the text's size and its checksum, is split at
    weighted medians along the wider one until each leaf is one shard. Equal texts have equal
    metadata and share a shard, unless one text is so common that this would move a split by more
    than ``tolerance`` of its bytes; then a hash of the id divides its copies.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``, the row's number in its shard, from 0 without gaps. Null texts count
    as empty. Repeated rows and null ids are dealt like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("crc"))
    # Each dimension orders by its own value first and by the other one within equal values.
    rows = saved(base.select("id", "size", "crc", F.expr("size * 4294967296L + crc").alias("by_size"),
                             F.expr("crc * 2147483648L + size").alias("by_crc"), F.log2("size").alias("width_by_size"),
                             (F.col("crc") / F.lit(2.0**28)).alias("width_by_crc")), "shards")
    n_rows, weight = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    count = shards or max(1, -(-weight // target_bytes))
    dimensions = ["by_size", "by_crc"]
    nodes = {0: Node(0, count)}
    placed = rows.withColumn("node", F.lit(0))
    while n_rows and (open_nodes := {k: n for k, n in nodes.items() if n.shards > 1}):
        found = cuts(placed, open_nodes, dimensions, tolerance)
        moved = F.col("node")
        lot = F.pmod(F.xxhash64("id", "size", F.lit(len(nodes))), F.lit(1 << 30)) / float(1 << 30)  # a new one for each level
        nodes = {k: n for k, n in nodes.items() if n.shards == 1}
        for k, node in open_nodes.items():
            half = node.shards // 2
            nodes |= {k: Node(node.first, half), node.first + half: Node(node.first + half, node.shards - half)}
            if k in found:
                dimension, last, share = found[k]
                value = F.col(dimensions[dimension])
                right = (value > last) | ((value == last) & (lot >= share))
                moved = F.when((F.col("node") == k) & right, node.first + half).otherwise(moved)
        placed = placed.withColumn("node", moved)
    # Rows are numbered in runs of bounded length, each of which starts where the one before it ends.
    runs = -(-n_rows // ROWS_PER_RUN) or 1
    dealt = placed.select("id", "size", "crc", F.col("node").alias("shard"),
                          F.pmod(F.xxhash64("id", "crc", F.lit(-1)), F.lit(runs)).alias("run"))
    lengths = dealt.groupBy("shard", "run").count().selectExpr(
        "shard", "run", "sum(count) over (partition by shard order by run) - count as before")
    numbered = dealt.selectExpr("*", "row_number() over (partition by shard, run order by id, crc) - 1 as place")
    return numbered.join(lengths, ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.col("place")).cast("long").alias("slot"))
