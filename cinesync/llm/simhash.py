"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync.llm.arrow import short_batches, utf8_lists
from cinesync.operators.components import connected_components
from cinesync.operators.joins import broadcast_if_small
from cinesync.session import saved

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is the majority among the hashes of all word shingles; no words give zero."""
    words = text.lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)] if words else []
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, SEED) for shingle in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The id column and the ``fingerprint`` of every row, as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in utf8_lists(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fingerprint"])

    short_batches(docs.sparkSession)
    source = docs.select(id_col, text_col)
    return source.mapInArrow(compute, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides every difference of two fingerprints within ``radius``.

    Each bit position gets a non-zero vector of radius + 1 bits. A mask belongs to a non-zero
    vector v and keeps the positions whose vectors have an odd overlap with v. Up to ``radius``
    vectors never span the whole space, hence some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    position = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i, p in enumerate(position) if (p & v).bit_count() % 2) for v in vectors]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join the distinct fingerprints within ``radius`` bits: columns ``a`` and ``b``.

    Fingerprints meet under the covering masks. Those of one bucket differ in hidden bits only;
    two of them are within the radius exactly if flipping up to half of it on either side, in
    those bits, leads to a common value. Members of a bucket are linked to the smallest one
    that shares such a value, so a bucket gives no pairs, only a few rows per member. For an
    odd radius one side flips one bit more.
    """
    masks = covering_masks(radius)
    table = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("a").bitwiseAND(F.lit(signed(m))).alias("key"))
                                for i, m in enumerate(masks)]))
    keyed = prints.select("a", table.alias("t")).select("a", "t.*")
    crowded = keyed.groupBy("mask", "key").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high")
    members = keyed.join(crowded.select("mask", "key"), ["mask", "key"])
    near, far = ([flips([i for i in range(BITS) if not m >> i & 1], n) for m in masks]
                 for n in (radius // 2, radius - radius // 2))
    def reached(table: list[list[int]]) -> DataFrame:
        moves = F.element_at(F.array(*[F.array(*map(F.lit, x)) for x in table]), F.col("mask") + 1)
        return members.select("a", F.explode(moves).alias("flip")).select("a", F.expr("a ^ flip").alias("value"))
    arrived = reached(near)
    lowest = arrived.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("high"))
    if radius % 2:
        return reached(far).join(lowest, "value").where("a != b").select("a", "b").distinct()
    return arrived.join(lowest.where("b != high"), "value").where("a != b").select("a", "b").distinct()


def flips(bits: list[int], most: int) -> list[int]:
    """All values with up to ``most`` of the given bits set."""
    found = {0}
    for _ in range(most):
        found |= {value | 1 << bit for value in found for bit in bits}
    return sorted(map(signed, found))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Texts without words, null included, have
    fingerprint zero and are grouped like any other. Null ids get their group's id but never
    name one, unless the group has no other. Repeated rows come back as often as they came in.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy(F.col("fingerprint").alias("a")).agg(F.min(id_col).alias("first")), "fingerprints")
    parts = connected_components(fingerprint_links(distinct.select("a"), radius))
    grouped = distinct.join(parts, F.col("a") == F.col("node"), "left").select(
        "a", "first", F.coalesce("component", "a").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select(F.col("a").alias("fingerprint"), "component_id"), "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     radius: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all its columns.

    Rows that repeat an id and a text count once. Documents without an id cannot be named by a
    group, so one of each text stays.
    """
    groups = saved(near_duplicates(docs.select(id_col, text_col), id_col, text_col, shingle_words, radius), "groups")
    own = F.col(f"`{id_col}`")
    leads = own == F.col("component_id")
    ids = saved(groups.where(own.isNotNull()).groupBy(id_col).agg(F.count_if(leads).alias("rows")), "groups")
    # Copies are fewer than the documents that stay, so texts are shuffled only where there are very many.
    copies = broadcast_if_small(ids.where("rows = 0").select(id_col))
    kept = docs.where(own.isNotNull()).join(copies, id_col, "left_anti").select(docs.columns)
    nameless = groups.where(own.isNull()).limit(1).count()
    if nameless:
        kept = kept.unionByName(docs.where(own.isNull()))
    repeated = ids.where("rows > 1").limit(1).count()
    return kept.dropDuplicates([id_col, text_col]) if nameless or repeated else kept
