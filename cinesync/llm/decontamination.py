"""Find benchmark passages in documents with a full-text index over each batch of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinesync.llm.arrow import short_batches
from cinesync.llm.word_index import WordIndex
from cinesync.session import saved

# Every task holds the word windows of one part, about 100 bytes per word.
PART_BYTES = 8 << 20
INDEX_WORDS = 1 << 20
# ASCII letters in lower case, digits, and bytes of other characters make words; the rest separates them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
HITS = "n_words long, spans array<struct<start: long, end: long>>, items array<long>"


class Phrases(NamedTuple):
    """Word windows of the benchmark as numbers, the item of each, and the numbers of its words."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def phrases_of(items: list[tuple[int, str | None]], window: int) -> Phrases:
    """Every ``window`` consecutive words of each item; a shorter item is one window."""
    numbers: dict[bytes, int] = {}
    rows, owners = [], []
    for item, text in items:
        codes = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(codes) - window + 1)) if codes else ():
            part = codes[at : at + window]
            rows.append([0] * (window - len(part)) + part)
            owners.append(item)
    windows = np.array(rows, dtype=np.int64).reshape(-1, window)
    return Phrases(numbers, windows, (windows > 0).sum(axis=1), np.array(owners, dtype=np.int64))


def search_texts(texts: list[str | None], phrases: Phrases) -> Iterator[tuple[int, list[tuple[int, int]], list[int]]]:
    """Word count, merged hit spans and found items of each text, indexing about a million words at a time."""
    codes: list[int] = []
    starts = [0]
    number = phrases.numbers.get
    for at, text in enumerate(texts):
        codes += [number(word, 0) for word in words_of(text)]
        codes.append(0)
        starts.append(len(codes))
        if len(codes) >= INDEX_WORDS or at == len(texts) - 1:
            yield from search_words(np.array(codes, dtype=np.int64), np.array(starts), phrases)
            codes, starts = [], [0]


def search_words(codes: np.ndarray, starts: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, list, list]]:
    """Index only the stretches of benchmark words that are long enough for a window."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], codes > 0, [False]])))
    first, last = edges[::2], edges[1::2]
    long = last - first >= phrases.lengths.min(initial=codes.size + 1)
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    change[first[long]] += 1
    change[last[long] + 1] -= 1  # with the separator after each stretch
    kept = np.flatnonzero(np.cumsum(change[:-1]))
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, list[int]] = {}
    if len(kept):
        which, position = WordIndex(codes[kept]).search(phrases.windows)
        position = kept[position]
        cover = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(cover, position, 1)
        np.add.at(cover, position + phrases.lengths[which], -1)
        borders = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(cover) > 0])))
        owner = np.searchsorted(starts, borders[::2], side="right") - 1
        for doc, a, b in zip(owner.tolist(), (borders[::2] - starts[owner]).tolist(), (borders[1::2] - starts[owner]).tolist()):
            spans.setdefault(doc, []).append((a, b))
        pairs = np.stack([np.searchsorted(starts, position, side="right") - 1, phrases.items[which]], axis=1)
        for doc, item in np.unique(pairs, axis=0).tolist():
            items.setdefault(doc, []).append(item)
    for doc, n_words in enumerate((np.diff(starts) - 1).tolist()):
        yield n_words, spans.get(doc, []), items.get(doc, [])


def passage_finder(spark: SparkSession, items: list[tuple[int, str]], window: int) -> Callable[[str], Column]:
    """A function of a text column that finds passages of ``items``; these go to every task."""
    shared = spark.sparkContext.broadcast(phrases_of(items, window))

    @pandas_udf(HITS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, [{"start": a, "end": b} for a, b in spans], found)
                for n, spans, found in search_texts(texts.tolist(), shared.value)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find


def merged_hits(one: Column, other: Column) -> Column:
    """The hits of two searches of the same text, with spans that meet joined."""
    spans = F.array_sort(F.concat(one["spans"], other["spans"]))

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.struct(one["n_words"].alias("n_words"), F.aggregate(spans, F.slice(spans, 1, 0), join).alias("spans"),
                    F.array_sort(F.array_distinct(F.concat(one["items"], other["items"]))).alias("items"))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", hits_col: str = "benchmark_hits",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = 13, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``hits_col`` with the passages of ``benchmark`` in each text; a column of that name is replaced.

    It is a struct: ``n_words``, the merged ``spans`` of words inside any occurrence of
    ``window`` consecutive benchmark words (start, end), and the sorted ids of the ``items``
    found. An item with fewer words counts as one window. Null texts and texts without words
    have no spans; items without words or without an id are never found. Item ids are whole numbers.

    The benchmark is searched in parts of about ``part_bytes`` of text, so it may have any size. One part
    is enough for most; each further one reads and stores the documents once more.
    """
    spark = docs.sparkSession
    short_batches(spark)
    source = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null").distinct()
    parts = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    for part in range(parts):
        items = source.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found = passage_finder(spark, [(r.item, r.text) for r in items], window)(text_col)
        if part:
            docs = saved(docs, "benchmark-hits").withColumn("_more", found).withColumn(
                hits_col, merged_hits(F.col(hits_col), F.col("_more"))).drop("_more")
        else:
            docs = docs.withColumn(hits_col, found)
    return docs


def hit_words(hits: Column) -> Column:
    """The number of words inside the spans that were found."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of the words, and at least one, belong to benchmark passages."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])
