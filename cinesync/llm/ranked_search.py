"""Rank documents for text queries with the Best Position Algorithm.

Documents are read once, keeping only how often they hold the words that some query asks for. Each
task then builds impact lists of its share: for every word its documents, highest impact first. A
query reads its lists from the top. Every document met is scored at once from its own words, which
also marks its place in the other lists as seen. What an unseen document could still reach follows
from the best position of each list, up to which all places are seen; reading stops once that is
below the last of the wanted ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesync.llm.arrow import short_batches, utf8_lists
from cinesync.session import saved

# ASCII letters in lower case, digits, and bytes of other characters make words; the rest separates them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
QUERY_BYTES = 16 << 20
SEGMENT_POSTINGS = 1_000_000
FIRST_STEP = 64
NO_ID = (1 << 63) - 1
# Scores are whole numbers, so they are the same on every machine.
SCALE = 1_000_000_000


class Query(NamedTuple):
    """A query's words by number, and how often it has each."""

    item: object
    words: np.ndarray
    repeats: np.ndarray


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def count_words(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with words: ``doc``, ``n_words``, and how often (``counts``) it holds which wanted ``words``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in utf8_lists(batch.column(1)):
                found = words_of(text)
                codes, times = np.unique(np.array([c for c in map(number, found) if c is not None], dtype=np.int32), return_counts=True)
                lengths.append(len(found))
                words.append(codes)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc", "n_words", "words", "counts"])

    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), text_col)
    return source.mapInArrow(count, "doc long, n_words long, words array<int>, counts array<long>").where("n_words > 0")


class Segment:
    """The impact lists of some documents, and the words of each document."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 total_docs: int, total_words: int):
        norm = 75 + 25 * lengths * total_docs // total_words
        owner = np.repeat(np.arange(len(docs)), sizes)
        self.docs, self.words = docs, words
        self.impact = SCALE * counts // (1000 * counts + 12 * norm[owner])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        order = np.lexsort((owner, -self.impact, words))  # the lists, one after another
        self.listed_doc, self.listed_impact = owner[order], self.impact[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.list_words, self.list_starts = np.unique(words[order], return_index=True)
        self.list_ends = np.append(self.list_starts[1:], len(order))
        self.factors: np.ndarray | None = None  # of all words for the query at hand, 0 between queries

    def search(self, query: Query, weights: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, document) above 0, without those that score below ``floor``."""
        at = np.searchsorted(self.list_words, query.words)
        held = at < len(self.list_words)
        held[held] = self.list_words[at[held]] == query.words[held]
        factor = weights[query.words] * query.repeats
        held &= factor > 0
        starts, ends, factors = self.list_starts[at[held]], self.list_ends[at[held]], factor[held]
        if self.factors is None:
            self.factors = np.zeros(len(weights), dtype=np.int64)
        self.factors[query.words] = factor
        seen = np.zeros(len(self.place), dtype=bool)
        scored = np.zeros(len(self.docs), dtype=bool)
        best = starts.copy()  # the first place of each list that is not seen yet
        found_docs, found_scores, depth, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0, FIRST_STEP
        while len(starts):
            read = [self.listed_doc[a + depth : min(a + depth + step, b)] for a, b in zip(starts.tolist(), ends.tolist())]
            fresh = np.unique(np.concatenate(read))
            fresh = fresh[~scored[fresh]]
            scored[fresh] = True
            if len(fresh):
                # All words of the fresh documents, one document after another.
                sizes = self.starts[fresh + 1] - self.starts[fresh]
                first = np.cumsum(sizes) - sizes
                postings = np.arange(sizes.sum()) + np.repeat(self.starts[fresh] - first, sizes)
                factor_here = self.factors[self.words[postings]]
                found_docs.append(fresh)
                found_scores.append(np.add.reduceat(factor_here * self.impact[postings], first))
                seen[self.place[postings[factor_here > 0]]] = True
            for i, (a, b) in enumerate(zip(best.tolist(), ends.tolist())):
                if a < b:
                    gap = int(np.argmin(seen[a:b]))
                    best[i] = b if seen[a + gap] else a + gap
            depth, step = depth + step, 2 * step
            if (best == ends).all():
                break
            scores = np.concatenate(found_scores)
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            # Best positions: the last place before the first unseen one. A list seen whole adds nothing.
            bound = (factors * self.listed_impact[np.maximum(best - 1, starts)])[best < ends].sum()
            if bound < floor:
                break
        self.factors[query.words] = 0
        scores, docs = np.concatenate(found_scores), self.docs[np.concatenate(found_docs)]
        kept = scores >= max(floor, 1)
        order = np.lexsort((docs[kept], -scores[kept]))[:k]
        return list(zip(scores[kept][order].tolist(), docs[kept][order].tolist()))


def segments(batches: Iterator[pa.RecordBatch], total_docs: int, total_words: int) -> Iterator[Segment]:
    """Join the batches of a task into segments of about a million word counts."""
    held: list[pa.RecordBatch] = []

    def joined() -> Segment:
        table = pa.Table.from_batches(held).combine_chunks()
        column = lambda name: table[name].combine_chunks() if table.num_rows else table[name]
        words, counts = column("words"), column("counts")
        return Segment(column("doc").to_numpy(zero_copy_only=False), column("n_words").to_numpy(zero_copy_only=False),
                       words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), words.flatten().to_numpy(zero_copy_only=False),
                       counts.flatten().to_numpy(zero_copy_only=False), total_docs, total_words)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(len(b.column(2).values) for b in held) >= SEGMENT_POSTINGS:
            yield joined()
            held = []
    if held:
        yield joined()


def best_of_tasks(counted: DataFrame, asked, k: int, total_docs: int, total_words: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each query: ``query``, ``doc`` and ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = asked.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for segment in segments(batches, total_docs, total_words):
            for at, query in enumerate(queries):
                floor = best[at][-1][0] if len(best[at]) == k else 0
                found = segment.search(query, weights, k, floor)
                best[at] = sorted(best[at] + found, key=lambda pair: (-pair[0], pair[1]))[:k]
        rows = [(query.item, doc, score) for query, found in zip(queries, best) for score, doc in found]
        for at in range(0, len(rows), 10_000):
            items, docs, scores = zip(*rows[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array([None if i is None else str(i) for i in items], pa.string()), pa.array(docs, pa.int64()),
                                              pa.array(scores, pa.int64())], names=["query", "doc", "score"])

    return counted.mapInArrow(search, "query string, doc long, score long")


def query_parts(queries: DataFrame, item_col: str, text_col: str, part_bytes: int) -> Iterator[list[tuple[object, list[str]]]]:
    """The texts of each item, in parts of about ``part_bytes``."""
    texts = saved(queries.groupBy(F.col(item_col).alias("item")).agg(F.collect_set(text_col).alias("texts")), "queries")
    size = texts.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t)))).first()[0] or 0
    parts = size // part_bytes + 1
    for part in range(parts):
        yield [(r.item, r.texts) for r in texts.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text", part_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Words are runs of letters, digits and characters beyond ASCII; only A to Z are put in lower case.
    A document's score sums, over all words of the query, the rarity of the word times its saturated
    and length-normalised count. Equal scores go to the smaller id first, documents without an id last.

    Document ids are whole numbers. Rows of ``docs`` are ranked one by one, also when they repeat. Rows
    of ``queries`` with the same item count as one query with all their distinct texts. Null and
    empty texts match nothing, and neither does an empty table. Queries are answered in parts of
    ``part_bytes``, each of which reads the documents once, so there may be any number.
    """
    spark = docs.sparkSession
    short_batches(spark)
    out = []
    for part in query_parts(queries, item_col, query_col, part_bytes):
        numbers: dict[bytes, int] = {}
        asked = []
        for item, texts in part:
            codes = [numbers.setdefault(word, len(numbers)) for text in texts for word in words_of(text.encode())]
            asked.append(Query(item, *np.unique(np.array(codes, dtype=np.int64), return_counts=True)))
        counted = saved(count_words(docs, numbers, id_col, text_col), "word-counts")
        total_docs, total_words = counted.agg(F.count("*"), F.sum("n_words")).first()
        holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())  # words of this part only
        weights = np.array([math.floor(1000 * math.log((2 * total_docs + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(numbers))],
                           dtype=np.int64)
        out.append(best_of_tasks(counted, spark.sparkContext.broadcast((asked, weights)), k, total_docs, total_words))
    ranked = out[0]
    for more in out[1:]:
        ranked = ranked.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    items = queries.select(item_col).schema[0].dataType.simpleString()
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").cast(items).alias(item_col), "rank", F.nullif("doc", F.lit(NO_ID)).alias(id_col), "score"))
