"""Ranked search equals scoring every document for every query; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cinesync.llm import ranked_search
from cinesync.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    """(item, rank, document, score) by the formula, over all documents."""
    counted = [(doc, Counter(plain_words(text))) for doc, text in docs]
    counted = [(doc, c) for doc, c in counted if c]
    total = sum(c.total() for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    asked: dict = {}
    for item, text in set(queries):
        asked.setdefault(item, Counter()).update(plain_words(text))
    out = []
    for item, words in asked.items():
        scores = []
        for doc, c in counted:
            m = 75 + 25 * c.total() * len(counted) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w, times in words.items() if c[w])
            scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("k", "segment", "part_bytes"), [(3, 4_000_000, 1 << 24), (5, 200, 300), (40, 4_000_000, 1 << 24)])
def test_rankings_equal_those_of_a_full_comparison(spark, monkeypatch, k, segment, part_bytes):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    chance = random.Random(k)
    word = lambda: f"w{int(chance.paretovariate(0.6)) % 300}"
    docs = [(n, " ".join(word() for _ in range(chance.choice([1, 5, 20, 200])))) for n in range(400)]
    docs += [(1000 + n, docs[7][1]) for n in range(30)] + [docs[3], (None, docs[3][1]), (500, None), (501, ""), (502, "!?"), (503, "É É w1")]
    queries = [(n, " ".join(word() for _ in range(chance.choice([1, 3, 30])))) for n in range(25)]
    queries += [(30, docs[7][1]), (30, docs[7][1]), (30, "W2 w2"), (31, None), (32, ""), (33, "unknown"), (None, "w1, w5"), (34, "é É")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = rank_documents(table, asked, k, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, got), key=repr) == plain_ranking(docs, queries, k)


def test_reading_stops_before_the_end_of_the_lists(spark):
    """One document holds the rare word most often; the lists of common words need not be read whole."""
    import numpy as np

    docs, sizes = np.arange(5000), np.full(5000, 1)
    counts = np.ones(5000, dtype=np.int64)
    counts[17] = 50
    segment = ranked_search.Segment(docs, np.full(5000, 60), sizes, np.zeros(5000, dtype=np.int64), counts, 5000, 300_000)
    read = []
    segment.docs = type("Read", (), {"__getitem__": lambda _, at: read.append(len(at)) or docs[at], "__len__": lambda _: 5000})()
    query = ranked_search.Query(1, np.array([0]), np.array([1]))
    assert [doc for _, doc in segment.search(query, np.array([10]), 1, 0)] == [17]
    assert read == [ranked_search.FIRST_STEP]


def test_empty_tables_give_no_ranks(spark, no_documents):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(no_documents, asked).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), asked.where("item_id = 2")).count() == 0
