"""Tokenising, term tables, search conditions and strict document checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinesync.functions.text import analyse_tokens, explode_tokens
from cinesync.operators import payloads
from cinesync.operators import text as analysis
from tests.conftest import as_sorted


def test_terms_are_counted_without_a_shuffle(spark):
    rows = [(1, ["The robot's Robots", None, "и Роботы"]), (2, []), (3, None), (4, ["the", "ships ship"])]
    texts = spark.createDataFrame(rows, "id long, texts array<string>")
    counted = analysis.exploded_terms(analysis.counted_terms(texts))
    tokens = explode_tokens(texts.select("id", F.explode("texts").alias("text")), "text", ["id"])
    expected = analyse_tokens(tokens).groupBy("id", "term").agg(F.count("*").alias("occurrences"))
    assert as_sorted(counted.collect()) == as_sorted(expected.collect())
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_schema_check_flags_unknown_fields_and_malformed(spark):
    # Made-up exported bodies, broken on purpose.
    rows = [("a", '{"id": "a", "extra": 1, "actors": [{"id": "x", "name": "n", "age": 3}]}'),
            ("b", '{"id": "b", "title": '),
            ("c", '{"id": "c", "imdb_rating": "8.6"}'),
            ("d", '{"id": "d", "imdb_rating": 8.6, "genre": ["Drama"]}'),
            ("e", '{"id": "x", "id": "e", "actors": [{"id": "p", "name": "a", "name": "b"}]}')]
    df = spark.createDataFrame(rows, "doc_id string, body string")
    problems = {(r["doc_id"], r["problem"]) for r in payloads.schema_problems(df).collect()}
    assert problems == {("a", "unknown_field:extra"), ("a", "unknown_field:actors.age"), ("b", "malformed")}
    typed = {r["doc_id"]: r for r in payloads.typed_documents(df).collect()}
    assert {i: r["fits"] for i, r in typed.items()} == {"a": False, "b": False, "c": False, "d": True, "e": True}
    assert typed["e"]["id"] == "e" and [tuple(a) for a in typed["e"]["actors"]] == [("p", "b")]
