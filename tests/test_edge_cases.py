"""A hand-made catalogue that pins the feed semantics, in complete and literal mode."""

from __future__ import annotations

import datetime as dt

import pytest

from cinesync import schemas
from cinesync.operators import changes, documents
from cinesync.sources.catalogue import Catalogue

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 6, 16, 20, 14, 9, tzinfo=UTC)
T1 = dt.datetime(2023, 3, 16, 20, 14, 9, 221855, tzinfo=UTC)
FLOOR = dt.datetime(2000, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def cat(spark):
    films = [
        ("f1", "Star Runners", "The captain's ships are running", None, 8.6, "movie", None, None, T0),
        ("f2", "Корабли и звёзды", None, None, None, "movie", None, None, T1),
        ("f3", "Alone", "No links", None, 5.0, "movie", None, None, T0),
        ("f4", "Boundary", None, None, 1.0, "movie", None, None, FLOOR),
        ("f5", "Undated", None, None, 2.0, "movie", None, None, None),
    ]
    genres = [("g1", "Action", None, None, T0), ("g2", "Sci-Fi", None, None, T1),
              ("g3", "Unused", None, None, T1), ("g4", "Action", None, None, T0)]
    people = [("p1", "Ann Lee", None, T0), ("p2", "Bob Ray", None, T1), ("p3", "Ann Lee", None, T0),
              ("p4", "Uncredited", None, T1)]
    genre_links = [("l1", "g1", "f1", None), ("l2", "g2", "f1", None), ("l3", "g4", "f1", None),
                   ("l4", "g1", "f2", None)]
    credits = [("c1", "p1", "f1", "actor", None), ("c2", "p1", "f1", "writer", None),
               ("c3", "p2", "f1", "director", None), ("c4", "p3", "f1", "actor", None),
               ("c5", "p2", "f2", "producer", None), ("c6", "p1", "f2", None, None),
               ("c7", "p1", "f2", None, None)]
    return Catalogue(
        spark.createDataFrame(films, schemas.FILM_WORK), spark.createDataFrame(genres, schemas.GENRE),
        spark.createDataFrame(people, schemas.PERSON), spark.createDataFrame(genre_links, schemas.GENRE_FILM_WORK),
        spark.createDataFrame(credits, schemas.PERSON_FILM_WORK))


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_film_feed_since_floor_skips_boundary_and_null(cat):
    rows = _by_id(changes.film_feed(cat, FLOOR))
    assert sorted(rows) == ["f1", "f2", "f3"]
    assert rows["f3"]["genres"] == [] and rows["f3"]["persons"] == []
    literal = _by_id(changes.film_feed(cat, FLOOR, literal=True))
    assert literal["f3"]["genres"] == [None]
    assert literal["f1"]["genres"] == ["Action", "Sci-Fi"]


def test_documents_split_roles_and_keep_repeated_names(cat):
    docs = _by_id(documents.shape_documents(changes.film_feed(cat, FLOOR)))
    f1 = docs["f1"]
    assert f1["genre"] == ["Action", "Sci-Fi"]
    assert f1["director"] == ["Bob Ray"]
    assert f1["actors_names"] == ["Ann Lee", "Ann Lee"]
    assert f1["writers_names"] == ["Ann Lee"]
    assert [a["id"] for a in f1["actors"]] == ["p1", "p3"]
    f2 = docs["f2"]
    assert f2["genre"] == ["Action"]
    assert f2["director"] == [] and f2["actors"] == [] and f2["writers"] == []


def test_null_role_credits_collapse_and_sort_last(cat):
    rows = _by_id(changes.film_feed(cat, FLOOR))
    persons = [(p["person_id"], p["person_role"]) for p in rows["f2"]["persons"]]
    assert persons == [("p1", None), ("p2", "producer")]
    f1 = [(p["person_id"], p["person_role"]) for p in rows["f1"]["persons"]]
    assert f1 == [("p1", "actor"), ("p1", "writer"), ("p2", "director"), ("p3", "actor")]


def test_film_feed_since_t0_and_t1(cat):
    assert sorted(_by_id(changes.film_feed(cat, T0))) == ["f2"]
    assert changes.film_feed(cat, T1).count() == 0


def test_genre_feed_complete_and_literal(cat):
    rows = _by_id(changes.genre_feed(cat, T0))
    assert sorted(rows) == ["f1"]
    assert rows["f1"]["genres"] == ["Action", "Sci-Fi"]
    assert rows["f1"]["updated_at"].astimezone(UTC) == T1
    literal = _by_id(changes.genre_feed_literal(cat, T0))
    assert sorted(literal, key=str) == sorted([None, "f1"], key=str)
    assert literal["f1"]["genres"] == ["Sci-Fi"]
    assert literal[None]["genres"] == ["Unused"] and literal[None]["persons"] == []


def test_person_feed_complete_and_literal(cat):
    rows = _by_id(changes.person_feed(cat, T0))
    assert sorted(rows) == ["f1", "f2"]
    assert len(rows["f1"]["persons"]) == 4
    literal = _by_id(changes.person_feed_literal(cat, T0))
    assert set(literal) == {None, "f1", "f2"}
    assert [(p["person_id"], p["person_role"]) for p in literal["f1"]["persons"]] == [("p2", "director")]
    assert [(p["person_id"], p["person_role"]) for p in literal[None]["persons"]] == [("p4", None)]
    assert literal[None]["genres"] == [None]


def test_any_feed_after_t1_is_empty(cat):
    assert changes.genre_feed(cat, T1).count() == 0
    assert changes.person_feed(cat, T1).count() == 0


def test_document_plan_has_no_python_udf_or_cartesian_product(cat, spark):
    plan = documents.build_documents(cat)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
