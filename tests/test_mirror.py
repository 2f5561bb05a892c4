"""Stored documents follow every change of the catalogue, with or without a new time stamp. All rows are made up."""

from __future__ import annotations

import pytest

from cinesync import schemas
from cinesync.operators.documents import build_documents
from cinesync.plans.documents import document_table, stored_documents
from cinesync.plans.mirror import mirror_catalogue
from cinesync.sources.catalogue import Catalogue
from cinesync.sources.tables import MarkTable
from tests.conftest import as_sorted

FIRST = {
    "film_work": {"f1": ("One", None), "f2": ("Two", "x"), "f3": ("Three", None)},
    "genre": {"g1": ("Drama",), "g2": ("Comedy",)},
    "person": {"p1": ("Ann",), "p2": ("Bob",)},
    "genre_film_work": {"l1": ("g1", "f1"), "l2": ("g1", "f2")},
    "person_film_work": {"c1": ("p1", "f1", "actor"), "c2": ("p1", "f1", None), "c3": ("p2", "f2", "writer"), "c4": ("p1", "f1", None)},
}
COLUMNS = {"film_work": ("title", "description"), "genre": ("name",), "person": ("full_name",),
           "genre_film_work": ("genre_id", "film_work_id"), "person_film_work": ("person_id", "film_work_id", "role")}


def catalogue(spark, tables) -> Catalogue:
    def table(name):
        rows = [dict.fromkeys(schemas.CATALOGUE[name].names) | {"id": id, "type": "movie"} | dict(zip(COLUMNS[name], values))
                for id, values in tables[name].items()]
        return spark.createDataFrame([tuple(r[c] for c in schemas.CATALOGUE[name].names) for r in rows], schemas.CATALOGUE[name])
    return Catalogue(**{name: table(name) for name in schemas.CATALOGUE})


def changed(tables, **edits):
    """The tables after edits; None removes a row."""
    return {name: {i: v for i, v in (rows | edits.get(name, {})).items() if v} for name, rows in tables.items()}


def test_each_kind_of_change_reaches_only_its_documents(spark, scratch):
    steps = [
        (FIRST, {"f1": "insert", "f2": "insert", "f3": "insert"}),
        (FIRST, {}),
        (changed(FIRST, person_film_work={"c1": None}), {"f1": "update"}),
        (changed(FIRST, person_film_work={"c2": None, "c4": None}), {"f1": "update"}),
        (changed(FIRST, genre_film_work={"l3": ("g2", "f3")}, person={"p2": ("Rob",)}), {"f2": "update", "f3": "update"}),
        (changed(FIRST, film_work={"f2": None, "f3": ("Three", "now"), "f4": ("Four", None)}),
         {"f2": "delete", "f3": "update", "f4": "insert"}),
        (changed(FIRST, person={"p1": None}), {"f1": "update", "f2": "insert", "f3": "update", "f4": "delete"}),
    ]
    for tables, want in steps:
        cat = catalogue(spark, tables)
        found = mirror_catalogue(spark, cat, scratch).collect()
        assert {r.id: r.action for r in found} == want
        assert as_sorted(stored_documents(spark, scratch).collect()) == as_sorted(build_documents(cat).collect())
        assert all(r.title is None for r in found if r.action == "delete")
    assert len(document_table(spark, scratch).cycles()) == len(steps) - 1  # nothing was written where nothing changed


def test_a_run_that_dies_is_repeated_as_a_whole(spark, scratch, monkeypatch):
    mirror_catalogue(spark, catalogue(spark, FIRST), scratch)
    after = catalogue(spark, changed(FIRST, film_work={"f1": None}))
    with monkeypatch.context() as broken:
        broken.setattr(MarkTable, "append", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            mirror_catalogue(spark, after, scratch)
    assert stored_documents(spark, scratch).count() == 3
    assert [(r.id, r.action) for r in mirror_catalogue(spark, after, scratch).collect()] == [("f1", "delete")]
    assert {r.id for r in stored_documents(spark, scratch).collect()} == {"f2", "f3"}
