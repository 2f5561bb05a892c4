"""Jobs over a few hand-made rows, with the expected results written out. All data here is made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql.types import StructField, StructType

from cinesync import schemas
from cinesync.functions.timestamps import as_utc
from cinesync.operators import ordering
from cinesync.plans import changes, documents, migration, sync
from cinesync.sources.tables import MarkTable


def at(year: int, month: int = 1) -> dt.datetime:
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


def film(id, title, rating=None, description=None, updated=None, kind="movie"):
    return id, title, description, None, rating, kind, None, None, updated


SEED_TIME = "2026-01-01 00:00:00+00"
WAR_SEA = {"id": "f1", "imdb_rating": 7.5, "genre": ["Drama"], "title": "War Sea", "description": "The wars", "director": [],
           "actors_names": ["Ann O'Neil"], "writers_names": ["Bob"], "actors": [{"id": "p1", "name": "Ann O'Neil"}],
           "writers": [{"id": "p2", "name": "Bob"}]}
OLD_ALPHA = {"id": "f3", "title": "Old Alpha"}
TABLES = {
    "film_work": [film("f1", "War Sea", 7.5, "The wars", at(2026, 7)), film("f2", "Мир"), film("f3", "Alpha", 5.0, updated=at(2026, 2))],
    "genre": [("g1", "Drama", None, None, at(2026, 3)), ("g2", "Comedy", None, None, at(2025))],
    "person": [("p1", "Ann O'Neil", None, at(2026, 10)), ("p2", "Bob", None, at(2020))],
    "genre_film_work": [("l1", "g1", "f1", None), ("l2", "g1", "f2", None), ("l3", "g2", "f3", None)],
    "person_film_work": [("c1", "p1", "f1", "actor", None), ("c2", "p2", "f1", "writer", None), ("c3", "p1", "f2", "director", None)],
    "film_seed": [
        ("n1", "New", None, None, "6.1", "movie", None, SEED_TIME, SEED_TIME), ("n1", "Again", None, None, None, "movie", None, None, None),
        ("n2", None, None, None, "high", "movie", None, None, None)],
    "person_seed": [("q1", "Cid", None, None), ("q2", None, None, None)],
    "credit_seed": [("d1", "q1", "n1", "actor", None), ("d2", "q2", "n1", "actor", None), ("d3", "nobody", "f1", "actor", None)],
    "sync_marks": [(schemas.FILM_MARK, at(2026, 6), 1), (schemas.FILM_MARK, at(2026, 3), 2), (schemas.GENRE_MARK, at(2026), 1),
                   (schemas.PERSON_MARK, at(2027), 1)],
    "doc_payloads": [
        ("f1", json.dumps(WAR_SEA), at(2026, 2)), ("f1", "{", at(2026)), ("f3", json.dumps(OLD_ALPHA), at(2026)),
        ("gone", "{}", at(2026)), (None, "{}", at(2026))],
    "search_requests": [
        (1, "wars and the sea", None, None, None, None, None), (2, "the", None, None, None, None, None),
        (3, None, "Drama", None, None, None, None), (4, None, None, 5.0, 7.5, None, None),
        (5, None, None, None, None, "p1", "Ann O'Neil"), (6, None, None, None, None, "p1", "Bob")],
}
DECLARED = {**schemas.CATALOGUE, **schemas.DUMPS, "sync_marks": schemas.SYNC_MARKS, "doc_payloads": schemas.DOC_PAYLOADS,
            "search_requests": schemas.SEARCH_REQUESTS}


def stored(spark, **tables) -> str:
    """A new folder with the given rows, and the usual ones for all other tables."""
    root = tempfile.mkdtemp(prefix="small-catalogue-")
    for name, rows in (TABLES | tables).items():
        schema = StructType([StructField(f.name, f.dataType) for f in DECLARED[name].fields])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def root(spark):
    return stored(spark)


def found(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_broken_catalogue_rows_are_listed_with_their_rules(spark, root):
    assert found(migration.catalogue_validation(spark, root)) == []
    broken = stored(
        spark, film_work=[film("f1", None), film("f2", "Two"), film("f2", "Two")],
        genre_film_work=[("l1", "g1", "f1", None), ("l2", "g1", "f1", None), ("l3", "g9", "f2", None)],
        person_film_work=[("c1", "p1", "f1", None, None), ("c2", "p1", "f1", None, None), ("c3", "p1", None, "actor", None)])
    assert found(migration.catalogue_validation(spark, broken)) == [
        ("film_work", "f1", "not_null", "title"), ("film_work", "f2", "unique", "id"),
        ("genre_film_work", "l1", "unique", "genre_id,film_work_id"), ("genre_film_work", "l2", "unique", "genre_id,film_work_id"),
        ("genre_film_work", "l3", "foreign_key", "genre_id"), ("person_film_work", "c3", "not_null", "film_work_id")]


def test_dump_checks_name_the_rows_at_fault(spark, root):
    assert found(migration.check_not_null(spark, root)) == [("film_seed", "n2", "title"), ("person_seed", "q2", "full_name")]
    assert found(migration.check_unique(spark, root)) == [("film_seed", "id", ["n1"], 2)]
    assert found(migration.check_foreign_keys(spark, root)) == [("d3", "person_id", "nobody")]
    assert found(migration.seed_quarantine(spark, root)) == [
        ("credit_seed", "d2", ["foreign_key:person_id"]), ("credit_seed", "d3", ["foreign_key:person_id"]),
        ("film_seed", "n2", ["bad_value:rating", "not_null:title"]), ("person_seed", "q2", ["not_null:full_name"])]
    columns = [r for r in found(migration.seed_scan(spark, root)) if r[0] == "person_seed"]
    assert columns == [("person_seed", "created_at", 3, 2, 2), ("person_seed", "full_name", 2, 2, 1), ("person_seed", "id", 1, 2, 0),
                       ("person_seed", "updated_at", 4, 2, 2)]


def test_only_an_empty_film_table_is_seeded(spark, root, scratch):
    assert found(migration.bootstrap_if_empty(spark, root, out=f"{scratch}/full")) == [(3, False)]
    assert not Path(scratch, "full").exists()
    empty = stored(spark, film_work=[], genre_film_work=[], person_film_work=[])
    assert found(migration.bootstrap_if_empty(spark, empty, out=f"{scratch}/empty")) == [(0, True)]
    assert [r.title for r in spark.read.parquet(f"{scratch}/empty/film_work").collect()] == ["New"]
    assert [r.id for r in spark.read.parquet(f"{scratch}/empty/person_film_work").collect()] == ["d1"]
    film_mark = MarkTable(spark, f"{scratch}/empty/sync_marks").read().where(f"source_key = '{schemas.FILM_MARK}'")
    assert as_utc(film_mark.first().high_water) == at(2000)


def test_an_interrupted_seeding_is_completed_by_the_next_start(spark, root, scratch, monkeypatch):
    append = migration.AppendableTable.append

    def dies(table, rows):
        if table.append_path.endswith("person_film_work.parquet"):
            raise OSError("lost")
        append(table, rows)

    with monkeypatch.context() as broken:
        broken.setattr(migration.AppendableTable, "append", dies)
        with pytest.raises(OSError):
            sync.first_start(spark, root, out=scratch)
    table = lambda name: spark.read.parquet(f"{scratch}/catalogue/{name}.parquet")
    assert table("film_work").count() == 1 and table("person_film_work").count() == 0
    assert [r.actors_names for r in sync.first_start(spark, root, out=scratch).collect()] == [["Cid"]]
    assert [table(name).count() for name in ("film_work", "person", "person_film_work", "genre")] == [1, 1, 1, 2]
    assert sync.first_start(spark, root, out=scratch).count() == 0
    assert table("person_film_work").count() == 1


def test_stored_documents_are_compared_with_the_catalogue(spark, root, scratch):
    assert found(sync.reconcile_documents(spark, root)) == [("f2", "upsert"), ("f3", "upsert"), ("gone", "delete")]
    for _ in range(2):
        merged = {r.doc_id: (r.origin, json.loads(r.body)) for r in sync.upsert_documents(spark, root, out=scratch).collect()}
        assert merged == {"f1": ("new", WAR_SEA), "f3": ("kept", OLD_ALPHA), "gone": ("kept", {})}


def test_exported_files_pair_actions_with_documents(spark, root, scratch):
    rows = {r.id: r for r in documents.bulk_export(spark, root, out=scratch, docs_per_file=2).collect()}
    assert json.loads(rows["f1"].source) == WAR_SEA and json.loads(rows["f2"].source)["imdb_rating"] is None
    exported = {}
    for file in Path(scratch, "ndjson").glob("part-*"):
        lines = [json.loads(line) for line in file.read_text(encoding="utf-8").splitlines()]
        assert len(lines) <= 4
        exported |= {action["index"]["_id"]: source for action, source in zip(lines[::2], lines[1::2], strict=True)}
    assert exported == {id: json.loads(r.source) for id, r in rows.items()} and exported.keys() == {"f1", "f2", "f3"}


def test_marks_and_loads_follow_the_latest_run(spark, root):
    marks = {r.source_key: tuple(t and as_utc(t) for t in r[1:]) for r in changes.high_water(spark, root).collect()}
    assert marks == {schemas.FILM_MARK: (at(2026, 3), at(2026, 7)), schemas.GENRE_MARK: (at(2026), at(2026, 3)),
                     schemas.PERSON_MARK: (at(2027), at(2027))}
    assert found(changes.load_metrics(spark, root)) == [("film", 1, 1), ("genre", 1, 2), ("person", 0, 0)]


def test_marks_survive_a_round_trip_through_seconds(spark, root):
    seconds = lambda t: int(t.timestamp())
    got = [(r.source_key, r.run_id, r.epoch_seconds, as_utc(r.back)) for r in changes.epoch_round_trip(spark, root).collect()]
    assert sorted(got) == sorted((key, run, seconds(mark), mark) for key, mark, run in TABLES["sync_marks"])


def test_films_changed_since_a_look_back(spark, root):
    assert [(r.id, r.replay) for r in changes.film_feed_lookback(spark, root).collect()] == [("f1", False)]
    longer = changes.film_feed_lookback(spark, root, dt.timedelta(days=40))
    assert {r.id: r.replay for r in longer.collect()} == {"f1": False, "f3": True}


def test_one_film_is_stamped_and_found_by_its_key(spark, root, scratch):
    assert found(changes.update_where(spark, root, out=scratch)) == [(1,)]
    stamps = {r.id: r.updated_at and as_utc(r.updated_at) for r in spark.read.parquet(f"{scratch}/film_work.parquet").collect()}
    assert stamps == {"f1": at(2027), "f2": None, "f3": at(2026, 2)}
    assert found(changes.update_where(spark, root, key="F1")) == [(0,)]
    assert [r.title for r in changes.key_lookup(spark, root).collect()] == ["Alpha"]
    assert changes.key_lookup(spark, root, "f3 ").count() == 0


def test_sequence_numbers_run_on_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 3)
    rows = [(n % 2, f"k{n:02}") for n in range(20)]
    numbered = ordering.sequence(spark.createDataFrame(rows, "stamp int, id string"), ["stamp", "id"])
    assert [tuple(r) for r in numbered.orderBy("seq").collect()] == [(*row, n) for n, row in enumerate(sorted(rows), 1)]


def test_batches_stay_within_their_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 10)
    batched = ordering.bounded_batches(spark.range(45).selectExpr("cast(id as string) as id"), "id", 4)
    sizes = [r["count"] for r in batched.groupBy("batch").count().collect()]
    assert sum(sizes) == 45 and max(sizes) <= 4
