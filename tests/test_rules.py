"""Rules at their edges: dump texts, JSON bodies, rejected rows and sources without a mark. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.functions.timestamps import parse_date, parse_rating, parse_timestamp
from cinesync.operators import payloads
from cinesync.operators.marks import high_water, resolved_marks
from cinesync.plans import documents, migration, sync
from cinesync.sources.catalogue import read_catalogue, read_table
from cinesync.sources.tables import MarkTable


def test_dump_texts_parse_whole_or_not_at_all(spark):
    good, bad = "2026-01-02 14:05:59.5+00", ["2026-01-02 14:05:59\n", "2026-01-02 14:05:60", "", " 2026-01-02 14:05:59"]
    table = spark.createDataFrame([(good,), *((b,) for b in bad)], "t string")
    assert [r.t for r in table.where(parse_timestamp(F.col("t")).isNotNull()).collect()] == [good]
    table = spark.createDataFrame([("7.3", "2026-01-02"), ("7.3\n", "2026-01-02\n")], "r string, d string")
    assert [tuple(r) for r in table.select(parse_rating(F.col("r")), parse_date(F.col("d"))).collect()] == [
        (7.3, dt.date(2026, 1, 2)), (None, None)]


@pytest.mark.parametrize(("body", "whole"), [
    ('{"id":"a"}', True), (' {"id":"a"}\n', True), ("{}", True), ('{"id":"a","id":"b"}', True), ('{"actors":[{"id":"a","id":"b"}]}', True),
    ('{"id":"a"} x}', False), ('{"id":"a"} {"id":"b"}', False), ('{"id":"a"},{"id":"b"}', False), ('{"id":"a"}] {}', False),
    ('"{"', False), ("[1]", False), ('{"id":', False), ("", False), (None, False)])
def test_a_body_is_one_whole_json_object(spark, body, whole):
    table = spark.createDataFrame([(body,)], "body string")
    assert table.select(payloads.is_json_object(F.col("body"))).first()[0] is whole


def test_rejected_dump_rows_are_kept_whole(spark, sf001, scratch):
    migration.seed_migration(spark, sf001, out=scratch)
    kept = spark.read.parquet(f"{scratch}/quarantine").where("table_name = 'film_seed'").collect()
    dump = {json.dumps(r.asDict(), sort_keys=True) for r in spark.read.parquet(f"{sf001}/film_seed.parquet").collect()}
    assert kept and all(json.dumps(json.loads(r.row), sort_keys=True) in dump for r in kept)


def test_genres_and_people_without_a_mark_wait_for_one(spark, sf001, scratch):
    cat = read_catalogue(spark, sf001)
    marks = MarkTable(spark, f"{scratch}/marks")
    docs = documents.document_table(spark, scratch)
    assert sync.sync(spark, cat, docs, marks, ("genre", "person")).count() == 0
    saved = resolved_marks(marks.read())
    assert saved[schemas.GENRE_MARK] is None and saved[schemas.PERSON_MARK] is None
    rows = {r.source_key: r.new_mark for r in high_water(marks.read(), cat.tables()).collect()}
    assert rows[schemas.GENRE_MARK] is None and rows[schemas.PERSON_MARK] is None
    sync.start_marks(marks, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert sync.sync(spark, cat, docs, marks, ("genre", "person")).count() > 0


def test_lookup_reads_stored_documents(spark, sf001, scratch):
    stored = documents.full_document_build(spark, sf001, out=scratch).orderBy("id").collect()
    found = documents.document_lookup(spark, sf001, [stored[3].id, stored[3].id, stored[3].id.upper() + " ", None], scratch)
    assert found.collect() == [stored[3]]
    assert [r.id for r in documents.document_lookup(spark, sf001, out=scratch).orderBy("id").collect()] == [stored[0].id, stored[-1].id]


def test_the_service_resumes_where_it_stopped(spark, sf001, scratch):
    root = f"{scratch}/catalogue"
    for name in schemas.CATALOGUE:
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    written = []
    start = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    serve = lambda cycles: sync.run_sync_service(spark, root, f"{scratch}/state", interval_seconds=0, cycles=cycles, start=start,
                                                 after_cycle=lambda docs: written.append({r.id for r in docs.select("id").collect()}))
    serve(2)
    films = read_table(spark, sf001, "film_work")
    assert written[0] == {r.id for r in films.where("updated_at > '2000-01-01'").collect()} and not written[1]
    changed = films.limit(1).withColumn("id", F.lit("added")).withColumn("updated_at", F.lit("2031-01-01").cast("timestamp"))
    changed.write.mode("append").parquet(f"{root}/film_work.parquet")
    serve(1)
    assert written[2] == {"added"}


def test_a_first_start_seeds_all_tables_once(spark, sf001, scratch):
    wrote = sync.first_start(spark, sf001, out=scratch)
    now = {name: read_table(spark, f"{scratch}/catalogue", name) for name in schemas.CATALOGUE}
    films = now["film_work"]
    assert {r.id for r in wrote.collect()} == {r.id for r in films.where("updated_at > '2000-01-01'").collect()}
    assert now["genre"].count() == read_table(spark, sf001, "genre").count()
    links = read_table(spark, sf001, "genre_film_work").join(films.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi")
    assert now["genre_film_work"].count() == links.count() > 0
    counts = {name: table.count() for name, table in now.items()}
    assert sync.first_start(spark, sf001, out=scratch).count() == 0
    assert {name: read_table(spark, f"{scratch}/catalogue", name).count() for name in schemas.CATALOGUE} == counts


def test_search_pages_are_ordered_by_relevance(spark):
    from math import log

    from cinesync.operators.search import ranked

    held = [("a", "title", "war", 1), ("a", "actors.name", "war", 9), ("b", "title", "war", 2), ("b", "description", "sea", 1), ("c", "title", "sky", 3)]
    terms = spark.createDataFrame(held, "id string, field string, term string, occurrences long")
    asked = spark.createDataFrame([(1, "war"), (1, "sea"), (1, "war")], "query_id long, term string")
    found = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "c"), (2, "a")], "query_id long, id string")
    mean = 7 / 3
    part = lambda n, f, length: log(1 + (3 - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
    got = [tuple(r) for r in ranked(found, asked, terms, 2).orderBy("query_id", "rank").collect()]
    assert [g[:3] for g in got] == [(1, 1, "b"), (1, 2, "a"), (2, 1, "a"), (2, 2, "c")]
    assert [g[3] for g in got] == pytest.approx([part(2, 2, 3) + part(1, 1, 3), part(2, 1, 1), 0, 0])
