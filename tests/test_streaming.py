"""Streaming jobs: a stopped and restarted stream ends where an uninterrupted one does."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.operators import change_log
from cinesync.sources.catalogue import Catalogue, read_catalogue, read_table
from cinesync.streaming import changes as streaming
from tests.conftest import as_sorted

NOW = dt.datetime(2026, 12, 1)


def _split_log(spark, sf001, folder, parts=3):
    """Write the change log as ``parts`` files in arrival order, returning their paths."""
    log = read_table(spark, sf001, "change_log").orderBy("logged_at", "change_id").collect()
    size = -(-len(log) // parts)
    paths = []
    for i in range(parts):
        chunk = log[i * size:(i + 1) * size]
        path = f"{folder}/part{i}"
        spark.createDataFrame(chunk, read_table(spark, sf001, "change_log").schema) \
            .coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _feed(spark, parts, source):
    for i, path in enumerate(parts):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{source}/{i}-{name}")


def test_affected_films_resume_without_double_counting(spark, sf001, scratch):
    parts = _split_log(spark, sf001, f"{scratch}/parts")
    cat = read_catalogue(spark, sf001)
    source = f"{scratch}/source"
    os.makedirs(source)
    _feed(spark, parts[:1], source)
    streaming.affected_films_job(spark, sf001, source, f"{scratch}/state")
    _feed(spark, parts[1:], source)
    resumed = streaming.affected_films_job(spark, sf001, source, f"{scratch}/state").collect()

    touched = change_log.touched_films(change_log.changed_entities(read_table(spark, sf001, "change_log")), cat)
    expected = touched.groupBy(F.col("film_id").alias("id")).agg(
        F.max("updated_at").alias("latest_change"), F.sum("changes").alias("changes")).collect()
    assert as_sorted(resumed) == as_sorted(expected)


def test_links_of_a_genre_are_followed_once_for_all_its_changes(spark, scratch):
    rows = {"film_work": [("f1",), ("f2",)], "genre_film_work": [("l1", "g", "f1"), ("l2", "g", "f2")]}
    columns = {"film_work": "id string", "genre_film_work": "id string, genre_id string, film_work_id string"}
    for name, schema in schemas.CATALOGUE.items():
        table = spark.createDataFrame(rows.get(name, []), columns.get(name, schema))
        table.write.parquet(f"{scratch}/catalogue/{name}.parquet")
    records = [(n, "Genre", "g", NOW, NOW) for n in range(50)] + [(7, "genre", "g", NOW, NOW)]
    spark.createDataFrame(records, schemas.CHANGE_LOG).write.parquet(f"{scratch}/log")
    found = streaming.affected_films_job(spark, f"{scratch}/catalogue", f"{scratch}/log", f"{scratch}/state")
    assert sorted((r.id, r.changes) for r in found.collect()) == [("f1", 50), ("f2", 50)]
    assert spark.read.parquet(f"{scratch}/state/changed").count() == 1


def test_dedup_and_high_water_over_the_whole_log(spark, sf001, scratch):
    deduped = streaming.streaming_change_dedup(spark, sf001, out=scratch)
    log = read_table(spark, sf001, "change_log")
    assert deduped.count() == log.select("change_id").distinct().count()
    high = {r["entity"]: r for r in streaming.streaming_high_water(spark, sf001, out=scratch).collect()}
    expected = change_log.normalise(log).dropDuplicates(["change_id"]).groupBy("entity") \
        .agg(F.max("updated_at").alias("hw"), F.count(F.lit(1)).alias("n")).collect()
    for r in expected:
        assert high[r["entity"]]["changes"] == r["n"]
        assert high[r["entity"]]["high_water"] == r["hw"]


def test_late_change_audit_matches_brute_force(spark, sf001):
    got = streaming.late_change_audit(spark, sf001).collect()
    rows = change_log.normalise(read_table(spark, sf001, "change_log")).dropDuplicates(["change_id"]).collect()
    expected = []
    for r in rows:
        earlier = [o["updated_at"] for o in rows if o["entity"] == r["entity"] and o["logged_at"] < r["logged_at"]
                   and o["updated_at"] is not None]
        mark = max(earlier) if earlier else None
        if r["updated_at"] is not None and mark is not None and r["updated_at"] <= mark:
            expected.append({**r.asDict(), "mark_at_arrival": mark})
    assert as_sorted(got) == as_sorted(expected)


def test_a_person_changed_often_under_two_roles_counts_each_change_once(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.CATALOGUE.items()}
    films = spark.createDataFrame([("f1",), ("f2",)], "id string")
    credits = spark.createDataFrame([("f1", "p", "actor"), ("f1", "p", "writer"), ("f2", "p", "actor"), ("gone", "p", "actor")],
                                    "film_work_id string, person_id string, role string")
    catalogue = Catalogue(**empty | {"film_work": films, "person_film_work": credits})
    records = [(n, "Person", "p", None, NOW) for n in range(5)] + [(4, "person", "p", None, NOW), (9, "film_work", "f2", None, NOW)]
    changed = change_log.changed_entities(spark.createDataFrame(records, schemas.CHANGE_LOG))
    found = change_log.touched_films(changed, catalogue).select("film_id", "entity", "changes").collect()
    assert sorted(map(tuple, found)) == [("f1", "person", 5), ("f2", "film_work", 1), ("f2", "person", 5)]


def test_a_film_added_while_the_stream_runs_gets_its_document(spark, sf001, scratch):
    for name in schemas.CATALOGUE:
        read_table(spark, sf001, name).limit(50).write.parquet(f"{scratch}/catalogue/{name}.parquet")
    added = read_table(spark, sf001, "film_work").limit(1).withColumn("id", F.lit("added-later"))
    source = f"{scratch}/log"
    first = spark.createDataFrame([(1, "film_work", "unknown", None, NOW)], schemas.CHANGE_LOG)
    second = spark.createDataFrame([(2, "film_work", "added-later", None, NOW)], schemas.CHANGE_LOG)
    first.coalesce(1).write.mode("append").parquet(source)
    run = lambda: streaming.continuous_sync_job(spark, f"{scratch}/catalogue", source, f"{scratch}/state")
    assert run().count() == 0
    added.write.mode("append").parquet(f"{scratch}/catalogue/film_work.parquet")
    second.coalesce(1).write.mode("append").parquet(source)
    assert [r.id for r in run().collect()] == ["added-later"]


def test_late_changes_over_three_logs_match_arrival_order(spark, sf001, scratch):
    job = lambda logs: streaming.late_changes_job(spark, [f"{sf001}/change_log_{n}.parquet" for n in logs], scratch)
    job([1, 2])  # stopped after the second log
    got = job([1, 2, 3]).collect()
    seen, marks, expected = set(), {}, []
    for n in (1, 2, 3):
        arrived = {r.change_id: r for r in change_log.normalise(
            spark.read.parquet(f"{sf001}/change_log_{n}.parquet")).collect()}
        by_time = {}
        for r in arrived.values():
            if r.change_id not in seen:
                by_time.setdefault(r.logged_at, []).append(r)
        for when in sorted(by_time):
            before = dict(marks)
            for r in by_time[when]:
                seen.add(r.change_id)
                mark = before.get(r.entity)
                if r.updated_at is not None:
                    if mark is not None and r.updated_at <= mark:
                        expected.append({**r.asDict(), "mark_at_arrival": mark})
                    marks[r.entity] = max(r.updated_at, marks.get(r.entity) or r.updated_at)
    assert expected and as_sorted(got) == as_sorted(expected)
