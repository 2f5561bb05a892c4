"""Reading only what a sync needs: clustered tables, link folders and typed tables for SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.operators.documents import build_documents
from cinesync.plans import sync
from cinesync.sources.catalogue import Catalogue, arrange_catalogue, read_catalogue
from tests.conftest import as_sorted


def rows_scanned(frame) -> int:
    """Rows that the scan of a plan without a shuffle handed on, after parts of the file were skipped."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_films_older_than_a_mark_are_skipped(spark, scratch):
    films = spark.range(200_000).select(
        F.concat(F.lit("f"), "id").alias("id"), F.lit("t").alias("title"), F.lit("movie").alias("type"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("updated_at"))
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.CATALOGUE.items()}
    arrange_catalogue(Catalogue(**empty | {"film_work": empty["film_work"].unionByName(films, allowMissingColumns=True)}), scratch)
    changed = read_catalogue(spark, scratch).film_work.where("updated_at > timestamp '1970-01-12 12:00:00'").select("id", "updated_at")
    assert changed.count() < 10_000 and rows_scanned(changed) < 60_000


def test_a_few_films_read_only_their_link_folders(spark, sf001, scratch):
    plain = read_catalogue(spark, sf001)
    arrange_catalogue(plain, scratch)
    arranged = read_catalogue(spark, scratch)
    ids = plain.film_work.select("id").orderBy("id").limit(3)
    few = arranged.of_films(ids)
    assert rows_scanned(few.person_film_work) < plain.person_film_work.count() / 10
    assert plain.of_films(ids) is plain
    assert as_sorted(build_documents(few, ids).collect()) == as_sorted(build_documents(plain, ids).collect())


def test_an_arranged_catalogue_gives_the_same_cycle(spark, sf001):
    assert as_sorted(sync.arranged_sync_cycle(spark, sf001).collect()) == as_sorted(sync.sync_cycle(spark, sf001).collect())


def test_typed_tables_are_created_once(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS films")
    assert sync.ensure_catalogue(spark, scratch, "films") == list(schemas.CATALOGUE)
    spark.createDataFrame([("g1", "Drama", None, None, None)], schemas.GENRE).write.mode("append").parquet(f"{scratch}/genre.parquet")
    assert sync.ensure_catalogue(spark, scratch, "films") == []
    spark.catalog.refreshTable("films.genre")
    assert [r.name for r in spark.sql("SELECT name FROM films.genre").collect()] == ["Drama"]
    assert dict(spark.table("films.film_work").dtypes)["updated_at"] == "timestamp"
    spark.sql("DROP DATABASE films CASCADE")
