"""Incremental sync: rebuild and upsert the documents of changed films, then save marks.

A cycle reads its marks first, then fixes an upper bound per source (the newest stamp
present when the cycle starts) and processes the changes in (mark, upper]. Documents are
written before the marks are appended, and count once these are saved, so a failure in between
only repeats work on the next run. A cycle that finds no film writes no documents.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinesync import schemas
from cinesync.functions.timestamps import as_utc, utc
from cinesync.operators import documents, payloads, text
from cinesync.operators.joins import split_by_keys
from cinesync.operators.marks import resolved_marks
from cinesync.plans.common import materialise, work_dir
from cinesync.plans.documents import FILM_FEED_MARK, document_table
from cinesync.session import saved as saved_frame
from cinesync.sources.catalogue import Catalogue, arrange_catalogue, read_catalogue, read_table, table_path
from cinesync.sources.tables import KeyedTable, MarkTable, Span, TermIndex, path_exists

FEEDS = {"film": schemas.FILM_MARK, "genre": schemas.GENRE_MARK, "person": schemas.PERSON_MARK}
_SOURCE = {"film": "film_work", "genre": "genre", "person": "person"}


def _window(df: DataFrame, old, upper=None) -> DataFrame:
    """Rows with old < updated_at <= upper; a source without a saved mark has no changed rows."""
    if old is None:
        return df.where(F.lit(False))
    after = df.where(F.col("updated_at") > utc(old))
    return after if upper is None else after.where(F.col("updated_at") <= utc(upper))


def _uppers(cat: Catalogue, saved: dict[str, dt.datetime | None]) -> dict[str, dt.datetime | None]:
    """The newest stamp after each saved mark; none where nothing changed since."""
    tables = cat.tables()
    parts = [_window(tables[_SOURCE[feed]], saved[mark]).agg(F.max("updated_at").alias("upper")).withColumn("feed", F.lit(feed))
             for feed, mark in FEEDS.items()]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
    return {r["feed"]: as_utc(r["upper"]) for r in rows}


def touched_film_ids(cat: Catalogue, feed: str, old, upper) -> DataFrame:
    """Ids of existing films one feed selects in the window (old, upper]."""
    if feed == "film":
        return _window(cat.film_work, old, upper).where(F.col("id").isNotNull()).select("id")
    if feed == "genre":
        changed = _window(cat.genre, old, upper).select(F.col("id").alias("genre_id"))
        ids = cat.genre_film_work.join(changed, "genre_id").select(F.col("film_work_id").alias("id"))
    else:
        changed = _window(cat.person, old, upper).select(F.col("id").alias("person_id"))
        # Few of all people change in a cycle, so most credits need not be shuffled to find theirs.
        links, _ = split_by_keys(cat.person_film_work, "person_id", changed, "person_id")
        ids = links.join(changed, "person_id").select(F.col("film_work_id").alias("id"))
    return documents.restrict(cat.film_work.select("id"), ids, "id")


def index_terms(index: TermIndex, docs: DataFrame, cycle: int, removed: DataFrame | None = None) -> None:
    """Let the index hold the terms of ``docs`` as they are in ``cycle``."""
    counted = saved_frame(text.counted_terms(text.field_texts(docs)), "document-terms")
    index.write(docs, text.exploded_terms(counted), cycle, removed, text.ranked_lengths(counted))


def sync(spark: SparkSession, cat: Catalogue, docs: KeyedTable, marks: MarkTable,
         feeds: tuple[str, ...] = ("film", "genre", "person"), index: TermIndex | None = None) -> DataFrame:
    """One cycle over ``feeds``: each film touched is rebuilt once from the full tables,
    all documents go in one write, then every feed's new mark goes in one append.

    The terms of the documents written are replaced in ``index`` before the marks are saved, so
    a cycle that dies in between is repeated for both tables.

    Genres and people without a saved mark select nothing and stay without one, as
    ``load_metrics`` and ``high_water`` report it; a service starts them (``start_marks``).
    """
    saved, cycle = resolved_marks(marks.read()), marks.next_run_id()
    uppers = _uppers(cat, saved)
    ids = spark.createDataFrame([], "id string")
    for feed in feeds:
        if uppers[feed] is not None:  # else no link needs to be read for this feed
            ids = ids.unionByName(touched_film_ids(cat, feed, saved[FEEDS[feed]], uppers[feed]))
    film_ids = materialise(spark, ids.distinct(), f"{docs.path}-touched")
    written = docs.empty()
    # An earlier attempt at this cycle may have left documents, which have to go.
    if not film_ids.isEmpty() or cycle in docs.cycles():
        written = docs.write(documents.build_documents(cat.of_films(film_ids), film_ids), cycle)
        if index:
            index_terms(index, written, cycle)
    new_marks = [(schemas.INDEXED_MARK, None)] if index else []
    for feed in feeds:
        old, upper = saved[FEEDS[feed]], uppers[feed]
        mark = max(old, upper) if old is not None and upper is not None else old
        new_marks.append((FEEDS[feed], mark))
    marks.append(spark.createDataFrame(new_marks, "source_key string, high_water timestamp"), cycle)
    return written


def _sync_job(spark: SparkSession, root: str, out: str | None, feeds: tuple[str, ...], job: str) -> DataFrame:
    folder = work_dir(spark, out, job)
    cat = read_catalogue(spark, root)
    marks = MarkTable(spark, f"{folder}/sync_marks", read_table(spark, root, "sync_marks"))
    return sync(spark, cat, document_table(spark, folder), marks, feeds)


def film_change_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert documents of films changed after the film mark, then advance that mark."""
    return _sync_job(spark, root, out, ("film",), "film_change_sync")


def genre_change_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert documents of films linked to changed genres, then advance the genre mark."""
    return _sync_job(spark, root, out, ("genre",), "genre_change_sync")


def person_change_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert documents of films crediting changed people, then advance the person mark."""
    return _sync_job(spark, root, out, ("person",), "person_change_sync")


def sync_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One incremental cycle over all three feeds with their own marks."""
    return _sync_job(spark, root, out, ("film", "genre", "person"), "sync_cycle")


def arranged_sync_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``sync_cycle`` over a copy of the catalogue that is arranged by time stamp and film."""
    folder = work_dir(spark, out, "arranged_sync_cycle")
    arrange_catalogue(read_catalogue(spark, root), f"{folder}/catalogue")
    marks = MarkTable(spark, f"{folder}/sync_marks", read_table(spark, root, "sync_marks"))
    return sync(spark, read_catalogue(spark, f"{folder}/catalogue"), document_table(spark, folder), marks)


def ensure_catalogue(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create each missing catalogue table as an empty typed table; returns those created.

    With ``database`` the tables are also registered there, unless it has tables of these names, so
    that SQL finds them.
    """
    created = []
    for name, schema in schemas.CATALOGUE.items():
        path = table_path(root, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            created.append(name)
        if database:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet LOCATION '{path}'")
    return created


def start_marks(marks: MarkTable, start: dt.datetime) -> None:
    """Save ``start`` for genres and people that have no mark yet."""
    saved = resolved_marks(marks.read())
    missing = [(key, start) for key in (schemas.GENRE_MARK, schemas.PERSON_MARK) if saved[key] is None]
    if missing:
        marks.append(marks.spark.createDataFrame(missing, "source_key string, high_water timestamp"))


def term_index(spark: SparkSession, state: str) -> TermIndex:
    """The term index that a searchable service keeps beside its documents."""
    return TermIndex(spark, f"{state}/terms")


def catch_up(index: TermIndex, docs: KeyedTable, marks: MarkTable) -> None:
    """Index the documents that were written while nobody kept the index in step."""
    span = marks.span()
    indexed = marks.read().where(F.col("source_key") == schemas.INDEXED_MARK).agg(F.max("run_id")).first()[0] or 0
    missed = Span(max(indexed + 1, span.first), span.last)
    if docs.cycles(missed):
        index_terms(index, docs.read(missed), span.last, docs.removed(missed))


def run_sync_service(spark: SparkSession, catalogue_root: str, state: str, dumps_root: str | None = None,
                     interval_seconds: float = 10.0, cycles: int | None = None, start: dt.datetime | None = None,
                     after_cycle: Callable[[DataFrame], None] | None = None, searchable: bool = False,
                     read: Callable[[SparkSession, str], Catalogue] = read_catalogue) -> None:
    """Run sync cycles as a service: prepare tables, seed an empty catalogue, then repeat
    a cycle ``interval_seconds`` after the previous one ends, resuming from saved marks.

    On the first start, genre and person changes count from ``start``, by default now.
    ``after_cycle`` gets the documents that a cycle wrote, once its marks are saved. A
    ``searchable`` service keeps the term index of its documents in step with them. Every cycle reads
    the catalogue anew with ``read``.
    """
    from cinesync.plans.migration import bootstrap_if_empty_job

    ensure_catalogue(spark, catalogue_root)
    docs = document_table(spark, state)
    docs.create_if_absent()
    marks = MarkTable(spark, f"{state}/sync_marks")
    if dumps_root is not None:
        bootstrap_if_empty_job(spark, dumps_root, catalogue_root, marks)
    start_marks(marks, start or dt.datetime.now(dt.timezone.utc))
    index = term_index(spark, state) if searchable else None
    if index:
        catch_up(index, docs, marks)
    done = 0
    while cycles is None or done < cycles:
        written = sync(spark, read(spark, catalogue_root), docs, marks, index=index)
        if after_cycle:
            after_cycle(written)
        done += 1
        if cycles is None or done < cycles:
            time.sleep(interval_seconds)


def first_start(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Start the service on an empty catalogue: seed all five tables from ``root``, then run the first cycle.

    Returns the documents that the cycle wrote.
    """
    folder = work_dir(spark, out, "first_start")
    written: list[DataFrame] = []
    run_sync_service(spark, f"{folder}/catalogue", f"{folder}/state", dumps_root=root, cycles=1, after_cycle=written.append)
    return written[0]


# ---------------------------------------------------------------- exported document store

STORE_SCHEMA = StructType([StructField("doc_id", StringType()), StructField("body", StringType())])


def upsert_documents(spark: SparkSession, root: str, mark: str = FILM_FEED_MARK,
                     out: str | None = None) -> DataFrame:
    """Merge the rebuilt documents of films changed after ``mark`` into the exported store.

    The store starts as the newest body per doc_id; rebuilt documents replace whole
    bodies by id. Returns (doc_id, body, origin) with origin 'new' or 'kept'.
    """
    folder = work_dir(spark, out, "upsert_documents")
    cat = read_catalogue(spark, root)
    store, runs = KeyedTable(spark, f"{folder}/store", STORE_SCHEMA, "doc_id"), MarkTable(spark, f"{folder}/store_runs")
    done = spark.createDataFrame([("store", None)], "source_key string, high_water timestamp")
    if not runs.span().last:
        store.write(payloads.latest_per_doc(read_table(spark, root, "doc_payloads")).select("doc_id", "body"), 1)
        runs.append(done, 1)
    changed = cat.film_work.where(F.col("updated_at") > utc(mark)).select("id")
    fresh = documents.build_documents(cat, changed)
    run = runs.next_run_id()
    written = store.write(fresh.select(F.col("id").alias("doc_id"), documents.document_json(fresh).alias("body")), run)
    runs.append(done, run)
    new_ids = written.select("doc_id").withColumn("_new", F.lit(True))
    merged = store.read(runs.span()).join(new_ids, "doc_id", "left")
    return merged.select("doc_id", "body",
                         F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("kept")).alias("origin"))


def reconcile_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents to rewrite ('upsert') or remove ('delete') so the exported store equals a
    full rebuild; documents already equal need nothing."""
    folder = work_dir(spark, out, "reconcile_documents")
    cat = read_catalogue(spark, root)
    truth = materialise(spark, documents.build_documents(cat), f"{folder}/rebuilt")
    stored = payloads.typed_documents(payloads.latest_per_doc(read_table(spark, root, "doc_payloads")))
    stored_doc = F.struct(*[F.col(f) for f in schemas.DOCUMENT_FIELDS]).alias("stored")
    left = stored.select("doc_id", "fits", stored_doc)
    right = truth.select(F.col("id").alias("doc_id"),
                         F.struct(*[F.col(f) for f in schemas.DOCUMENT_FIELDS]).alias("rebuilt"))
    both = left.join(right, "doc_id", "full")
    action = (F.when(F.col("rebuilt").isNull(), F.lit("delete"))
              .when(F.col("stored").isNull() & F.col("fits").isNull(), F.lit("upsert"))
              .when(~F.col("fits"), F.lit("upsert"))
              .when(~payloads.same_document("stored", "rebuilt"), F.lit("upsert")))
    return both.select(F.col("doc_id").alias("id"), action.alias("action")).where(F.col("action").isNotNull())
