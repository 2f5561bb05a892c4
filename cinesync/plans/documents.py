"""Document jobs: full builds, extract feeds, joins, per-film lists, export and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinesync import schemas
from cinesync.operators import changes, documents
from cinesync.operators.marks import newest_stamp
from cinesync.operators.ordering import bounded_batches, top_k
from cinesync.plans.common import materialise, work_dir
from cinesync.sources.catalogue import read_catalogue, read_table
from cinesync.sources.tables import KeyedTable, MarkTable

FILM_FEED_MARK = "2026-06-01 00:00:00"
GENRE_FEED_MARK = "2026-01-01 00:00:00"
PERSON_FEED_MARK = "2026-09-01 00:00:00"
BATCH_SIZE = 100


def document_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The keyed document table stored in ``folder``/documents."""
    return KeyedTable(spark, f"{folder}/documents", schemas.DOCUMENT, "id")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` as of the last cycle that saved its marks."""
    return document_table(spark, folder).read(MarkTable(spark, f"{folder}/sync_marks").span())


def full_document_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every film's document, write them as a cycle of the document table and save marks.

    The marks appended are the newest updated_at of films, genres and people, so a sync
    that follows the build starts where the build's data ends. Readers of the table leave out
    all cycles before the latest full build.
    """
    folder = work_dir(spark, out, "full_document_build")
    cat = read_catalogue(spark, root)
    marks = MarkTable(spark, f"{folder}/sync_marks")
    stamps = [newest_stamp(cat.film_work).select(F.lit(schemas.FILM_MARK).alias("source_key"),
                                                 F.col("newest").alias("high_water")),
              newest_stamp(cat.genre).select(F.lit(schemas.GENRE_MARK).alias("source_key"),
                                             F.col("newest").alias("high_water")),
              newest_stamp(cat.person).select(F.lit(schemas.PERSON_MARK).alias("source_key"),
                                              F.col("newest").alias("high_water"))]
    full = spark.createDataFrame([(schemas.FULL_BUILD_MARK, None)], "source_key string, high_water timestamp")
    taken = materialise(spark, stamps[0].unionByName(stamps[1]).unionByName(stamps[2]).unionByName(full),
                        f"{folder}/_marks_taken")
    cycle = marks.next_run_id()
    written = document_table(spark, folder).write(documents.build_documents(cat), cycle)
    marks.append(taken, cycle)
    return written


def document_lookup(spark: SparkSession, root: str, ids: list[str | None] | None = None,
                    out: str | None = None) -> DataFrame:
    """Stored documents of the given film ids, read from their buckets only.

    Without ``out`` naming a folder that holds a document table, the table is built first. The
    default ids are the smallest and the largest film id and one that does not exist.
    """
    folder = work_dir(spark, out, "document_lookup")
    table, marks = document_table(spark, folder), MarkTable(spark, f"{folder}/sync_marks")
    if not table.cycles(marks.span()):
        full_document_build(spark, root, folder)
    if ids is None:
        ids = [*read_table(spark, root, "film_work").agg(F.min("id"), F.max("id")).first(), "no-such-id"]
    return table.lookup(ids, marks.span())


def film_documents_all(spark: SparkSession, root: str) -> DataFrame:
    """Complete documents of every film, without writing them."""
    return documents.build_documents(read_catalogue(spark, root))


def film_documents_since(spark: SparkSession, root: str, mark: str) -> DataFrame:
    """Documents of every film whose own row changed after ``mark``."""
    cat = read_catalogue(spark, root)
    changed = changes.changed_after(cat.film_work, mark)
    return documents.shape_documents(documents.extract_rows(cat, changed, changed.select("id")))


def film_feed(spark: SparkSession, root: str, mark: str = FILM_FEED_MARK) -> DataFrame:
    """Complete extract rows of films whose own row changed after ``mark``."""
    return changes.film_feed(read_catalogue(spark, root), mark)


def film_feed_literal(spark: SparkSession, root: str, mark: str = FILM_FEED_MARK) -> DataFrame:
    """The film feed as originally queried: a film without genres gets [null]."""
    return changes.film_feed(read_catalogue(spark, root), mark, literal=True)


def genre_feed(spark: SparkSession, root: str, mark: str = GENRE_FEED_MARK) -> DataFrame:
    """Complete rows of films linked to a genre changed after ``mark``."""
    return changes.genre_feed(read_catalogue(spark, root), mark)


def genre_feed_literal(spark: SparkSession, root: str, mark: str = GENRE_FEED_MARK) -> DataFrame:
    """The genre feed as originally queried: changed genres only, plus a null-id row."""
    return changes.genre_feed_literal(read_catalogue(spark, root), mark)


def person_feed(spark: SparkSession, root: str, mark: str = PERSON_FEED_MARK) -> DataFrame:
    """Complete rows of films crediting a person changed after ``mark``."""
    return changes.person_feed(read_catalogue(spark, root), mark)


def person_feed_literal(spark: SparkSession, root: str, mark: str = PERSON_FEED_MARK) -> DataFrame:
    """The person feed as originally queried: changed people only, plus a null-id row."""
    return changes.person_feed_literal(read_catalogue(spark, root), mark)


def join_credits(spark: SparkSession, root: str) -> DataFrame:
    """Films with their people and roles; films without credits keep one row of nulls."""
    cat = read_catalogue(spark, root)
    credits = cat.person_film_work.select(
        F.col("film_work_id").alias("film_id"), F.col("id").alias("credit_id"), "person_id", "role") \
        .join(cat.person.select(F.col("id").alias("person_id"), "full_name"), "person_id")
    films = cat.film_work.select(F.col("id").alias("film_id"), "title")
    return films.join(credits, "film_id", "left").select(
        "film_id", "title", "credit_id", "person_id", "full_name", "role")


def join_genres(spark: SparkSession, root: str) -> DataFrame:
    """Films with their genres; films without genres keep one row of nulls."""
    cat = read_catalogue(spark, root)
    links = cat.genre_film_work.select(F.col("film_work_id").alias("film_id"), "genre_id") \
        .join(cat.genre.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")), "genre_id")
    films = cat.film_work.select(F.col("id").alias("film_id"), "title")
    return films.join(links, "film_id", "left").select("film_id", "title", "genre_id", "genre_name")


def collect_genres(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, genres) for every film: distinct genre names sorted by code point."""
    cat = read_catalogue(spark, root)
    genres = documents.collect_genres(documents.genre_links(cat)).withColumnRenamed("film_work_id", "id")
    out = cat.film_work.select("id").join(genres, "id", "left")
    return out.select(F.col("id").alias("film_id"),
                      F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))


def collect_credits(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, persons) for every film: distinct credit triples, sorted."""
    cat = read_catalogue(spark, root)
    persons = documents.collect_credits(documents.credit_rows(cat)).withColumnRenamed("film_work_id", "id")
    out = cat.film_work.select("id").join(persons, "id", "left")
    return out.select(F.col("id").alias("film_id"),
                      F.coalesce("persons", F.array().cast(f"array<{documents.CREDIT_TYPE}>")).alias("persons"))


def _per_role(docs: DataFrame, fields: dict[str, str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.col(field).alias(value))
                      for role, field in fields.items()])
    return docs.select(F.col("id").alias("film_id"), F.explode(pairs).alias("p")) \
        .select("film_id", "p.role", f"p.{value}")


def names_by_role(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, role, names) for director, actor and writer: three rows per film."""
    docs = documents.build_documents(read_catalogue(spark, root))
    return _per_role(docs, {"director": "director", "actor": "actors_names", "writer": "writers_names"}, "names")


def people_by_role(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, role, people) for actor and writer: the nested {id, name} lists."""
    docs = documents.build_documents(read_catalogue(spark, root))
    return _per_role(docs, {"actor": "actors", "writer": "writers"}, "people")


def index_action(id_col, index: str = "movies"):
    """The bulk index action of one document: {"index": {"_index": ..., "_id": ...}}."""
    return F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), id_col.alias("_id")).alias("index")),
                     {"ignoreNullFields": "false"})


def bulk_export(spark: SparkSession, root: str, out: str | None = None, index: str = "movies",
                docs_per_file: int = BATCH_SIZE) -> DataFrame:
    """Export every document as an action line followed by its source line.

    Each pair is one text record, so the two lines can never be split apart, and no file
    holds more than ``docs_per_file`` documents. Returns (id, action, source).
    """
    folder = work_dir(spark, out, "bulk_export")
    docs = documents.build_documents(read_catalogue(spark, root))
    pairs = materialise(spark, docs.select("id", index_action(F.col("id"), index).alias("action"),
                                           documents.document_json(docs).alias("source")),
                        f"{folder}/pairs")
    pairs.select(F.concat_ws("\n", "action", "source").alias("value")) \
        .write.mode("overwrite").option("maxRecordsPerFile", docs_per_file).text(f"{folder}/ndjson")
    return pairs


def bounded_batches_job(spark: SparkSession, root: str, out: str | None = None,
                        batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign every document to a write batch of at most ``batch_size`` and write each
    batch as one bulk body (one text record holding all its action and source lines)."""
    folder = work_dir(spark, out, "bounded_batches")
    docs = documents.build_documents(read_catalogue(spark, root))
    lines = docs.select("id", F.concat_ws("\n", index_action(F.col("id")), documents.document_json(docs))
                        .alias("lines"))
    batched = materialise(spark, bounded_batches(lines, "id", batch_size), f"{folder}/assigned")
    batched.groupBy("batch").agg(F.concat_ws("\n", F.collect_list("lines")).alias("value")) \
        .select("value").write.mode("overwrite").text(f"{folder}/bodies")
    return batched.select("id", F.col("batch").cast(LongType()))


def sort_by_title(spark: SparkSession, root: str, k: int = 20, offset: int = 0) -> DataFrame:
    """Positions offset+1 to offset+k of films ordered by raw title, then id."""
    films = read_table(spark, root, "film_work").select("id", "title")
    return top_k(films, ["title", "id"], k, offset).select("pos", "id", "title")
