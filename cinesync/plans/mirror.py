"""Bring stored documents in line with the catalogue, also where no time stamp tells of a change.

Added and removed links, deleted films and rows restored from a backup carry no new stamp. So every
run takes checksums of the rows behind the documents, summed up in buckets of the film id, and
compares them with those of the run before. Only documents of films in a bucket that differs, or with
a genre or person whose name differs, are built and compared; only those that changed are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.operators.documents import build_documents, restrict
from cinesync.plans.common import materialise
from cinesync.plans.documents import document_table
from cinesync.sources.catalogue import Catalogue
from cinesync.sources.tables import KeyedTable, MarkTable

# One number for each bucket of films; more buckets mean fewer films to compare for one change.
CHECKSUM_BUCKETS = 1 << 16
INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _bucket(film_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(film_id), F.lit(CHECKSUM_BUCKETS)).cast("string")


def bucket_checksums(cat: Catalogue) -> DataFrame:
    """(film_bucket, checksum, n): all film, genre link and credit rows that the documents of a bucket depend on."""
    def part(table: DataFrame, film: str, *columns: str) -> DataFrame:
        # Hashes skip nulls, so where they stand counts too.
        values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
        return table.select(_bucket(film).alias("film_bucket"), F.xxhash64("id", F.lit(film), *values).alias("value"))

    rows = (part(cat.film_work, "id", "title", "description", "rating")
            .unionByName(part(cat.genre_film_work, "film_work_id", "film_work_id", "genre_id"))
            .unionByName(part(cat.person_film_work, "film_work_id", "film_work_id", "person_id", "role")))
    return rows.groupBy("film_bucket").agg(F.bit_xor("value").alias("checksum"), F.count(F.lit(1)).alias("n"))


def current_names(cat: Catalogue) -> DataFrame:
    """(row, name) of every genre and person; ``row`` is the entity, a colon and the id."""
    def part(entity: str, table: DataFrame, name: str) -> DataFrame:
        return table.select(F.concat(F.lit(f"{entity}:"), "id").alias("row"), F.col(name).alias("name"))

    return part("genre", cat.genre, "name").unionByName(part("person", cat.person, "full_name"))


def differences(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """(key, action, the other columns of ``now``) of every row that was added, changed in any column or removed."""
    both = now.select(key, F.struct(*now.columns).alias("now")).join(
        before.select(key, F.struct(*now.columns).alias("before")), key, "full").where(~F.col("now").eqNullSafe(F.col("before")))
    action = F.when(F.col("before").isNull(), INSERT).when(F.col("now").isNull(), DELETE).otherwise(UPDATE)
    return both.select(key, action.alias("action"), *[F.col(f"now.{c}").alias(c) for c in now.columns if c != key])


def store(table: KeyedTable, found: DataFrame, cycle: int) -> None:
    """Apply ``differences`` to a keyed table. A cycle without any writes nothing, unless an earlier attempt left rows."""
    if not found.isEmpty() or cycle in table.cycles():
        table.write(found.where(F.col("action") != DELETE), cycle, found.where(F.col("action") == DELETE))


def films_to_compare(cat: Catalogue, stored: DataFrame, buckets: DataFrame, names: DataFrame) -> DataFrame:
    """Ids of films, stored or in the catalogue, that differing buckets or names may have changed."""
    known = cat.film_work.select("id").unionByName(stored.select("id"))
    found = known.join(buckets.select("film_bucket"), _bucket("id") == F.col("film_bucket"), "left_semi")
    for entity, links, column in (("genre", cat.genre_film_work, "genre_id"), ("person", cat.person_film_work, "person_id")):
        renamed = names.where(F.col("row").startswith(f"{entity}:")).select(
            F.substring("row", len(entity) + 2, 1 << 30).alias(column))
        found = found.unionByName(links.join(renamed, column, "left_semi").select(F.col("film_work_id").alias("id")))
    return found.distinct()


def mirror_catalogue(spark: SparkSession, cat: Catalogue, state: str) -> DataFrame:
    """Make the documents stored in ``state`` equal to a full build; returns what changed.

    The result has the document's columns and ``action``: insert, update or delete, which leaves the
    other columns null. It stays in ``state``/changes as a folder per cycle. A run that dies changes
    nothing and is repeated as a whole. The document table may also be kept by a sync service.
    """
    docs, marks = document_table(spark, state), MarkTable(spark, f"{state}/sync_marks")
    span = marks.span()
    cycle = span.last + 1
    checksums = KeyedTable(spark, f"{state}/checksums", schemas.CHECKSUMS, "film_bucket")
    names = KeyedTable(spark, f"{state}/names", schemas.NAMES, "row")
    work = f"{state}/mirror"
    buckets_found = materialise(spark, differences(bucket_checksums(cat), checksums.read(span), "film_bucket"), f"{work}/buckets")
    names_found = materialise(spark, differences(current_names(cat), names.read(span), "row"), f"{work}/names")
    stored = docs.read(span)
    films = materialise(spark, films_to_compare(cat, stored, buckets_found, names_found), f"{work}/films")
    found = materialise(spark, differences(build_documents(cat, films), restrict(stored, films, "id"), "id"),
                        f"{state}/changes/cycle={cycle}")
    for table, rows in ((docs, found), (names, names_found), (checksums, buckets_found)):
        store(table, rows, cycle)
    marks.append(spark.createDataFrame([(schemas.MIRROR_MARK, None)], "source_key string, high_water timestamp"), cycle)
    return found
