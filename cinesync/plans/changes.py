"""Change jobs: what changed after a mark, which films it touches, and the marks themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.functions.documents import DOCUMENT_ROLES
from cinesync.functions.timestamps import FIRST_RUN_MARK, utc
from cinesync.operators import changes, marks as mark_ops
from cinesync.operators.ordering import sequence
from cinesync.plans.common import work_dir
from cinesync.session import shared_dir
from cinesync.plans.documents import FILM_FEED_MARK, GENRE_FEED_MARK, PERSON_FEED_MARK
from cinesync.sources.catalogue import read_catalogue, read_table

FIRST_RUN = "2000-01-01 00:00:00"
STAMP_VALUE = "2027-01-01 00:00:00"


def changed_since(spark: SparkSession, root: str, mark: str = FIRST_RUN) -> DataFrame:
    """Film rows stamped strictly after ``mark``; the filter reaches the parquet scan."""
    return changes.changed_after(read_table(spark, root, "film_work"), mark)


def changed_dimension(spark: SparkSession, root: str, mark: str = PERSON_FEED_MARK) -> DataFrame:
    """Genres and people changed after ``mark``: the rows that drive the two dimension feeds."""
    return changes.changed_dimension(read_catalogue(spark, root), mark)


def films_by_changed_genre(spark: SparkSession, root: str, mark: str = GENRE_FEED_MARK) -> DataFrame:
    """Films linked to genres changed after ``mark``, with how many such genres."""
    return changes.films_by_changed_genre(read_catalogue(spark, root), mark)


def films_by_changed_person(spark: SparkSession, root: str, mark: str = PERSON_FEED_MARK) -> DataFrame:
    """Films crediting people changed after ``mark``, with how many such people."""
    return changes.films_by_changed_person(read_catalogue(spark, root), mark)


def latest_change_per_film(spark: SparkSession, root: str, genre_mark: str = GENRE_FEED_MARK,
                           person_mark: str = PERSON_FEED_MARK) -> DataFrame:
    """Newest changed genre and person times of each film a dimension change touches."""
    return changes.latest_change_per_film(read_catalogue(spark, root), genre_mark, person_mark)


def affected_films(spark: SparkSession, root: str, film_mark: str = FILM_FEED_MARK,
                   genre_mark: str = GENRE_FEED_MARK, person_mark: str = PERSON_FEED_MARK) -> DataFrame:
    """Each film one sync cycle touches, flagged by what touched it."""
    return changes.affected_films(read_catalogue(spark, root), film_mark, genre_mark, person_mark)


def order_changes(spark: SparkSession, root: str, mark: str = GENRE_FEED_MARK) -> DataFrame:
    """The genre feed in delivery order: seq by newest genre change, then id."""
    shared_dir(spark)
    stamps = changes.genre_change_links(read_catalogue(spark, root), mark) \
        .groupBy(F.col("film_work_id").alias("id")).agg(F.max("updated_at").alias("updated_at"))
    films = read_table(spark, root, "film_work").select("id")
    rows = stamps.join(films, "id", "left_semi")
    return sequence(rows, ["updated_at", "id"], "seq").select("id", "updated_at", "seq")


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sync_marks")


def resume_from_marks(spark: SparkSession, root: str) -> DataFrame:
    """Where each feed stopped, from the newest run of each key in the mark table."""
    return mark_ops.resume_from_marks(_marks(spark, root))


def high_water(spark: SparkSession, root: str) -> DataFrame:
    """The next mark of each tracked source, never moving backwards."""
    cat = read_catalogue(spark, root)
    return mark_ops.high_water(_marks(spark, root),
                               {"film_work": cat.film_work, "genre": cat.genre, "person": cat.person})


def epoch_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Saved marks as epoch seconds and back, exact to the microsecond."""
    return mark_ops.epoch_round_trip(_marks(spark, root))


def film_feed_lookback(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Films after the film mark minus ``lookback``; ``replay`` flags those at or before
    the mark, which an earlier run may have sent already."""
    mark = mark_ops.resolved_marks(_marks(spark, root))[schemas.FILM_MARK] or FIRST_RUN_MARK
    films = read_table(spark, root, "film_work")
    selected = changes.changed_after(films, mark - lookback)
    return selected.select("id", "updated_at", (F.col("updated_at") <= utc(mark)).alias("replay"))


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows each feed selects after its saved mark, and the documents it would write."""
    cat = read_catalogue(spark, root)
    m = mark_ops.resolved_marks(_marks(spark, root))
    films = cat.film_work.select("id")

    def feed(name, changed, film_ids):
        docs = film_ids.join(films, "id", "left_semi").agg(F.countDistinct("id").alias("documents")) \
            .withColumn("feed", F.lit(name))
        rows = changed.agg(F.count(F.lit(1)).alias("changed_rows")).withColumn("feed", F.lit(name))
        return rows.join(docs, "feed").select("feed", "changed_rows", "documents")

    def after(df, key):
        mark = m[key]
        return df.where(F.lit(False)) if mark is None else changes.changed_after(df, mark)

    film_rows = after(cat.film_work, schemas.FILM_MARK)
    genre_rows = after(cat.genre, schemas.GENRE_MARK)
    person_rows = after(cat.person, schemas.PERSON_MARK)
    genre_films = cat.genre_film_work.join(genre_rows.select(F.col("id").alias("genre_id")), "genre_id") \
        .select(F.col("film_work_id").alias("id"))
    person_films = cat.person_film_work.join(person_rows.select(F.col("id").alias("person_id")), "person_id") \
        .select(F.col("film_work_id").alias("id"))
    return feed("film", film_rows, film_rows.select("id")) \
        .unionByName(feed("genre", genre_rows, genre_films)) \
        .unionByName(feed("person", person_rows, person_films))


def change_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How many films a change to each genre or person forces to be rebuilt."""
    cat = read_catalogue(spark, root)
    genre_films = cat.genre_film_work.groupBy(F.col("genre_id").alias("id")) \
        .agg(F.countDistinct("film_work_id").alias("films"))
    person_films = cat.person_film_work.groupBy(F.col("person_id").alias("id")) \
        .agg(F.countDistinct("film_work_id").alias("films"))
    genres = cat.genre.select("id", "name").join(genre_films, "id", "left") \
        .select(F.lit("genre").alias("entity"), "id", "name", F.coalesce("films", F.lit(0)).alias("films"))
    people = cat.person.select("id", F.col("full_name").alias("name")).join(person_films, "id", "left") \
        .select(F.lit("person").alias("entity"), "id", "name", F.coalesce("films", F.lit(0)).alias("films"))
    return genres.unionByName(people).withColumn("films", F.col("films").cast("long"))


def unmapped_roles(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose role the documents never show, per role value (null included)."""
    credits = read_table(spark, root, "person_film_work")
    hidden = credits.where(F.col("role").isNull() | ~F.col("role").isin(list(DOCUMENT_ROLES)))
    return hidden.groupBy("role").agg(F.count(F.lit(1)).alias("credits"),
                                      F.countDistinct("film_work_id").alias("films"))


def key_lookup(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The film row with id ``key`` exactly (default: the largest id)."""
    films = read_table(spark, root, "film_work")
    if key is None:
        key = films.agg(F.max("id")).first()[0]
    return films.where(F.col("id") == F.lit(key))


def update_where(spark: SparkSession, root: str, key: str | None = None, value: str = STAMP_VALUE,
                 out: str | None = None) -> DataFrame:
    """Set updated_at of the film with id ``key`` (default: the smallest id) to ``value``,
    write the film table to ``out``/film_work.parquet and report the rows matched."""
    folder = work_dir(spark, out, "update_where")
    films = read_table(spark, root, "film_work")
    if key is None:
        key = films.agg(F.min("id")).first()[0]
    hit = F.col("id") == F.lit(key)
    updated = films.withColumn("updated_at", F.when(hit, utc(value)).otherwise(F.col("updated_at")))
    updated.write.mode("overwrite").parquet(f"{folder}/film_work.parquet")
    return films.where(hit).agg(F.count(F.lit(1)).alias("rows_updated"))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each catalogue table."""
    parts = [read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in schemas.CATALOGUE]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
