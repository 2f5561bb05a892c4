"""Change propagation: which rows changed after a mark and which films they touch.

A change is a row whose ``updated_at`` is strictly after the mark; a null stamp never
qualifies. Film changes select films directly; genre and person changes are followed
through their link tables back to films. The feeds then rebuild complete rows from the
full tables, so changing one person never drops the film's other credits. The literal
feeds reproduce the original queries, which aggregate only the changed dimension rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync.functions.timestamps import utc
from cinesync.operators.documents import (
    CREDIT_TYPE,
    collect_credits,
    collect_genres,
    credit_rows,
    extract_rows,
    genre_links,
    restrict,
)
from cinesync.sources.catalogue import Catalogue



def changed_after(df: DataFrame, mark, column: str = "updated_at") -> DataFrame:
    """Rows stamped strictly after ``mark`` (a string, datetime or timestamp column)."""
    bound = mark if isinstance(mark, F.Column) else utc(mark)
    return df.where(F.col(column) > bound)


def changed_dimension(cat: Catalogue, mark) -> DataFrame:
    """(entity, id, name, updated_at) of genres and people changed after ``mark``."""
    genres = changed_after(cat.genre, mark).select(
        F.lit("genre").alias("entity"), "id", "name", "updated_at")
    people = changed_after(cat.person, mark).select(
        F.lit("person").alias("entity"), "id", F.col("full_name").alias("name"), "updated_at")
    return genres.unionByName(people)


def genre_change_links(cat: Catalogue, mark) -> DataFrame:
    """(film_work_id, genre_id, updated_at) for links of genres changed after ``mark``."""
    changed = changed_after(cat.genre, mark).select(F.col("id").alias("genre_id"), "updated_at")
    return cat.genre_film_work.select("film_work_id", "genre_id").join(changed, "genre_id")


def person_change_links(cat: Catalogue, mark) -> DataFrame:
    """(film_work_id, person_id, updated_at) for credits, any role, of people changed after ``mark``."""
    changed = changed_after(cat.person, mark).select(F.col("id").alias("person_id"), "updated_at")
    return cat.person_film_work.select("film_work_id", "person_id").join(changed, "person_id")


def films_by_changed_genre(cat: Catalogue, mark) -> DataFrame:
    """(film_work_id, changed_genres): distinct changed genres linked to each film."""
    return genre_change_links(cat, mark).groupBy("film_work_id") \
        .agg(F.countDistinct("genre_id").alias("changed_genres"))


def films_by_changed_person(cat: Catalogue, mark) -> DataFrame:
    """(film_work_id, changed_people): distinct changed people credited on each film."""
    return person_change_links(cat, mark).groupBy("film_work_id") \
        .agg(F.countDistinct("person_id").alias("changed_people"))


def latest_change_per_film(cat: Catalogue, genre_mark, person_mark) -> DataFrame:
    """Newest changed-genre and changed-person time of every film a dimension change touches."""
    genres = genre_change_links(cat, genre_mark).groupBy("film_work_id") \
        .agg(F.max("updated_at").alias("latest_genre_change"))
    people = person_change_links(cat, person_mark).groupBy("film_work_id") \
        .agg(F.max("updated_at").alias("latest_person_change"))
    return genres.join(people, "film_work_id", "full")


def affected_films(cat: Catalogue, film_mark, genre_mark, person_mark) -> DataFrame:
    """(id, by_film, by_genre, by_person): every film one sync cycle touches, with reasons."""
    films = changed_after(cat.film_work, film_mark).select(
        "id", F.lit(True).alias("by_film"), F.lit(False).alias("by_genre"), F.lit(False).alias("by_person"))
    genres = genre_change_links(cat, genre_mark).select(
        F.col("film_work_id").alias("id"), F.lit(False).alias("by_film"), F.lit(True).alias("by_genre"),
        F.lit(False).alias("by_person"))
    people = person_change_links(cat, person_mark).select(
        F.col("film_work_id").alias("id"), F.lit(False).alias("by_film"), F.lit(False).alias("by_genre"),
        F.lit(True).alias("by_person"))
    return films.unionByName(genres).unionByName(people).groupBy("id").agg(
        F.bool_or("by_film").alias("by_film"), F.bool_or("by_genre").alias("by_genre"),
        F.bool_or("by_person").alias("by_person"))


# ---------------------------------------------------------------- feeds


def film_feed(cat: Catalogue, mark, literal: bool = False) -> DataFrame:
    """Complete extract rows of films whose own row changed after ``mark``."""
    films = changed_after(cat.film_work, mark)
    ids = films.select("id")
    return extract_rows(cat, films, ids, "null_element" if literal else "empty")


def _stamped_films(cat: Catalogue, stamps: DataFrame) -> DataFrame:
    """Existing films joined to (id, stamp); the stamp replaces the film's own updated_at."""
    films = cat.film_work.drop("updated_at").join(stamps, "id")
    return films.withColumnRenamed("stamp", "updated_at")


def genre_feed(cat: Catalogue, mark) -> DataFrame:
    """Complete rows of films linked to a changed genre, stamped with its newest change."""
    stamps = genre_change_links(cat, mark).groupBy(F.col("film_work_id").alias("id")) \
        .agg(F.max("updated_at").alias("stamp"))
    films = _stamped_films(cat, stamps)
    return extract_rows(cat, films, films.select("id"))


def person_feed(cat: Catalogue, mark) -> DataFrame:
    """Complete rows of films crediting a changed person, stamped with the newest change."""
    stamps = person_change_links(cat, mark).groupBy(F.col("film_work_id").alias("id")) \
        .agg(F.max("updated_at").alias("stamp"))
    films = _stamped_films(cat, stamps)
    return extract_rows(cat, films, films.select("id"))


_FILM_COLUMNS = ("id", "rating", "title", "description")


def _film_or_null(cat: Catalogue, links: DataFrame) -> DataFrame:
    """Attach the film to each link; a link without an existing film keeps a null id."""
    films = cat.film_work.select(*_FILM_COLUMNS).withColumnRenamed("id", "film_id")
    return links.join(films, links["film_work_id"] == films["film_id"], "left")


def genre_feed_literal(cat: Catalogue, mark) -> DataFrame:
    """The original genre feed: only the changed genres per film, and a null-id row
    gathering changed genres that reach no film."""
    changed = changed_after(cat.genre, mark).select(F.col("id").alias("genre_id"), "name", "updated_at")
    links = changed.join(cat.genre_film_work.select("genre_id", "film_work_id"), "genre_id", "left")
    rows = _film_or_null(cat, links).groupBy(F.col("film_id").alias("id")).agg(
        F.first("rating", ignorenulls=True).alias("imdb_rating"),
        F.array_sort(F.collect_set("name")).alias("genres"),
        F.first("title", ignorenulls=True).alias("title"),
        F.first("description", ignorenulls=True).alias("description"),
        F.max("updated_at").alias("updated_at"),
    )
    ids = rows.where(F.col("id").isNotNull()).select("id")
    persons = collect_credits(credit_rows(cat, ids)).withColumnRenamed("film_work_id", "id")
    out = rows.join(persons, "id", "left").withColumn(
        "persons", F.coalesce(F.col("persons"), F.array().cast(f"array<{CREDIT_TYPE}>")))
    return out.select("id", "imdb_rating", "genres", "title", "description", "persons", "updated_at")


def person_feed_literal(cat: Catalogue, mark) -> DataFrame:
    """The original person feed: only the changed people per film, and a null-id row
    gathering changed people that reach no film (their role left null)."""
    changed = changed_after(cat.person, mark).select(
        F.col("id").alias("person_id"), "full_name", "updated_at")
    links = changed.join(cat.person_film_work.select("person_id", "film_work_id", "role"),
                         "person_id", "left")
    rows = _film_or_null(cat, links).groupBy(F.col("film_id").alias("id")).agg(
        F.first("rating", ignorenulls=True).alias("imdb_rating"),
        F.first("title", ignorenulls=True).alias("title"),
        F.first("description", ignorenulls=True).alias("description"),
        F.collect_set(F.struct(F.col("person_id"), F.col("full_name").alias("person_name"),
                               F.col("role").isNull().alias("role_is_null"),
                               F.col("role").alias("person_role"))).alias("credit_keys"),
        F.max("updated_at").alias("updated_at"),
    )
    rows = rows.withColumn("persons", F.transform(
        F.array_sort("credit_keys"),
        lambda c: F.struct(c["person_id"].alias("person_id"), c["person_name"].alias("person_name"),
                           c["person_role"].alias("person_role"))))
    ids = rows.where(F.col("id").isNotNull()).select("id")
    genres = collect_genres(genre_links(cat, ids)).withColumnRenamed("film_work_id", "id")
    out = rows.join(genres, "id", "left").withColumn(
        "genres", F.coalesce(F.col("genres"), F.array(F.lit(None).cast("string"))))
    return out.select("id", "imdb_rating", "genres", "title", "description", "persons", "updated_at")


__all__ = [
    "affected_films", "changed_after", "changed_dimension", "film_feed",
    "films_by_changed_genre", "films_by_changed_person", "genre_change_links", "genre_feed",
    "genre_feed_literal", "latest_change_per_film", "person_change_links", "person_feed",
    "person_feed_literal", "restrict",
]
