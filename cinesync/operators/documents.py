"""Fold films, genres and credits into extract rows and nested search documents.

Each bridge is aggregated per film on its own before it meets the film table, so a film
never expands to credits x genres rows. When only some films are needed, nearly all links of
other films are left out first, so only the rest is shuffled. Every step is a built-in
expression: no Python UDF, no cartesian product.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.functions.documents import (
    DOCUMENT_ROLES,
    credit_key,
    empty_if_null,
    names_with_role,
    people_with_role,
    sorted_credits,
)
from cinesync.operators.joins import split_by_keys
from cinesync.sources.catalogue import Catalogue

CREDIT_TYPE = "struct<person_id:string,person_name:string,person_role:string>"


def restrict(df: DataFrame, film_ids: DataFrame | None, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``film_ids.id`` (all rows without ids)."""
    if film_ids is None:
        return df
    ids = film_ids.select(F.col("id").alias(column))
    return near(df, film_ids, column).join(ids, column, "left_semi")


def near(df: DataFrame, film_ids: DataFrame | None, column: str) -> DataFrame:
    """The rows that ``restrict`` keeps and a few more, found without a shuffle."""
    return df if film_ids is None else split_by_keys(df, column, film_ids, "id")[0]


def genre_links(cat: Catalogue, film_ids: DataFrame | None = None) -> DataFrame:
    """(film_work_id, genre_id, name) of every link whose genre exists; with ``film_ids`` of these and a few other films."""
    links = near(cat.genre_film_work.select("film_work_id", "genre_id"), film_ids, "film_work_id")
    genres = cat.genre.select(F.col("id").alias("genre_id"), "name")
    return links.join(genres, "genre_id")


def credit_rows(cat: Catalogue, film_ids: DataFrame | None = None) -> DataFrame:
    """(film_work_id, person_id, full_name, role) of every credit whose person exists; ``film_ids`` as in ``genre_links``."""
    links = near(cat.person_film_work.select("film_work_id", "person_id", "role"), film_ids, "film_work_id")
    people = cat.person.select(F.col("id").alias("person_id"), "full_name")
    return links.join(people, "person_id")


def collect_genres(links: DataFrame) -> DataFrame:
    """(film_work_id, genres): distinct names per film, sorted by code point."""
    return links.groupBy("film_work_id").agg(F.array_sort(F.collect_set("name")).alias("genres"))


def collect_credits(credits: DataFrame) -> DataFrame:
    """(film_work_id, persons): distinct (id, name, role) triples sorted with null role last.

    The credits of a film are put together before lists are built. They come by person, so lists built
    earlier would hold about one credit each and take more room in the shuffle than the credits themselves.
    """
    return credits.repartition("film_work_id").groupBy("film_work_id").agg(
        sorted_credits(F.collect_set(credit_key(F.col("person_id"), F.col("full_name"), F.col("role"))))
        .alias("persons"))


def films_with_lists(films: DataFrame, genres: DataFrame, persons: DataFrame,
                     missing_genres: str = "empty") -> DataFrame:
    """Left-join the per-film lists to the films; films with nothing get empty lists.

    ``missing_genres="null_element"`` gives a film without genres a one-element list
    holding null instead, as the original film feed returns it.
    """
    joined = films.join(genres.withColumnRenamed("film_work_id", "id"), "id", "left") \
        .join(persons.withColumnRenamed("film_work_id", "id"), "id", "left")
    if missing_genres == "null_element":
        genre_list = F.coalesce(F.col("genres"), F.array(F.lit(None).cast("string")))
    else:
        genre_list = empty_if_null(F.col("genres"), "string")
    return joined.withColumn("genres", genre_list) \
        .withColumn("persons", empty_if_null(F.col("persons"), CREDIT_TYPE))


def extract_rows(cat: Catalogue, films: DataFrame, film_ids: DataFrame | None = None,
                 missing_genres: str = "empty") -> DataFrame:
    """One complete extract row per film of ``films`` (id, title, description, rating,
    updated_at), with every genre and credit of the film."""
    lists = films_with_lists(
        films.select("id", "title", "description", "rating", "updated_at"),
        collect_genres(genre_links(cat, film_ids)),
        collect_credits(credit_rows(cat, film_ids)),
        missing_genres,
    )
    return lists.select(
        "id", F.col("rating").alias("imdb_rating"), "genres", "title", "description",
        "persons", "updated_at",
    )


def shape_documents(rows: DataFrame) -> DataFrame:
    """Turn extract rows into the ten-field document; persons are split by exact role."""
    persons = F.col("persons")
    return rows.select(
        "id", "imdb_rating", F.col("genres").alias("genre"), "title", "description",
        names_with_role(persons, "director").alias("director"),
        names_with_role(persons, "actor").alias("actors_names"),
        names_with_role(persons, "writer").alias("writers_names"),
        people_with_role(persons, "actor").alias("actors"),
        people_with_role(persons, "writer").alias("writers"),
    )


def build_documents(cat: Catalogue, film_ids: DataFrame | None = None) -> DataFrame:
    """Complete documents of all films, or of the films whose id is in ``film_ids``."""
    films = restrict(cat.film_work, film_ids, "id")
    # Documents show no other roles, so credits with these need not be shuffled.
    shown = replace(cat, person_film_work=cat.person_film_work.where(F.col("role").isin(*DOCUMENT_ROLES)))
    return shape_documents(extract_rows(shown, films, film_ids))


def document_json(docs: DataFrame) -> "F.Column":
    """The document as a JSON object with all ten fields; nulls are written, not omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in schemas.DOCUMENT_FIELDS]),
                     {"ignoreNullFields": "false"})
