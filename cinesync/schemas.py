"""Declared schemas of the catalogue, the raw dumps, the change stream and the documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, TS = StringType(), TimestampType()

FILM_WORK = _struct(
    ("id", S, False), ("title", S, False), ("description", S, True),
    ("creation_date", DateType(), True), ("rating", DoubleType(), True), ("type", S, False),
    ("file_path", S, True), ("created_at", TS, True), ("updated_at", TS, True),
)
GENRE = _struct(
    ("id", S, False), ("name", S, False), ("description", S, True),
    ("created_at", TS, True), ("updated_at", TS, True),
)
PERSON = _struct(("id", S, False), ("full_name", S, False), ("created_at", TS, True), ("updated_at", TS, True))
GENRE_FILM_WORK = _struct(
    ("id", S, False), ("genre_id", S, False), ("film_work_id", S, False), ("created_at", TS, True),
)
PERSON_FILM_WORK = _struct(
    ("id", S, False), ("person_id", S, False), ("film_work_id", S, False), ("role", S, True),
    ("created_at", TS, True),
)

CATALOGUE = {
    "film_work": FILM_WORK,
    "genre": GENRE,
    "person": PERSON,
    "genre_film_work": GENRE_FILM_WORK,
    "person_film_work": PERSON_FILM_WORK,
}

# Raw migration dumps: every column is text.
FILM_SEED = _struct(*[(f.name, S, True) for f in FILM_WORK.fields])
PERSON_SEED = _struct(*[(f.name, S, True) for f in PERSON.fields])
CREDIT_SEED = _struct(*[(f.name, S, True) for f in PERSON_FILM_WORK.fields])
DUMPS = {"film_seed": FILM_SEED, "person_seed": PERSON_SEED, "credit_seed": CREDIT_SEED}
DUMP_TARGET = {"film_seed": "film_work", "person_seed": "person", "credit_seed": "person_film_work"}

CHANGE_LOG = _struct(
    ("change_id", LongType(), False), ("entity", S, False), ("id", S, False),
    ("updated_at", TS, True), ("logged_at", TS, False),
)
SYNC_MARKS = _struct(("source_key", S, False), ("high_water", TS, True), ("run_id", LongType(), False))
DOC_PAYLOADS = _struct(("doc_id", S, True), ("body", S, False), ("written_at", TS, False))
SEARCH_REQUESTS = _struct(
    ("query_id", LongType(), False), ("query_text", S, True), ("genre", S, True),
    ("min_rating", DoubleType(), True), ("max_rating", DoubleType(), True),
    ("actor_id", S, True), ("actor_name", S, True),
)

PERSON_REF = StructType([StructField("id", S), StructField("name", S)])

# The search document: ten fields, two of them nested.
DOCUMENT = StructType([
    StructField("id", S), StructField("imdb_rating", DoubleType()),
    StructField("genre", ArrayType(S)), StructField("title", S), StructField("description", S),
    StructField("director", ArrayType(S)), StructField("actors_names", ArrayType(S)),
    StructField("writers_names", ArrayType(S)),
    StructField("actors", ArrayType(PERSON_REF)), StructField("writers", ArrayType(PERSON_REF)),
])
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]
# How often each search term occurs in each text field of a document.
TERMS = StructType([StructField("id", S), StructField("field", S), StructField("term", S), StructField("occurrences", LongType())])
# Fields whose terms count towards relevance; the nested names repeat those of the name lists.
RANKED_FIELDS = ["title", "description", "director", "actors_names", "writers_names"]
# How many terms the ranked fields of a document hold together.
TERM_COUNTS = StructType([StructField("id", S), StructField("length", LongType())])
# The saved searches that each stored document matches.
MATCHES = StructType([StructField("id", S), StructField("queries", ArrayType(LongType()))])
# What the last mirror run found in the catalogue.
CHECKSUMS = StructType([StructField("film_bucket", S), StructField("checksum", LongType()), StructField("n", LongType())])
NAMES = StructType([StructField("row", S), StructField("name", S)])
NESTED_FIELDS = ["id", "name"]

# Names of the saved high-water marks, one per polled source table.
FILM_MARK, GENRE_MARK, PERSON_MARK = "max_fw_upd_at", "max_g_upd_at", "max_p_upd_at"
# Holds the time at which the seeding of an empty catalogue began, until it is complete.
SEEDING_MARK = "seeding_since"
# Saved by runs that wrote every document, and by those that kept the term index in step.
FULL_BUILD_MARK, INDEXED_MARK = "full_build", "indexed"
# Saved by runs that compared the documents with the whole catalogue.
MIRROR_MARK = "mirrored"
MARK_SOURCES = {FILM_MARK: "film_work", GENRE_MARK: "genre", PERSON_MARK: "person"}
