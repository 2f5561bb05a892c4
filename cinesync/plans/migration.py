"""Migration and validation jobs over the raw dumps and the typed catalogue."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cinesync import schemas
from cinesync.functions.timestamps import FIRST_RUN_MARK, parse_timestamp
from cinesync.operators import migration as mig
from cinesync.operators.marks import latest_marks
from cinesync.operators.validation import (
    catalogue_violations,
    duplicate_keys,
    missing_parents,
    null_rows,
    union_all,
)
from cinesync.plans.common import materialise, work_dir
from cinesync.session import shared_dir
from cinesync.sources.catalogue import read_catalogue, read_dump, read_table, table_path
from cinesync.sources.tables import MarkTable, path_exists

CREDIT_KEY = ["film_work_id", "person_id", "role"]


class AppendableTable:
    """A catalogue table read from ``read_paths`` plus rows appended under ``append_path``."""

    def __init__(self, spark: SparkSession, schema: StructType, append_path: str,
                 read_paths: tuple[str, ...] = ()):
        self.spark, self.schema, self.append_path, self.read_paths = spark, schema, append_path, read_paths

    def read(self) -> DataFrame:
        paths = [p for p in (*self.read_paths, self.append_path) if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def create_if_absent(self) -> None:
        if not path_exists(self.spark, self.append_path):
            self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.append_path)

    def append(self, rows: DataFrame) -> None:
        rows.select([F.col(f.name) for f in self.schema.fields]).write.mode("append").parquet(self.append_path)


@dataclass
class Targets:
    film_work: AppendableTable
    person: AppendableTable
    person_film_work: AppendableTable

    @classmethod
    def layered(cls, spark: SparkSession, root: str, folder: str) -> "Targets":
        """Targets that read the tables under ``root`` and append under ``folder``."""
        def table(name):
            return AppendableTable(spark, schemas.CATALOGUE[name], f"{folder}/{name}", (table_path(root, name),))
        return cls(table("film_work"), table("person"), table("person_film_work"))


def _typed(spark: SparkSession, root: str, dump: str) -> DataFrame:
    target = schemas.CATALOGUE[schemas.DUMP_TARGET[dump]]
    return mig.type_by_name(read_dump(spark, root, dump, with_order=True), target, mig.REQUIRED[dump])


def _typed_all(spark: SparkSession, root: str, film_ids: DataFrame, person_ids: DataFrame):
    """Typed film, person and credit dump rows; credits carry foreign-key reasons too."""
    films = _typed(spark, root, "film_seed")
    people = _typed(spark, root, "person_seed")
    credits = _typed(spark, root, "credit_seed")
    known_films = film_ids.select("id").unionByName(mig.accepted(films).select("id"))
    known_people = person_ids.select("id").unionByName(mig.accepted(people).select("id"))
    credits = mig.foreign_key_reasons(credits, known_films, known_people)
    return films, people, credits


# ---------------------------------------------------------------- typing and rejects


def append_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The film dump typed to the film schema by column name; failing rows are left out."""
    typed = _typed(spark, root, "film_seed")
    return mig.accepted(typed).select([f.name for f in schemas.FILM_WORK.fields])


def timestamp_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct timestamp text of the dumps with its exact UTC value, or null."""
    texts = []
    for dump, columns in (("film_seed", ["created_at", "updated_at"]),
                          ("person_seed", ["created_at", "updated_at"]),
                          ("credit_seed", ["created_at"])):
        df = read_dump(spark, root, dump)
        texts += [df.select(F.col(c).alias("text")) for c in columns]
    distinct = union_all(texts).where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_timestamp(F.col("text")).alias("value"))


def _quarantine(films: DataFrame, people: DataFrame, credits: DataFrame) -> DataFrame:
    parts = [df.where(F.size("reasons") > 0).select(F.lit(name).alias("table_name"),
                                                    F.col("id").alias("row_id"), "reasons", F.col(mig.RAW).alias("row"))
             for name, df in (("film_seed", films), ("person_seed", people), ("credit_seed", credits))]
    return union_all(parts)


def seed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every dump row that cannot be migrated, with all its reasons sorted."""
    cat = read_catalogue(spark, root)
    films, people, credits = _typed_all(spark, root, cat.film_work, cat.person)
    return _quarantine(films, people, credits).drop("row")


# ---------------------------------------------------------------- insert-ignore


def insert_ignore_films(spark: SparkSession, root: str) -> DataFrame:
    """Typed dump films whose id is new to the catalogue and to earlier dump rows."""
    films = mig.accepted(_typed(spark, root, "film_seed"))
    inserted = mig.insert_ignore_by_id(films.drop("reasons"), read_table(spark, root, "film_work"))
    return inserted.select([f.name for f in schemas.FILM_WORK.fields])


def insert_ignore_people(spark: SparkSession, root: str) -> DataFrame:
    """Typed dump people whose id is new to the catalogue and to earlier dump rows."""
    people = mig.accepted(_typed(spark, root, "person_seed"))
    inserted = mig.insert_ignore_by_id(people.drop("reasons"), read_table(spark, root, "person"))
    return inserted.select([f.name for f in schemas.PERSON.fields])


def insert_ignore_credits(spark: SparkSession, root: str) -> DataFrame:
    """Dump credits that collide on neither unique key, as row-by-row insertion keeps them."""
    shared_dir(spark)
    cat = read_catalogue(spark, root)
    _, _, credits = _typed_all(spark, root, cat.film_work, cat.person)
    inserted = mig.insert_ignore_two_keys(mig.accepted(credits).drop("reasons"), cat.person_film_work)
    return inserted.select([f.name for f in schemas.PERSON_FILM_WORK.fields])


# ---------------------------------------------------------------- migration


MIGRATION_COUNTS = StructType([
    StructField("table_name", schemas.S), StructField("rows_read", LongType()),
    StructField("rows_rejected", LongType()), StructField("rows_skipped", LongType()),
    StructField("rows_inserted", LongType()),
])


@dataclass
class GenreTables:
    """Genres and their links; a folder of dumps may hold both as typed tables."""

    genre: AppendableTable
    links: AppendableTable

    def stage(self, spark: SparkSession, dumps_root: str, films: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
        """New genres, and new links whose genre and film the catalogue holds by then."""
        for table in (self.genre, self.links):
            table.create_if_absent()
        held = self.genre.read()
        genres = materialise(spark, read_table(spark, dumps_root, "genre").join(held.select("id"), "id", "left_anti")
                             .select(schemas.GENRE.names), f"{folder}/staged/genre")
        known = held.select("id").unionByName(genres.select("id"))
        links = (read_table(spark, dumps_root, "genre_film_work").join(self.links.read().select("id"), "id", "left_anti")
                 .join(known.withColumnRenamed("id", "genre_id"), "genre_id", "left_semi")
                 .join(films.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi"))
        return genres, materialise(spark, links.select(schemas.GENRE_FILM_WORK.names), f"{folder}/staged/genre_film_work")


def migrate(spark: SparkSession, dumps_root: str, targets: Targets, folder: str,
            genre_tables: GenreTables | None = None) -> DataFrame:
    """Migrate films, then people, then credits into ``targets``; never truncates.

    Inserted rows are staged before anything is appended, so no step reads a target it
    has already changed. Rejected rows go whole to ``folder``/quarantine with their reasons.
    Returns one row of counts per target table.
    """
    for table in (targets.film_work, targets.person, targets.person_film_work):
        table.create_if_absent()
    existing_films, existing_people = targets.film_work.read(), targets.person.read()
    typed = dict(zip(schemas.DUMPS, _typed_all(spark, dumps_root, existing_films, existing_people)))
    films, people, credits = typed.values()
    inserted = {target: Observation() for target in schemas.DUMP_TARGET.values()}
    counted = lambda target, rows: rows.observe(inserted[target], F.count(F.lit(1)).alias("rows"))
    staged = {
        "film_work": materialise(spark, counted("film_work", mig.insert_ignore_by_id(
            mig.accepted(films).drop("reasons"), existing_films).select(schemas.FILM_WORK.names)), f"{folder}/staged/film_work"),
        "person": materialise(spark, counted("person", mig.insert_ignore_by_id(
            mig.accepted(people).drop("reasons"), existing_people).select(schemas.PERSON.names)), f"{folder}/staged/person"),
        "person_film_work": materialise(
            spark, counted("person_film_work", mig.insert_ignore_two_keys(
                mig.accepted(credits).drop("reasons"), targets.person_film_work.read()).select(schemas.PERSON_FILM_WORK.names)),
            f"{folder}/staged/person_film_work"),
    }
    # The rows are counted while they are written, not in passes of their own.
    read = {dump: Observation() for dump in typed}
    materialise(spark, _quarantine(*[rows.observe(read[dump], F.count(F.lit(1)).alias("rows"), F.count_if(F.size("reasons") > 0).alias("bad"))
                                     for dump, rows in typed.items()]), f"{folder}/quarantine")
    counts = []
    for dump, target in schemas.DUMP_TARGET.items():
        rows, bad, new = read[dump].get["rows"], read[dump].get["bad"], inserted[target].get["rows"]
        counts.append((target, rows, bad, rows - bad - new, new))
    if genre_tables:
        films_then = existing_films.select("id").unionByName(staged["film_work"].select("id"))
        genres, links = genre_tables.stage(spark, dumps_root, films_then, folder)
        genre_tables.genre.append(genres)
    targets.film_work.append(staged["film_work"])
    targets.person.append(staged["person"])
    if genre_tables:
        genre_tables.links.append(links)
    targets.person_film_work.append(staged["person_film_work"])
    return spark.createDataFrame(counts, MIGRATION_COUNTS)


def seed_migration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Migrate the dumps under ``root`` into its catalogue, appending under ``out``."""
    folder = work_dir(spark, out, "seed_migration")
    return migrate(spark, root, Targets.layered(spark, root, folder), folder)


BOOTSTRAP = StructType([StructField("films_before", LongType()), StructField("migrated", BooleanType())])


def bootstrap_if_empty_job(spark: SparkSession, dumps_root: str, catalogue_root: str | Targets,
                           marks: MarkTable, folder: str | None = None) -> DataFrame:
    """Seed the catalogue and reset the film mark only when the film table is empty.

    A seeding that was interrupted is taken up again: what it had inserted stays, the rest follows.
    Where the catalogue is a folder of its own, genres and their links are seeded too if the
    dumps have them.
    """
    genre_tables = None
    if isinstance(catalogue_root, str) and catalogue_root != dumps_root and path_exists(spark, table_path(dumps_root, "genre")):
        genre_tables = GenreTables(*[AppendableTable(spark, schemas.CATALOGUE[n], table_path(catalogue_root, n))
                                     for n in ("genre", "genre_film_work")])
    targets = catalogue_root if isinstance(catalogue_root, Targets) else Targets(
        *[AppendableTable(spark, schemas.CATALOGUE[n], table_path(catalogue_root, n))
          for n in ("film_work", "person", "person_film_work")])
    films_before = targets.film_work.read().count()
    interrupted = not latest_marks(marks.read()).where((F.col("source_key") == schemas.SEEDING_MARK) & F.col("high_water").isNotNull()).isEmpty()
    migrated = films_before == 0 or interrupted
    if migrated:
        save = lambda *rows: marks.append(spark.createDataFrame(list(rows), "source_key string, high_water timestamp"))
        save((schemas.SEEDING_MARK, dt.datetime.now(dt.timezone.utc)))
        migrate(spark, dumps_root, targets, folder or work_dir(spark, None, "bootstrap"), genre_tables)
        save((schemas.FILM_MARK, FIRST_RUN_MARK), (schemas.SEEDING_MARK, None))
    return spark.createDataFrame([(films_before, migrated)], BOOTSTRAP)


def bootstrap_if_empty(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Start-up check over the catalogue under ``root``; writes go under ``out``."""
    folder = work_dir(spark, out, "bootstrap_if_empty")
    marks = MarkTable(spark, f"{folder}/sync_marks", read_table(spark, root, "sync_marks"))
    return bootstrap_if_empty_job(spark, root, Targets.layered(spark, root, folder), marks, folder)


# ---------------------------------------------------------------- dump checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Dump rows leaving a declared not-null column null (empty text is a value)."""
    rules = {"film_seed": ["id", "title", "type"], "person_seed": ["id", "full_name"],
             "credit_seed": ["id", "person_id", "film_work_id"]}
    parts = [null_rows(read_dump(spark, root, dump), cols).select(F.lit(dump).alias("table_name"), "row_id",
                                                                  "column_name")
             for dump, cols in rules.items()]
    return union_all(parts).distinct()


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more dump rows: ids, and the credit composite key."""
    parts = []
    for dump in schemas.DUMPS:
        dups = duplicate_keys(read_dump(spark, root, dump), ["id"])
        parts.append(dups.select(F.lit(dump).alias("table_name"), F.lit("id").alias("key_columns"),
                                 F.array("id").alias("key_value"), "occurrences"))
    dups = duplicate_keys(read_dump(spark, root, "credit_seed"), CREDIT_KEY)
    parts.append(dups.select(F.lit("credit_seed").alias("table_name"), F.lit(",".join(CREDIT_KEY)).alias("key_columns"),
                             F.array(*CREDIT_KEY).alias("key_value"), "occurrences"))
    return union_all(parts)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Credit dump links to films or people found neither in the catalogue nor the dumps."""
    credits = read_dump(spark, root, "credit_seed")
    films = read_table(spark, root, "film_work").select("id").unionByName(read_dump(spark, root, "film_seed").select("id"))
    people = read_table(spark, root, "person").select("id").unionByName(read_dump(spark, root, "person_seed").select("id"))
    parts = [missing_parents(credits, column, parents).select(
        F.col("id").alias("row_id"), F.lit(column).alias("column_name"), F.col(column).alias("missing_value"))
        for column, parents in (("film_work_id", films), ("person_id", people))]
    return union_all(parts).distinct()


def seed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each dump in file order, with the dump's row count and nulls per column."""
    parts = []
    for dump in schemas.DUMPS:
        df = read_dump(spark, root, dump)
        stats = df.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                  F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
        parts.append(stats.select(F.lit(dump).alias("table_name"), "rows", F.explode(cols).alias("c"))
                     .select("table_name", "c.column_name", F.col("c.position").cast("int").alias("position"),
                             "rows", F.col("c.nulls").cast("long").alias("nulls")))
    return union_all(parts)


def catalogue_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue row breaking a declared not-null, unique or foreign-key rule."""
    return catalogue_violations(read_catalogue(spark, root).tables())
