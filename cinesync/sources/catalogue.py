"""Read the catalogue, dumps, change stream and exported documents with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.session import COMPRESSION


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one parquet table with its declared schema, so a drifted file fails loudly."""
    declared = schema or _declared(name)
    return spark.read.schema(declared).parquet(table_path(root, name))


def _declared(name: str):
    lookup = {
        **schemas.CATALOGUE, **schemas.DUMPS,
        "change_log": schemas.CHANGE_LOG, "sync_marks": schemas.SYNC_MARKS,
        "doc_payloads": schemas.DOC_PAYLOADS, "search_requests": schemas.SEARCH_REQUESTS,
    }
    if name not in lookup:
        raise KeyError(f"no declared schema for table {name!r}")
    return lookup[name]


# Link tables of an arranged catalogue are stored in this many folders by film.
FILM_BUCKETS = 256
FILM_BUCKET = "film_bucket"
# Spark's default time stamps carry no ranges that readers could skip by.
STAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def film_bucket(film_id: str) -> Column:
    return F.pmod(F.xxhash64(film_id), F.lit(FILM_BUCKETS)).cast("int").alias(FILM_BUCKET)


@dataclass(frozen=True)
class Catalogue:
    """The five normalised tables a film document is built from."""

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "film_work": self.film_work, "genre": self.genre, "person": self.person,
            "genre_film_work": self.genre_film_work, "person_film_work": self.person_film_work,
        }

    def of_films(self, film_ids: DataFrame) -> Catalogue:
        """The catalogue with only those link folders that the films of ``film_ids.id`` belong to, if it is arranged."""
        if FILM_BUCKET not in self.person_film_work.columns:
            return self
        wanted = F.col(FILM_BUCKET).isin([row[0] for row in film_ids.select(film_bucket("id")).distinct().collect()])
        return replace(self, genre_film_work=self.genre_film_work.where(wanted), person_film_work=self.person_film_work.where(wanted))


def read_catalogue(spark: SparkSession, root: str) -> Catalogue:
    """Read the five catalogue tables stored under ``root``."""
    return Catalogue(**{name: read_table(spark, root, name) for name in schemas.CATALOGUE})


def arrange_catalogue(catalogue: Catalogue, root: str) -> None:
    """Store a catalogue under ``root`` so that syncing reads only what it needs.

    Films, genres and people are ordered by ``updated_at``: what is older than a mark is skipped by the
    ranges that Parquet keeps of each part. Links are in folders by film, so those of a few films are
    found without the others. ``read_catalogue`` reads the result like any other.
    """
    conf = catalogue.film_work.sparkSession.conf
    before = conf.get(STAMP_TYPE)
    conf.set(STAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        write_arranged(catalogue, root)
    finally:
        conf.set(STAMP_TYPE, before)


def write_arranged(catalogue: Catalogue, root: str) -> None:
    for name, table in catalogue.tables().items():
        rows = table.select(schemas.CATALOGUE[name].names)
        if "updated_at" in rows.columns:
            arranged = rows.repartitionByRange("updated_at", "id").sortWithinPartitions("updated_at", "id").write
        else:
            placed = rows.withColumn(FILM_BUCKET, film_bucket("film_work_id")).hint("rebalance", F.col(FILM_BUCKET))
            arranged = placed.sortWithinPartitions(FILM_BUCKET, "film_work_id").write.partitionBy(FILM_BUCKET)
        arranged.mode("overwrite").options(**COMPRESSION).parquet(table_path(root, name))


def read_dump(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read a raw dump whole, discovering its columns from the file.

    With ``with_order`` the rows carry ``_file`` and ``_row``: the file and row position,
    which together give the dump's row order without any global numbering.
    """
    df = spark.read.parquet(table_path(root, name))
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df
