"""Keyed tables written in cycles, and the high-water marks that make a cycle count.

A keyed table is plain Parquet under ``cycle=N/bucket=B``. A cycle writes its rows to a folder of its
own in overwrite mode and saves its marks afterwards. Readers take the newest row of each key
among the cycles whose marks are saved, so a cycle that dies leaves the table as it was, and the next
one, which has the same number, replaces what it left.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from cinesync import schemas
from cinesync.operators.joins import split_by_keys
from cinesync.session import COMPRESSION

CYCLE, BUCKET, REMOVED = "cycle", "bucket", "removed"
# The setting that says how many buckets tables have, and its default. Lookups read the buckets of their
# keys, so large tables need thousands. It has to stay as it is once tables are written.
BUCKETS_SETTING, BUCKETS = "spark.cinesync.buckets", 16

# The cycle under which a table is created, which has no rows.
CREATED = 0


class Span(NamedTuple):
    """The cycles that count, from the latest full build to the latest saved cycle."""

    first: int
    last: int


ALL_CYCLES = Span(0, (1 << 62))


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system (local, HDFS or an object store)."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return bool(files.exists(found))


class KeyedTable:
    """A table with one row per key. Rows are dealt into buckets by ``bucket_by``, usually the key itself."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, bucket_by: str | None = None):
        self.spark, self.path, self.schema, self.key, self.bucket_by = spark, path.rstrip("/"), schema, key, bucket_by or key
        self.buckets = int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
        self._stored = StructType([*schema.fields, StructField(REMOVED, BooleanType()), StructField(CYCLE, LongType()),
                                   StructField(BUCKET, IntegerType())])

    def cycles(self, span: Span = ALL_CYCLES) -> list[int]:
        """The cycles of ``span`` that have written something, in order."""
        folder, files = hadoop_path(self.spark, self.path)
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        numbers = sorted(int(name.removeprefix("cycle=")) for name in names if name.startswith("cycle="))
        return [n for n in numbers if span.first <= n <= span.last]

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def create_if_absent(self) -> None:
        """Create the empty table when it is missing; an existing table is never altered."""
        if not path_exists(self.spark, self.path):
            self.write(self.empty(), CREATED)

    def write(self, rows: DataFrame, cycle: int, removed: DataFrame | None = None) -> DataFrame:
        """Let ``rows`` replace those with the same keys as of ``cycle``, and drop the keys in ``removed``.

        ``rows`` holds each key once, unless the table is dealt by another column; rows without a key
        are never written. Returns them as stored, so callers need not compute them again.
        """
        placed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(False).alias(REMOVED))
        if removed is not None:
            placed = placed.unionByName(removed.select(self.key, F.lit(True).alias(REMOVED)), allowMissingColumns=True)
        placed = placed.where(F.col(self.key).isNotNull()).withColumn(BUCKET, self._bucket(F.col(self.bucket_by)))
        # Rows of a bucket are put together, large buckets are split, and keys are in order for lookups and compression.
        (placed.hint("rebalance", F.col(BUCKET)).sortWithinPartitions(BUCKET, self.bucket_by, self.key)
         .write.mode("overwrite").options(**COMPRESSION).partitionBy(BUCKET).parquet(f"{self.path}/cycle={cycle}"))
        return self._rows([cycle]).where(~F.col(REMOVED)).select(self.schema.names)

    def _bucket(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def _rows(self, cycles: list[int]) -> DataFrame:
        paths = [f"{self.path}/cycle={n}" for n in cycles]
        return self.spark.read.schema(self._stored).option("basePath", self.path).parquet(*paths)

    def newest(self, rows: DataFrame, span: Span = ALL_CYCLES) -> DataFrame:
        """Those ``rows``, with a key and a cycle, whose key this table did not write again later.

        Only keys of cycles after the first can replace others, so a table that was built whole is not shuffled,
        and of other tables only the rows whose key a later cycle may have written.
        """
        later = [cycle for cycle in self.cycles(span) if cycle != CREATED][1:]
        if not later:
            return rows
        written = self._rows(later)
        newest = written.groupBy(F.col(self.key).alias("_key")).agg(F.max(CYCLE).alias("_newest"))
        possible, others = split_by_keys(rows, self.key, written, self.key)
        return possible.join(newest, (F.col(self.key) == F.col("_key")) & (F.col(CYCLE) < F.col("_newest")), "left_anti").unionByName(others)

    def read(self, span: Span = ALL_CYCLES) -> DataFrame:
        """The newest row of each key."""
        cycles = self.cycles(span)
        if not cycles:
            return self.empty()
        return self.newest(self._rows(cycles), span).where(~F.col(REMOVED)).select(self.schema.names)

    def removed(self, span: Span = ALL_CYCLES) -> DataFrame:
        """The keys whose newest row says that they are gone."""
        cycles = self.cycles(span)
        return self.newest(self._rows(cycles), span).where(REMOVED).select(self.key) if cycles else self.empty().select(self.key)

    def held(self, values: list[str | None], span: Span = ALL_CYCLES) -> DataFrame | None:
        """Stored rows, with their cycles, whose ``bucket_by`` is among ``values``; only the buckets of these are read."""
        known, cycles = sorted({value for value in values if value is not None}), self.cycles(span)
        if not known or not cycles:
            return None
        wanted = self.spark.createDataFrame([(value,) for value in known], StructType([StructField("value", StringType())]))
        buckets = sorted({row[0] for row in wanted.select(self._bucket(F.col("value"))).collect()})
        return self._rows(cycles).where(F.col(BUCKET).isin(buckets) & F.col(self.bucket_by).isin(known))

    def lookup(self, keys: list[str | None], span: Span = ALL_CYCLES) -> DataFrame:
        """The rows of the given keys, read from their buckets only."""
        rows = self.held(keys, span)
        return self.empty() if rows is None else self.newest(rows, span).where(~F.col(REMOVED)).select(self.schema.names)


class TermIndex:
    """The terms of stored documents, in buckets of the term, and how many terms each document has.

    Writing a document again replaces all its terms; the table of lengths, which has a row for
    every document written, tells which terms are the newest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.terms = KeyedTable(spark, f"{path}/terms", schemas.TERMS, "id", "term")
        self.lengths = KeyedTable(spark, f"{path}/lengths", schemas.TERM_COUNTS, "id")

    def write(self, documents: DataFrame, terms: DataFrame, cycle: int, removed: DataFrame | None = None,
              lengths: DataFrame | None = None) -> None:
        """Let ``terms`` be all that the index holds of the ``documents``, as of ``cycle``.

        ``lengths`` holds the number of ranked terms of every document; without it they are counted in the index.
        """
        written = self.terms.write(terms, cycle)
        if lengths is None:
            ranked = written.where(F.col("field").isin(schemas.RANKED_FIELDS)).groupBy("id").agg(F.sum("occurrences").alias("length"))
            lengths = documents.select("id").join(ranked, "id", "left").fillna(0, ["length"])
        self.lengths.write(lengths, cycle, removed)

    def read(self, span: Span = ALL_CYCLES) -> DataFrame:
        cycles = self.terms.cycles(span)
        if not cycles:
            return self.terms.empty()
        return self.lengths.newest(self.terms._rows(cycles), span).select(self.terms.schema.names)

    def lookup(self, terms: list[str | None], span: Span = ALL_CYCLES) -> DataFrame:
        """Where the given terms occur, read from their buckets only."""
        rows = self.terms.held(terms, span)
        return self.terms.empty() if rows is None else self.lengths.newest(rows, span).select(self.terms.schema.names)


class MarkTable:
    """Append-only high-water marks: rows of (source_key, high_water, run_id).

    ``seed`` holds marks saved before this table existed (read-only); new marks are
    appended under ``path``. The mark of a key is the one of its largest run_id.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark, self.path, self.seed = spark, path.rstrip("/"), seed

    def read(self) -> DataFrame:
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select([c.name for c in schemas.SYNC_MARKS.fields]))
        if path_exists(self.spark, self.path):
            parts.append(self.spark.read.schema(schemas.SYNC_MARKS).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], schemas.SYNC_MARKS)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def span(self) -> Span:
        """The runs whose tables count: since the latest full build."""
        built = F.max(F.when(F.col("source_key") == schemas.FULL_BUILD_MARK, F.col("run_id")))
        first, last = self.read().agg(built, F.max("run_id")).first()
        return Span(first or 0, last or 0)

    def next_run_id(self) -> int:
        return self.span().last + 1

    def append(self, marks: DataFrame, run_id: int | None = None) -> int:
        """Append rows of (source_key, high_water) under one new run_id; returns it."""
        run_id = run_id or self.next_run_id()
        (marks.select(F.col("source_key").cast("string"), F.col("high_water").cast("timestamp"),
                      F.lit(run_id).cast(LongType()).alias("run_id"))
         .coalesce(1).write.mode("append").parquet(self.path))
        return run_id
