"""Declared table rules checked as Spark jobs: not null, unique and foreign keys.

Each check returns the violating rows with the rule that failed. Uniqueness finds the
duplicated key values with a partial aggregate first and only then picks out their rows,
so a key held by a third of all rows never gathers in one task. Keys holding a null never
collide, as in SQL unique indexes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_rows(df: DataFrame, columns: list[str], id_col: str = "id") -> DataFrame:
    """(row_id, column_name) for every row leaving a listed column null."""
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(F.col(id_col).alias("row_id"), F.explode(flagged).alias("column_name"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """(key columns..., occurrences) for key values held by two or more rows, skipping
    values that hold a null."""
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    return complete.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def rows_with_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Every row whose (non-null) key value some other row also holds."""
    dups = duplicate_keys(df, key).select(*key)
    return df.join(dups, key, "left_semi")


def missing_parents(df: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``id`` of ``parent_ids``."""
    parents = parent_ids.select(F.col("id").alias(column)).distinct()
    return df.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


# Rules of the five catalogue tables, as declared by the catalogue schema.
CATALOGUE_UNIQUE = {
    "film_work": [["id"]],
    "genre": [["id"]],
    "person": [["id"]],
    "genre_film_work": [["id"], ["genre_id", "film_work_id"]],
    "person_film_work": [["id"], ["film_work_id", "person_id", "role"]],
}
CATALOGUE_NOT_NULL = {
    "film_work": ["title", "type"],
    "genre": ["name"],
    "person": ["full_name"],
    "genre_film_work": ["genre_id", "film_work_id"],
    "person_film_work": ["person_id", "film_work_id"],
}
CATALOGUE_FOREIGN = {
    "genre_film_work": [("genre_id", "genre"), ("film_work_id", "film_work")],
    "person_film_work": [("person_id", "person"), ("film_work_id", "film_work")],
}


def catalogue_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, rule, columns) for every catalogue row breaking a rule."""
    parts = []
    for name, columns in CATALOGUE_NOT_NULL.items():
        parts.append(null_rows(tables[name], columns).select(
            F.lit(name).alias("table_name"), "row_id", F.lit("not_null").alias("rule"),
            F.col("column_name").alias("columns")))
    for name, keys in CATALOGUE_UNIQUE.items():
        for key in keys:
            parts.append(rows_with_duplicate_keys(tables[name], key).select(
                F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("columns")))
    for name, links in CATALOGUE_FOREIGN.items():
        for column, parent in links:
            parts.append(missing_parents(tables[name], column, tables[parent]).select(
                F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                F.lit("foreign_key").alias("rule"), F.lit(column).alias("columns")))
    return union_all(parts).distinct()
