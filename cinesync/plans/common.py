"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesync.session import COMPRESSION, new_work_dir


def work_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` if given, else a fresh folder for this run in the shared checkpoint folder."""
    return out.rstrip("/") if out else new_work_dir(spark, job)


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps reuse the rows instead of
    recomputing them, and the lineage ends at stable files."""
    df.write.mode("overwrite").options(**COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def complete(counts: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row of ``counts`` for each of ``values``, with 0 where it has none."""
    listed = counts.sparkSession.createDataFrame([(value,) for value in values], f"{key} string")
    return listed.join(counts, key, "left").fillna(0.0).select(counts.columns)
