"""Rows that surely have no partner are told apart before a join. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinesync.operators.joins import split_by_keys, without_keys


def test_every_match_and_few_other_rows_are_left_to_join(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") > 0, F.concat(F.lit("f"), "id")).alias("film"))
    keys = rows.where("id % 100 = 0").select(F.col("film").alias("key"))
    possible, others = split_by_keys(rows, "film", keys.unionByName(keys), "key")
    found, left = {r.id for r in possible.collect()}, [r.id for r in others.collect()]
    assert found >= set(range(100, 20_000, 100)) and len(found) < 250
    assert sorted([*found, *left]) == list(range(20_000)) and possible.columns == others.columns == rows.columns
    assert split_by_keys(rows, "film", keys.limit(0), "key")[1].count() == 20_000


def test_rows_without_a_key_keep_nulls_and_repeats(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "id string")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("d",)], "key string")
    assert sorted(str(r.id) for r in without_keys(rows, "id", keys, "key").collect()) == ["None", "b", "b", "c"]
