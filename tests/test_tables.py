"""The keyed table: newest rows, interrupted cycles, removals and lookups. All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql.types import StringType, StructField, StructType

from cinesync import schemas
from cinesync.sources import tables
from cinesync.sources.tables import KeyedTable, MarkTable, Span, TermIndex

SCHEMA = StructType([StructField("id", StringType()), StructField("value", StringType())])


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def held(frame) -> dict:
    found = frame.collect()
    assert len(found) == len({r.id for r in found})
    return {r.id: r.value for r in found}


def test_the_newest_row_of_each_key_counts(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, "id")
    table.create_if_absent()
    assert held(table.read()) == {}
    table.write(rows(spark, **{f"k{i}": "old" for i in range(40)}), 1)
    table.create_if_absent()
    assert held(table.write(rows(spark, k1="new", k99="new"), 2)) == {"k1": "new", "k99": "new"}
    table.write(rows(spark, k2="newer"), 7, removed=rows(spark, k3="", k1=""))
    table.write(rows(spark), 8)
    want = {f"k{i}": "old" for i in range(40)} | {"k2": "newer", "k99": "new"}
    del want["k1"], want["k3"]
    assert held(table.read()) == want and {r.id for r in table.removed().collect()} == {"k1", "k3"}
    assert held(table.lookup(["k1", "k2", "k2", "K4", "k4", None, "none"])) == {"k2": "newer", "k4": "old"}
    assert held(table.lookup([])) == held(table.lookup([None])) == {}
    assert held(table.read(Span(2, 2))) == {"k1": "new", "k99": "new"}
    assert table.read(Span(1, 2)).count() == 41


def test_reading_shuffles_few_rows_that_no_later_cycle_wrote(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, "id")
    table.create_if_absent()
    table.write(spark.range(20_000).selectExpr("concat('k', id) id", "'old' value"), 1)
    table.write(spark.range(100).selectExpr("concat('k', id) id", "'new' value"), 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = table.read()
        assert list(held(found).values()).count("new") == 100 and found.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    leaves = found._jdf.queryExecution().executedPlan().finalPhysicalPlan().collectLeaves()
    stages = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "ShuffleQueryStage"]
    assert stages and sum(s.plan().metrics().apply("shuffleRecordsWritten").value() for s in stages) < 1000


def test_a_cycle_counts_once_its_marks_are_saved(spark, scratch):
    table, marks = KeyedTable(spark, f"{scratch}/t", SCHEMA, "id"), MarkTable(spark, f"{scratch}/marks")
    save = lambda key=schemas.FILM_MARK: marks.append(spark.createDataFrame([(key, None)], "source_key string, high_water timestamp"))
    state = lambda: held(table.read(marks.span()))
    table.write(rows(spark, a="1", b="1"), marks.next_run_id())
    save()
    table.write(rows(spark, a="lost", c="lost"), marks.next_run_id())
    assert state() == {"a": "1", "b": "1"}
    table.write(rows(spark, a="2"), marks.next_run_id())  # the next attempt replaces what the first one left
    save()
    assert state() == {"a": "2", "b": "1"}
    table.write(rows(spark, b="3"), marks.next_run_id())
    save(schemas.FULL_BUILD_MARK)
    assert state() == {"b": "3"} and marks.span() == Span(3, 3)


def test_lookups_read_only_the_buckets_of_their_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BUCKETS", 50)
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, "id")
    table.write(rows(spark, **{f"k{i}": "x" for i in range(300)}), 1)
    folders = {os.path.dirname(f) for f in table.held(["k5"]).inputFiles()}
    scan = table.held(["k5"])._jdf.queryExecution().executedPlan().toString()
    assert len(folders) > 30 and "PartitionFilters" in scan and "bucket" in scan.split("PartitionFilters")[1].split("]")[0]


def test_terms_follow_the_latest_version_of_their_document(spark, scratch):
    index = TermIndex(spark, f"{scratch}/terms")

    def write(cycle, removed=None, **texts):
        documents = spark.createDataFrame([(id,) for id in texts], "id string")
        index.write(documents, spark.createDataFrame(
            [(id, "title", term, 1) for id, text in texts.items() for term in text.split()], schemas.TERMS), cycle, removed)

    terms = lambda frame: {(r.id, r.term) for r in frame.collect()}
    write(1, a="war sea", b="war", c="sky", e="war")
    write(2, b="sea", c="")
    write(4, b="sea sky", d="war", removed=rows(spark, e=""))
    want = {("a", "war"), ("a", "sea"), ("b", "sea"), ("b", "sky"), ("d", "war")}
    assert terms(index.read()) == want and index.read().count() == 5
    assert terms(index.lookup(["war", "none", None])) == {("a", "war"), ("d", "war")}
    assert {r.id: r.length for r in index.lengths.read().collect()} == {"a": 2, "b": 2, "c": 0, "d": 1}
    write(5, a="")
    assert terms(index.read()) == want - {("a", "war"), ("a", "sea")}
