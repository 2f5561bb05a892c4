"""Typing rules and insert-ignore against a row-by-row reference."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cinesync.functions.timestamps import parse_timestamp
from cinesync.operators import migration as mig

UTC = dt.timezone.utc
CREDIT = "id string, person_id string, film_work_id string, role string, created_at timestamp, _file string, _row long"
EXISTING = "id string, person_id string, film_work_id string, role string, created_at timestamp"


def row_by_row(candidates, existing):
    """Insert-ignore as a database applies it, one row at a time."""
    ids = {r[0] for r in existing}
    keys = {(r[2], r[1], r[3]) for r in existing if r[3] is not None}
    kept = []
    for row in candidates:
        key = (row[2], row[1], row[3])
        if row[0] in ids or (row[3] is not None and key in keys):
            continue
        kept.append(row[0] + "|" + str(row[6]))
        ids.add(row[0])
        if row[3] is not None:
            keys.add(key)
    return sorted(kept)


def _run(spark, candidates, existing):
    cand = spark.createDataFrame(candidates, CREDIT)
    exist = spark.createDataFrame(existing, EXISTING)
    out = mig.insert_ignore_two_keys(cand, exist)
    return sorted(f"{r['id']}|{r['_row']}" for r in out.collect())


def test_two_keys_keep_first_and_third(spark):
    rows = [("id1", "p", "f", "actor", None, "a", 0), ("id2", "p", "f", "actor", None, "a", 1),
            ("id2", "p", "f", "writer", None, "a", 2)]
    assert _run(spark, rows, []) == ["id1|0", "id2|2"]


def test_two_keys_match_row_by_row_on_random_batches(spark):
    rng = random.Random(7)
    for _ in range(3):
        candidates = []
        for i in range(60):
            role = rng.choice(["actor", "writer", None])
            candidates.append((f"c{rng.randrange(25)}", f"p{rng.randrange(4)}", f"f{rng.randrange(4)}", role,
                               None, "dump", i))
        existing = [("c1", "p0", "f0", "actor", None), ("x", "p1", "f1", "writer", None)]
        assert _run(spark, candidates, existing) == row_by_row(candidates, existing)


def test_a_long_chain_of_shared_keys_takes_few_rounds(spark):
    """Each row shares its id with the row before and its link with the row after."""
    rows = [(f"c{(n + 1) // 2}", "p", f"f{n // 2}", "actor", None, "dump", n) for n in range(10_000)]
    rounds = []
    cut = lambda frame: rounds.append(1) or frame.checkpoint()
    cand, exist = spark.createDataFrame(rows, CREDIT), spark.createDataFrame([("c0", "q", "f", "actor", None)], EXISTING)
    out = mig.insert_ignore_two_keys(cand, exist, cut)
    assert sorted(f"{r['id']}|{r['_row']}" for r in out.collect()) == row_by_row(rows, [("c0", "q", "f", "actor", None)])
    assert len(rounds) < 20


def test_timestamp_rule(spark):
    texts = ["2021-07-21 14:05:38.469042+00", "2021-07-21 14:05:38", "2021-07-21 14:05:38.5",
             "21.07.2021 14:05", "", "2021-02-30 00:00:00", "2021-07-21T14:05:38"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_timestamp(F.col("t")).alias("v")).collect()}
    assert got["2021-07-21 14:05:38.469042+00"].astimezone(UTC) == dt.datetime(2021, 7, 21, 14, 5, 38, 469042, UTC)
    assert got["2021-07-21 14:05:38.5"].astimezone(UTC).microsecond == 500000
    assert got["2021-07-21 14:05:38"] is not None
    for bad in ("21.07.2021 14:05", "", "2021-02-30 00:00:00", "2021-07-21T14:05:38"):
        assert got[bad] is None


def test_typing_collects_every_reason(spark):
    from cinesync import schemas
    # Made-up dump rows with deliberately broken values.
    dump = spark.createDataFrame(
        [("a", None, None, "01/02/2020", "7,3", None, None, "", "2020-01-01 00:00:00", "f", 0),
         ("b", "T", None, "2020-01-02", "7.3", "movie", None, None, None, "f", 1)],
        "id string, title string, description string, creation_date string, rating string, type string, "
        "file_path string, created_at string, updated_at string, _file string, _row long")
    typed = {r["id"]: r for r in mig.type_by_name(dump, schemas.FILM_WORK, mig.REQUIRED["film_seed"]).collect()}
    assert typed["a"]["reasons"] == ["bad_value:created_at", "bad_value:creation_date", "bad_value:rating",
                                     "not_null:title", "not_null:type"]
    assert typed["b"]["reasons"] == [] and typed["b"]["rating"] == 7.3


def test_unknown_dump_column_fails(spark):
    from cinesync import schemas
    dump = spark.createDataFrame([("a", "x")], "id string, surprise string")
    try:
        mig.type_by_name(dump, schemas.PERSON, ["full_name"])
    except ValueError as err:
        assert "surprise" in str(err)
    else:
        raise AssertionError("an unknown column must fail the job")


def test_seed_migration_second_run_inserts_nothing(spark, sf001, scratch):
    from cinesync.plans import migration
    first = {r["table_name"]: r for r in migration.seed_migration(spark, sf001, out=scratch).collect()}
    for r in first.values():
        assert r["rows_rejected"] + r["rows_skipped"] + r["rows_inserted"] == r["rows_read"]
    second = {r["table_name"]: r for r in migration.seed_migration(spark, sf001, out=scratch).collect()}
    assert all(r["rows_inserted"] == 0 for r in second.values())
    assert first["film_work"]["rows_inserted"] > 0
