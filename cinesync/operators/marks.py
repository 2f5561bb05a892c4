"""High-water marks: resume each feed from its saved mark and compute the next one.

Marks are appended, never updated: the mark of a key is the high_water of its row with
the largest run_id, even when an older run saved a larger value. A missing or null film
mark means a first run from 2000-01-01 00:00:00 UTC; a missing genre or person mark has
no default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync.functions.timestamps import FIRST_RUN_MARK, as_utc, from_epoch_seconds, to_epoch_seconds, utc
from cinesync.schemas import FILM_MARK, GENRE_MARK, MARK_SOURCES, PERSON_MARK

# Keys with a first-run default when no usable mark is saved.
DEFAULTS = {FILM_MARK: FIRST_RUN_MARK}


def latest_marks(marks: DataFrame) -> DataFrame:
    """(source_key, run_id, high_water) of each key's newest run; copies collapse."""
    newest = marks.groupBy("source_key").agg(F.max(F.struct("run_id", "high_water")).alias("m"))
    return newest.select("source_key", F.col("m.run_id").alias("run_id"), F.col("m.high_water").alias("high_water"))


def resume_from_marks(marks: DataFrame) -> DataFrame:
    """(source_key, run_id, mark, defaulted) for every key in the mark table."""
    latest = latest_marks(marks)
    default = F.lit(None).cast("timestamp")
    for key, value in DEFAULTS.items():
        default = F.when(F.col("source_key") == key, utc(value)).otherwise(default)
    use_default = F.col("high_water").isNull() & default.isNotNull()
    return latest.select(
        "source_key", "run_id",
        F.when(use_default, default).otherwise(F.col("high_water")).alias("mark"),
        use_default.alias("defaulted"),
    )


def resolved_marks(marks: DataFrame) -> dict[str, dt.datetime | None]:
    """The mark of each tracked key, defaults applied, as driver-side values.

    The result has one entry per tracked key (three), whatever the size of the table.
    """
    rows = {r["source_key"]: r["mark"] for r in resume_from_marks(marks)
            .where(F.col("source_key").isin(list(MARK_SOURCES))).collect()}
    out = {}
    for key in MARK_SOURCES:
        value = rows.get(key)
        if value is None:
            value = DEFAULTS.get(key)
        out[key] = as_utc(value)
    return out


def newest_stamp(df: DataFrame, after=None) -> DataFrame:
    """One row holding the largest non-null updated_at (strictly after ``after`` if given)."""
    rows = df if after is None else df.where(F.col("updated_at") > utc(after))
    return rows.agg(F.max("updated_at").alias("newest"))


def high_water(marks: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """(source_key, old_mark, new_mark) for the film, genre and person keys.

    ``new_mark`` never moves backwards; keys without a usable mark and no default stay null.
    """
    resumed = resume_from_marks(marks).select("source_key", F.col("mark").alias("saved"))
    parts = []
    for key, table in MARK_SOURCES.items():
        newest = sources[table].agg(F.max("updated_at").alias("newest"))
        parts.append(newest.select(F.lit(key).alias("source_key"), "newest"))
    current = parts[0].unionByName(parts[1]).unionByName(parts[2])
    joined = current.join(resumed, "source_key", "left")
    default = F.lit(None).cast("timestamp")
    for key, value in DEFAULTS.items():
        default = F.when(F.col("source_key") == key, utc(value)).otherwise(default)
    old = F.coalesce(F.col("saved"), default)
    new = F.when(old.isNotNull(), F.greatest(old, F.col("newest")))
    return joined.select("source_key", old.alias("old_mark"), new.alias("new_mark"))


def epoch_round_trip(marks: DataFrame) -> DataFrame:
    """(source_key, run_id, high_water, epoch_seconds, back) per distinct saved mark."""
    distinct = marks.select("source_key", "run_id", "high_water").dropDuplicates(["source_key", "run_id"])
    seconds = to_epoch_seconds(F.col("high_water"))
    return distinct.select("source_key", "run_id", "high_water", seconds.alias("epoch_seconds"),
                           from_epoch_seconds(seconds).alias("back"))


__all__ = ["DEFAULTS", "FILM_MARK", "GENRE_MARK", "PERSON_MARK", "epoch_round_trip", "high_water",
           "latest_marks", "newest_stamp", "resolved_marks", "resume_from_marks"]
