"""Operators over the change stream: normalising, fan-out to films and late-arrival audit."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesync.operators.joins import broadcast_if_small
from cinesync.sources.catalogue import Catalogue

ENTITIES = ("film_work", "genre", "person")
ROWS_PER_RANGE = 1_000_000


def normalise(records: DataFrame) -> DataFrame:
    """Entity names lower-cased; records of other entities are dropped."""
    return records.withColumn("entity", F.lower("entity")).where(F.col("entity").isin(list(ENTITIES)))


def changed_entities(records: DataFrame) -> DataFrame:
    """(entity, id, updated_at, changes): the newest stamp and the distinct changes of each changed row."""
    return summed_changes(normalise(records).dropDuplicates(["change_id"]))


def summed_changes(distinct: DataFrame) -> DataFrame:
    """``changed_entities`` of normalised records that hold each change once."""
    return distinct.groupBy("entity", "id").agg(F.max("updated_at").alias("updated_at"), F.count("*").alias("changes"))


def touched_films(changed: DataFrame, cat: Catalogue, small_side: bool = False) -> DataFrame:
    """(film_id, entity, updated_at, changes): each existing film with every changed row that touches it.

    A film touches itself, a genre every film linked to it, and a person every film that
    credits them, once whatever the number of roles. ``changed`` holds one row per changed
    entity, hence many changes of one person cost no more than one. With ``small_side`` these rows
    are broadcast when a count bounds them, so a hot genre or person never gathers its
    links in one task.
    """
    if small_side:
        changed = broadcast_if_small(changed)
    own = changed.where(F.col("entity") == "film_work").withColumnRenamed("id", "film_id")
    found = own.select("film_id", "entity", "updated_at", "changes")
    for entity, links, key in (("genre", cat.genre_film_work, "genre_id"), ("person", cat.person_film_work, "person_id")):
        rows = changed.where(F.col("entity") == entity).withColumnRenamed("id", key)
        linked = links.join(rows, key).select(key, F.col("film_work_id").alias("film_id"), "entity", "updated_at", "changes")
        found = found.unionByName(linked.distinct().drop(key))
    return found.join(cat.film_work.select(F.col("id").alias("film_id")), "film_id", "left_semi")


def film_links(cat: Catalogue) -> DataFrame:
    """(entity, id, film_id): each existing film with every row that touches it, once whatever the number of roles."""
    films = cat.film_work.select(F.col("id").alias("film_id"))
    linked = [links.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), F.col("film_work_id").alias("film_id")).distinct()
              for entity, links, key in (("genre", cat.genre_film_work, "genre_id"), ("person", cat.person_film_work, "person_id"))]
    own = films.select(F.lit("film_work").alias("entity"), F.col("film_id").alias("id"), "film_id")
    return linked[0].unionByName(linked[1]).join(films, "film_id", "left_semi").select(own.columns).unionByName(own)


def late_changes(records: DataFrame, start: dict[str, dt.datetime] | None = None) -> DataFrame:
    """Records a polling sync misses: their stamp is not after the mark already reached,
    per entity, by records logged strictly earlier. ``start`` holds the marks that earlier
    batches of the log have reached.

    The running mark is a prefix maximum computed without a single-partition window:
    stamps are first reduced to one row per (entity, logged_at), those rows are
    range-partitioned on time, each range takes its own running maximum, and a small
    table of range maxima carries the prefix across ranges.
    """
    recs = normalise(records).dropDuplicates(["change_id"])
    per_time = recs.groupBy("entity", "logged_at").agg(F.max("updated_at").alias("top"))
    ranges = max(1, math.ceil(per_time.count() / ROWS_PER_RANGE))
    ranged = per_time.repartitionByRange(ranges, "entity", "logged_at") \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("entity", "_range").orderBy("logged_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.max("top").over(within))
    range_top = ranged.groupBy("entity", "_range").agg(F.max("top").alias("_range_top"))
    carried = range_top.withColumn("_carried", F.max("_range_top").over(
        Window.partitionBy("entity").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
    reached = F.lit(None).cast("timestamp")
    for entity, mark in (start or {}).items():
        reached = F.when(F.col("entity") == entity, F.lit(mark)).otherwise(reached)
    marks = local.join(F.broadcast(carried.select("entity", "_range", "_carried")), ["entity", "_range"]) \
        .select("entity", "logged_at", F.greatest("_before", "_carried", reached).alias("mark_at_arrival"))
    joined = recs.join(marks, ["entity", "logged_at"])
    late = joined.where(F.col("updated_at").isNotNull() & F.col("mark_at_arrival").isNotNull()
                        & (F.col("updated_at") <= F.col("mark_at_arrival")))
    return late.select("change_id", "entity", "id", "updated_at", "logged_at", "mark_at_arrival")
