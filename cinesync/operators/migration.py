"""Migrating raw dumps into the typed catalogue: typing, rejects and insert-ignore.

Dump columns are matched to the target by name. Each value is typed by an explicit rule,
and a row that breaks one keeps every reason it failed for. Accepted rows are inserted in
dump order with insert-ignore semantics: a row that collides with an existing row, or
with a row inserted before it, on any unique key is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructType, TimestampType

from cinesync.functions.timestamps import parse_date, parse_rating, parse_timestamp
from cinesync.operators.components import connected_components

ORDER = ["_file", "_row"]
# The dump row as it was, as JSON, so that a rejected row can be mended and migrated again.
RAW = "_raw"

# Columns a dump row must fill, by dump (the catalogue's NOT NULL rules).
REQUIRED = {
    "film_seed": ["title", "type"],
    "person_seed": ["full_name"],
    "credit_seed": ["person_id", "film_work_id"],
}


def typed_value(raw: Column, dtype) -> Column:
    """A dump text typed to ``dtype`` by the migration rules; null when it fails."""
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, TimestampType):
        return parse_timestamp(raw)
    if isinstance(dtype, DateType):
        return parse_date(raw)
    if isinstance(dtype, DoubleType):
        return parse_rating(raw)
    raise TypeError(f"no migration rule for {dtype}")


def type_by_name(dump: DataFrame, target: StructType, required: list[str],
                 keep: tuple[str, ...] = tuple(ORDER)) -> DataFrame:
    """Type the dump's columns to ``target`` by name and collect ``reasons``.

    A dump column the target lacks fails the job; a target column the dump lacks is null.
    ``reasons`` is sorted and holds 'not_null:COL' and 'bad_value:COL' entries.
    """
    names = {f.name for f in target.fields}
    extra = [c for c in dump.columns if c not in names and c not in keep]
    if extra:
        raise ValueError(f"dump columns not in the target table: {extra}")
    present = set(dump.columns)
    typed, reasons = [], []
    for field in target.fields:
        raw = F.col(field.name) if field.name in present else F.lit(None).cast("string")
        value = typed_value(raw, field.dataType)
        typed.append(value.cast(field.dataType).alias(field.name))
        if field.name in required:
            reasons.append(F.when(raw.isNull(), F.lit(f"not_null:{field.name}")))
        if not isinstance(field.dataType, StringType):
            reasons.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_value:{field.name}")))
    kept = [F.col(c) for c in keep if c in present]
    reason_list = F.array_sort(F.array_compact(F.array(*reasons))) if reasons else F.array().cast("array<string>")
    raw_row = F.to_json(F.struct(*[F.col(c) for c in dump.columns if c in names]), {"ignoreNullFields": "false"})
    return dump.select(*typed, *kept, reason_list.alias("reasons"), raw_row.alias(RAW))


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("reasons") == 0).drop(RAW)


def foreign_key_reasons(credits: DataFrame, film_ids: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Append 'foreign_key:COL' reasons for credit links to films or people found nowhere.

    ``film_ids`` and ``person_ids`` hold one ``id`` column of known parents.
    """
    films = film_ids.select(F.col("id").alias("film_work_id")).distinct().withColumn("_film_ok", F.lit(True))
    people = person_ids.select(F.col("id").alias("person_id")).distinct().withColumn("_person_ok", F.lit(True))
    checked = credits.join(films, "film_work_id", "left").join(people, "person_id", "left")
    fk = F.array_compact(F.array(
        F.when(F.col("film_work_id").isNotNull() & F.col("_film_ok").isNull(), F.lit("foreign_key:film_work_id")),
        F.when(F.col("person_id").isNotNull() & F.col("_person_ok").isNull(), F.lit("foreign_key:person_id")),
    ))
    return checked.withColumn("reasons", F.array_sort(F.concat("reasons", fk))).drop("_film_ok", "_person_ok")


def first_in_order(df: DataFrame, key: str) -> DataFrame:
    """The earliest row (by dump order) of each ``key``, as a partial aggregate."""
    cols = [c for c in df.columns if c not in ORDER]
    first = df.groupBy(key).agg(F.min(F.struct(*ORDER, *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("m"))
    return first.select(*[F.col(f"m._v_{c}").alias(c) for c in cols], *[F.col(f"m.{c}").alias(c) for c in ORDER])


def insert_ignore_by_id(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates inserted under one unique key ``id``: new ids only, the first row of each."""
    fresh = candidates.join(existing.select("id"), "id", "left_anti")
    return first_in_order(fresh, "id")


SECOND_KEY = ["film_work_id", "person_id", "role"]
# Rounds that insert all rows which come first on both keys, before chains of shared keys are followed.
ROUNDS = 3


def insert_ignore_two_keys(candidates: DataFrame, existing: DataFrame, checkpoint=None) -> DataFrame:
    """Row-by-row insert-ignore for credits with two unique keys: ``id`` and
    (film_work_id, person_id, role) when role is not null.

    Rounds of: accept each undecided row that comes first on both of its keys (nothing
    before it can block it), then drop the undecided rows that share a key with an
    accepted row. Few rows are left after some rounds, unless keys form long chains; these are
    decided in order, one connected group of keys at a time. ``checkpoint`` cuts the lineage of
    each round (``DataFrame.checkpoint`` by default).
    """
    cut = checkpoint or (lambda d: d.checkpoint())
    existing_keys = existing.where(F.col("role").isNotNull()).select(*SECOND_KEY)
    undecided = candidates.join(existing.select("id"), "id", "left_anti") \
        .join(existing_keys, SECOND_KEY, "left_anti")
    undecided = cut(undecided)
    inserted = []
    for _ in range(ROUNDS):
        if undecided.isEmpty():
            break
        first_id = undecided.groupBy("id").agg(F.min(F.struct(*ORDER)).alias("_first"))
        first_key = undecided.where(F.col("role").isNotNull()).groupBy(*SECOND_KEY) \
            .agg(F.min(F.struct(*ORDER)).alias("_first_k"))
        ranked = undecided.join(first_id, "id").join(first_key, SECOND_KEY, "left")
        here = F.struct(*ORDER)
        wins = (here == F.col("_first")) & (F.col("role").isNull() | (here == F.col("_first_k")))
        ranked = cut(ranked.withColumn("_win", wins))
        won = ranked.where("_win").drop("_first", "_first_k", "_win")
        inserted.append(won)
        rest = ranked.where(~F.col("_win")).drop("_first", "_first_k", "_win")
        rest = rest.join(won.select("id"), "id", "left_anti") \
            .join(won.where(F.col("role").isNotNull()).select(*SECOND_KEY), SECOND_KEY, "left_anti")
        undecided = cut(rest)
    if not undecided.isEmpty():
        inserted.append(undecided.join(cut(first_of_chains(undecided)), ORDER, "left_semi"))
    if not inserted:
        return candidates.where(F.lit(False))
    out = inserted[0]
    for part in inserted[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def first_of_chains(rows: DataFrame) -> DataFrame:
    """The place, as ORDER, of each row that insertion in order accepts.

    Only rows that are connected by shared keys can block each other. Each such group passes through
    one task in order, as keys alone; the task holds the keys accepted so far.
    """
    first, second = F.xxhash64(F.lit(1), "id"), F.when(F.col("role").isNotNull(), F.xxhash64(F.lit(2), *SECOND_KEY))
    keyed = rows.select(*ORDER, "id", *SECOND_KEY, first.alias("node"), second.alias("other"))
    groups = connected_components(keyed.select("node", "other"))
    grouped = keyed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, keys = None, set(), set()
        for batch in batches:
            accepted_rows = []
            for at, (component, row_id, *key) in enumerate(zip(*[column.to_pylist() for column in batch.columns[len(ORDER):]])):
                if component != current:
                    current, ids, keys = component, set(), set()
                key = tuple(key)
                if row_id not in ids and (key[-1] is None or key not in keys):
                    ids.add(row_id)
                    keys.add(key)
                    accepted_rows.append(at)
            yield batch.select(ORDER).take(pa.array(accepted_rows, pa.int64()))

    in_order = grouped.select(*ORDER, "component", "id", *SECOND_KEY).repartition("component").sortWithinPartitions("component", *ORDER)
    return in_order.mapInArrow(insert, rows.select(*ORDER).schema)
