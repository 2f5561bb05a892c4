"""Exported document bodies: strict schema checks, typed loading and comparison.

A body must be one JSON object whose keys are the ten document fields, and each entry
of ``actors`` and ``writers`` may only hold ``id`` and ``name``. Types are read from the
parsed JSON itself (Spark's VARIANT), so a rating written as text is told apart from a
number instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesync import schemas

STRING_FIELDS = ("id", "title", "description")
NUMBER_FIELDS = ("imdb_rating",)
STRING_LIST_FIELDS = ("genre", "director", "actors_names", "writers_names")
PEOPLE_FIELDS = ("actors", "writers")
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def latest_per_doc(payloads: DataFrame) -> DataFrame:
    """(doc_id, body, written_at): the newest row of each non-null doc_id, ties broken by
    the greatest body. A partial aggregate, so a hot doc_id never lands in one task whole."""
    newest = payloads.where(F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.max(F.struct("written_at", "body")).alias("m"))
    return newest.select("doc_id", F.col("m.body").alias("body"), F.col("m.written_at").alias("written_at"))


def is_json_object(body: Column) -> Column:
    """The whole body is exactly one JSON object (repeated keys are tolerated).

    As the first element of an array with a known last one, it has to end where the array goes on.
    """
    last = "end of body"
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{last}"]')), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == last) & body.rlike(r"^\s*\{"), F.lit(False))


def _entry_keys(body: Column, field: str) -> Column:
    entries = F.from_json(F.get_json_object(body, f"$.{field}"), "array<string>")
    keys = F.flatten(F.transform(F.coalesce(entries, F.array().cast("array<string>")),
                                 lambda e: F.coalesce(F.json_object_keys(e), F.array().cast("array<string>"))))
    return keys


def _prefixed(field: str):
    prefix = F.lit(f"unknown_field:{field}.")

    def label(key: Column) -> Column:
        return F.concat(prefix, key)

    return label


def schema_problems(payloads: DataFrame) -> DataFrame:
    """(doc_id, body, problem) for bodies that are not objects or carry unknown fields."""
    body = F.col("body")
    allowed = F.array(*[F.lit(f) for f in schemas.DOCUMENT_FIELDS])
    nested_allowed = F.array(*[F.lit(f) for f in schemas.NESTED_FIELDS])
    unknown = F.transform(F.array_except(F.json_object_keys(body), allowed),
                          lambda k: F.concat(F.lit("unknown_field:"), k))
    for field in PEOPLE_FIELDS:
        nested = F.transform(F.array_except(_entry_keys(body, field), nested_allowed), _prefixed(field))
        unknown = F.concat(unknown, nested)
    problems = F.when(~is_json_object(body), F.array(F.lit("malformed"))).otherwise(unknown)
    return payloads.select("doc_id", "body", F.explode(problems).alias("problem")).distinct()


def _kind(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _types_fit() -> Column:
    """Every present field of ``_v`` has its declared JSON type (null is always allowed)."""
    def absent(kind):
        return kind.isNull() | (kind == "VOID")

    checks = []
    for field in STRING_FIELDS:
        kind = _kind(f"$.{field}")
        checks.append(absent(kind) | (kind == "STRING"))
    for field in NUMBER_FIELDS:
        kind = _kind(f"$.{field}")
        checks.append(absent(kind) | kind.rlike(_NUMBER_KINDS))
    for field in STRING_LIST_FIELDS:
        kind = _kind(f"$.{field}")
        each = F.expr(f"forall(variant_get(_v, '$.{field}', 'array<variant>'), "
                      "e -> schema_of_variant(e) = 'STRING')")
        checks.append(absent(kind) | (kind.startswith("ARRAY") & each))
    for field in PEOPLE_FIELDS:
        kind = _kind(f"$.{field}")
        each = F.expr(
            f"forall(variant_get(_v, '$.{field}', 'array<variant>'), e -> "
            "startswith(schema_of_variant(e), 'OBJECT') "
            "AND coalesce(schema_of_variant(variant_get(e, '$.id')), '') = 'STRING' "
            "AND coalesce(schema_of_variant(variant_get(e, '$.name')), '') = 'STRING')")
        checks.append(absent(kind) | (kind.startswith("ARRAY") & each))
    out = checks[0]
    for check in checks[1:]:
        out = out & F.coalesce(check, F.lit(False))
    return F.coalesce(out, F.lit(False))


def typed_documents(df: DataFrame) -> DataFrame:
    """Add the ten typed document fields parsed from ``body`` and ``fits``: the body is a
    strict-schema object whose present fields all have the right JSON types. Of a repeated key
    the last value counts, so the session is set to parse such objects."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    body = F.col("body")
    allowed = F.array(*[F.lit(f) for f in schemas.DOCUMENT_FIELDS])
    nested_allowed = F.array(*[F.lit(f) for f in schemas.NESTED_FIELDS])
    no_unknown = (F.size(F.array_except(F.json_object_keys(body), allowed)) == 0)
    for field in PEOPLE_FIELDS:
        no_unknown = no_unknown & (F.size(F.array_except(_entry_keys(body, field), nested_allowed)) == 0)
    parsed = df.withColumn("_v", F.try_parse_json(body))
    fits = is_json_object(body) & no_unknown & F.col("_v").isNotNull() & _types_fit()
    fields = {
        "id": "string", "imdb_rating": "double", "genre": "array<string>", "title": "string",
        "description": "string", "director": "array<string>", "actors_names": "array<string>",
        "writers_names": "array<string>", "actors": "array<struct<id:string,name:string>>",
        "writers": "array<struct<id:string,name:string>>",
    }
    typed = [F.when(F.col("_fits"), F.expr(f"try_variant_get(_v, '$.{name}', '{dtype}')")).alias(name)
             for name, dtype in fields.items()]
    return parsed.withColumn("_fits", F.coalesce(fits, F.lit(False))) \
        .select(*df.columns, *typed, F.col("_fits").alias("fits"))


def same_document(stored: str, rebuilt: str) -> Column:
    """Null-safe field-by-field equality of two typed documents given as struct columns;
    numbers compare by value and lists as multisets."""
    s, r = F.col(stored), F.col(rebuilt)
    equal = F.lit(True)
    for field in schemas.DOCUMENT_FIELDS:
        left, right = s[field], r[field]
        if field in STRING_LIST_FIELDS or field in PEOPLE_FIELDS:
            left, right = F.array_sort(left), F.array_sort(right)
        equal = equal & left.eqNullSafe(right)
    return equal
