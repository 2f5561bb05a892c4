"""Search over the film documents: free text, exact fields, rating ranges and nested actors.

Requests are a small table; every join with it is either a broadcast behind a counted
bound or a plain equi-join the optimizer plans. The rating range join is bucketed: films
and requests meet on whole rating units, then the exact bounds are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesync.functions.text import analyse_tokens, explode_tokens
from cinesync.operators.joins import broadcast_if_small
from cinesync.schemas import RANKED_FIELDS


def query_terms(requests: DataFrame) -> DataFrame:
    """(query_id, position, term) of each request's free text."""
    tokens = explode_tokens(requests.where(F.col("query_text").isNotNull()), "query_text", ["query_id"])
    return analyse_tokens(tokens).select("query_id", F.col("position").cast("int"), "term")


def text_match(terms: DataFrame, term_table: DataFrame) -> DataFrame:
    """(query_id, id, matched_terms): distinct request terms each film holds in any field."""
    wanted = broadcast_if_small(terms.select("query_id", "term").distinct())
    held = term_table.join(wanted, "term").select("query_id", "id", "term").distinct()
    return held.groupBy("query_id", "id").agg(F.count(F.lit(1)).alias("matched_terms"))


def _rating_bounds_hold(rating, low, high):
    return (low.isNull() | (rating >= low)) & (high.isNull() | (rating <= high))


def field_filter(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """(query_id, id) for films meeting a request's exact genre and inclusive rating bounds."""
    asks = requests.where(F.col("genre").isNotNull() | F.col("min_rating").isNotNull()
                          | F.col("max_rating").isNotNull()) \
        .select("query_id", "genre", "min_rating", "max_rating")
    has_bound = F.col("min_rating").isNotNull() | F.col("max_rating").isNotNull()
    rating_ok = F.when(has_bound, F.col("imdb_rating").isNotNull()
                       & _rating_bounds_hold(F.col("imdb_rating"), F.col("min_rating"), F.col("max_rating"))) \
        .otherwise(F.lit(True))
    by_genre = docs.select("id", "imdb_rating", F.explode("genre").alias("g")) \
        .join(broadcast_if_small(asks.where(F.col("genre").isNotNull())), F.col("g") == F.col("genre")) \
        .where(rating_ok).select("query_id", "id")
    by_rating = _rating_range_join(asks.where(F.col("genre").isNull()), docs)
    return by_genre.unionByName(by_rating).distinct()


def _rating_unit(rating: Column) -> Column:
    """The whole unit of a rating. Everything outside 0 to 100 falls into the first or last one."""
    return F.least(F.greatest(F.floor(rating).cast("long"), F.lit(0)), F.lit(100))


def _rating_range_join(asks: DataFrame, docs: DataFrame) -> DataFrame:
    """Bucketed range join: each request is expanded to the rating units its bounds cover,
    an open end up to the last unit, joined on the unit, then filtered by the exact bounds."""
    rated = docs.where(F.col("imdb_rating").isNotNull()).select("id", "imdb_rating", _rating_unit(F.col("imdb_rating")).alias("unit"))
    low = _rating_unit(F.coalesce("min_rating", F.lit(0.0)))
    high = _rating_unit(F.coalesce("max_rating", F.lit(100.0)))
    units = asks.where(F.col("min_rating").isNotNull() | F.col("max_rating").isNotNull()).select(
        "query_id", "min_rating", "max_rating",
        F.explode(F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))).alias("unit"))
    return rated.join(broadcast_if_small(units), "unit").where(
        _rating_bounds_hold(F.col("imdb_rating"), F.col("min_rating"), F.col("max_rating"))).select("query_id", "id")


def nested_match(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """(query_id, id) for films where one actor entry has both the requested id and name."""
    asks = requests.where(F.col("actor_id").isNotNull() & F.col("actor_name").isNotNull()) \
        .select("query_id", F.col("actor_id").alias("a_id"), F.col("actor_name").alias("a_name"))
    actors = docs.select("id", F.explode("actors").alias("a")) \
        .select("id", F.col("a.id").alias("a_id"), F.col("a.name").alias("a_name"))
    return actors.join(broadcast_if_small(asks), ["a_id", "a_name"]).select("query_id", "id").distinct()


def film_search(requests: DataFrame, docs: DataFrame, term_table: DataFrame) -> DataFrame:
    """(query_id, id, matched_terms) for films meeting every condition a request gives."""
    terms = query_terms(requests)
    with_text = terms.select("query_id").distinct().withColumn("has_text", F.lit(1))
    needs = requests.join(with_text, "query_id", "left").select(
        "query_id",
        (F.coalesce("has_text", F.lit(0))
         + (F.col("genre").isNotNull() | F.col("min_rating").isNotNull() | F.col("max_rating").isNotNull()).cast("int")
         + (F.col("actor_id").isNotNull() & F.col("actor_name").isNotNull()).cast("int")).alias("needed"))
    by_text = text_match(terms, term_table)
    by_fields = field_filter(requests, docs).withColumn("matched_terms", F.lit(None).cast("long"))
    by_actor = nested_match(requests, docs).withColumn("matched_terms", F.lit(None).cast("long"))
    met = by_text.unionByName(by_fields).unionByName(by_actor) \
        .groupBy("query_id", "id").agg(F.count(F.lit(1)).alias("met"),
                                       F.coalesce(F.max("matched_terms"), F.lit(0)).alias("matched_terms"))
    return met.join(broadcast_if_small(needs.where("needed > 0")), "query_id") \
        .where(F.col("met") == F.col("needed")).select("query_id", "id", F.col("matched_terms").cast("long"))


SATURATION, LENGTH_SHARE = 1.2, 0.75


def ranked(found: DataFrame, terms: DataFrame, term_table: DataFrame, k: int, lengths: DataFrame | None = None) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` most relevant films of each request.

    Relevance is BM25 over all ranked fields together: rare terms weigh more, repeated ones
    saturate, and long documents need more of them. Equal scores are ordered by id. With
    ``lengths``, the number of terms of each film, ``term_table`` need only hold the requested terms.
    """
    held = term_table.where(F.col("field").isin(RANKED_FIELDS)).groupBy("id", "term").agg(F.sum("occurrences").alias("f"))
    lengths = held.groupBy("id").agg(F.sum("f").alias("length")) if lengths is None else lengths.where("length > 0")
    films, mean = lengths.agg(F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))).first()
    wanted = broadcast_if_small(terms.select("query_id", "term").distinct())
    asked = held.join(broadcast_if_small(terms.select("term").distinct()), "term")
    spread = asked.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (films - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * F.col("f") / (F.col("f") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean))
    scores = (asked.join(spread, "term").join(lengths, "id").join(wanted, "term").groupBy("query_id", "id").agg(F.sum(weight).alias("score")))
    scored = found.select("query_id", "id").join(scores, ["query_id", "id"], "left").fillna(0.0, ["score"])
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 6)), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
