"""Corpus jobs over document text: tokens, stop words, stems and term tables.

The seven text fields of a film document are title, description, the three name lists
and the names inside ``actors`` and ``writers``; list fields are read entry by entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesync.functions.text import analyse_tokens, is_stop_word, spread, stem_udf, term_counts, tokens_of
from cinesync.schemas import RANKED_FIELDS
from cinesync.session import saved

TEXT_FIELDS = ("title", "description", "director", "actors_names", "writers_names", "actors.name",
               "writers.name")


def _texts_by_field() -> dict[str, Column]:
    single = {f: F.array(f) for f in ("title", "description")}
    lists = {f: F.col(f) for f in ("director", "actors_names", "writers_names")}
    nested = {f"{f}.name": F.transform(f, lambda p: p["name"]) for f in ("actors", "writers")}
    return single | lists | nested


def field_texts(docs: DataFrame) -> DataFrame:
    """(id, field, texts): one row per document and field, also where it has no text."""
    fields = [F.struct(F.lit(field).alias("field"), texts.alias("texts")) for field, texts in _texts_by_field().items()]
    return docs.select("id", F.explode(F.array(*fields)).alias("f")).select("id", "f.*")


def whole_texts(docs: DataFrame) -> DataFrame:
    """(id, texts): the texts of all fields of each document."""
    lists = [F.coalesce(texts, F.array().cast("array<string>")) for texts in _texts_by_field().values()]
    return docs.select("id", F.concat(*lists).alias("texts"))


def field_entries(docs: DataFrame) -> DataFrame:
    """(id, field, entry, text): one row per text of each document field."""
    return field_texts(docs).select("id", "field", F.posexplode("texts").alias("entry", "text")) \
        .where(F.col("text").isNotNull())


def counted_terms(texts: DataFrame) -> DataFrame:
    """``texts`` with an array ``terms`` of (term, occurrences) in place of its array ``texts``.

    All of a row's texts are analysed together where the row is, so nothing is shuffled.
    """
    return texts.withColumn("terms", term_counts(F.flatten(F.transform("texts", tokens_of)))).drop("texts")


def exploded_terms(counted: DataFrame) -> DataFrame:
    """One row for each of the ``terms``, with its ``occurrences``."""
    return counted.select("*", F.inline("terms")).drop("terms")


def ranked_lengths(counted: DataFrame) -> DataFrame:
    """(id, length): how many terms the ranked fields of each document hold together, from its ``terms`` by field."""
    held = F.aggregate("terms", F.lit(0).cast("long"), lambda total, term: total + term["occurrences"])
    return counted.groupBy("id").agg(F.sum(F.when(F.col("field").isin(RANKED_FIELDS), held).otherwise(0)).alias("length"))


def document_terms(docs: DataFrame) -> DataFrame:
    """(id, field, term, occurrences) of documents that each have an id of their own."""
    return exploded_terms(counted_terms(field_texts(docs)))


def corpus_tokens(docs: DataFrame) -> DataFrame:
    """(id, field, entry, position, token) for every token of every document text."""
    entries = field_entries(docs)
    return entries.select("id", "field", F.col("entry").cast("int").alias("entry"),
                          F.posexplode(tokens_of(F.col("text"))).alias("position", "token")) \
        .withColumn("position", F.col("position").cast("int"))


def drop_stop_words(tokens: DataFrame) -> DataFrame:
    """Tokens in neither stop list; positions are kept as they were."""
    return tokens.where(~is_stop_word(F.col("token")))


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """(token, term) for each distinct non-stop token: each token is stemmed exactly once."""
    vocabulary = spread(drop_stop_words(tokens).select("token").distinct(), "token")
    return vocabulary.select("token", stem_udf(F.col("token")).alias("term"))


def term_table(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., term, occurrences) from tokens.

    Counts are pre-aggregated per (key, token) and stored, so the texts are read once; only the distinct vocabulary goes through
    the Python stemmer, and its terms are joined back. Adaptive execution turns that join
    into a broadcast when the shuffled vocabulary proves small, and splits hot tokens
    otherwise.
    """
    counted = saved(tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n")), "token_counts")
    vocabulary = analyse_tokens(spread(counted.select("token").distinct(), "token")).select("token", "term")
    analysed = counted.join(vocabulary, "token")
    return analysed.groupBy(*keys, "term").agg(F.sum("n").cast("long").alias("occurrences"))
