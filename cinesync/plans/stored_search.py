"""Search the documents and terms that the sync service has stored, without building or analysing any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.operators import search
from cinesync.operators.joins import broadcast_if_small
from cinesync.plans.documents import document_table
from cinesync.plans.sync import term_index
from cinesync.session import saved
from cinesync.sources.tables import KeyedTable, MarkTable, Span


def asked_terms(requests: DataFrame) -> tuple[DataFrame, list[str]]:
    """The terms of each request, and all of them as a list: people type them, so it is short."""
    terms = saved(search.query_terms(requests), "query-terms")
    return terms, [row.term for row in terms.select("term").distinct().collect()]


def search_stored(spark: SparkSession, state: str, requests: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` films of each request, most relevant first.

    Returns ``query_id``, ``rank``, ``total`` (films that the request has in all), ``id``, ``score``, and title, rating
    and genres as stored. Only the buckets of the requested terms are read from the term index, which a
    searchable service keeps in ``state``.
    """
    span, index = MarkTable(spark, f"{state}/sync_marks").span(), term_index(spark, state)
    docs = document_table(spark, state).read(span)
    terms, wanted = asked_terms(requests)
    held = saved(index.lookup(wanted, span), "held-terms")
    found = saved(search.film_search(requests, docs, held), "found-films")
    page = search.ranked(found, terms, held, k, index.lengths.read(span))
    totals = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("total"))
    # A page is short, so the documents need not be shuffled to show it.
    shown = broadcast_if_small(saved(page.join(totals, "query_id"), "result-pages"))
    return docs.join(shown, "id").select(
        "query_id", "rank", "total", "id", "score", "title", "imdb_rating", "genre")


def alert_saved_searches(spark: SparkSession, state: str, requests: DataFrame) -> None:
    """Find which saved searches gained or lost a film in each cycle since the last call.

    Only the documents that a cycle wrote or removed are matched, and compared with the searches that
    they matched before. The alerts of a cycle go to ``state``/alerts/cycle=N: ``query_id``, ``id``, ``event``
    ('entered' or 'left') and ``title``. A cycle is done once its own mark is saved, so a stop neither
    repeats nor loses an alert.
    """
    docs, index = document_table(spark, state), term_index(spark, state)
    matches, marks = KeyedTable(spark, f"{state}/matches", schemas.MATCHES, "id"), MarkTable(spark, f"{state}/alert_marks")
    done = marks.span().last
    pending = [c for c in docs.cycles(MarkTable(spark, f"{state}/sync_marks").span()) if c > done]
    wanted = asked_terms(requests)[1] if pending else []
    for cycle in pending:
        this = Span(cycle, cycle)
        written = docs.read(this)
        now = search.film_search(requests, written, index.lookup(wanted, this)).groupBy("id").agg(F.collect_set("query_id").alias("queries"))
        touched = written.select("id", "title").unionByName(docs.removed(this), allowMissingColumns=True)
        before = matches.read(Span(0, done)).withColumnRenamed("queries", "before")
        none = F.array().cast("array<long>")
        compared = saved(touched.join(now, "id", "left").join(before, "id", "left").select(
            "id", "title", F.coalesce("queries", none).alias("queries"), F.coalesce("before", none).alias("before")), "matches")
        matches.write(compared, cycle)
        events = [compared.select(F.explode(F.array_except(new, old)).alias("query_id"), "id", F.lit(event).alias("event"), "title")
                  for event, new, old in (("entered", "queries", "before"), ("left", "before", "queries"))]
        events[0].unionByName(events[1]).write.mode("overwrite").parquet(f"{state}/alerts/cycle={cycle}")
        marks.append(spark.createDataFrame([("alerts", None)], "source_key string, high_water timestamp"), cycle)
        done = cycle


def stored_alerts(spark: SparkSession, state: str) -> DataFrame:
    """All alerts so far, with the ``cycle`` that caused them."""
    return spark.read.schema("query_id long, id string, event string, title string, cycle long").parquet(f"{state}/alerts")
