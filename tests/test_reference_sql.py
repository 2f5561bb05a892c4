"""Jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from cinesync.plans import changes, documents, sync
from cinesync.plans.sql import oracle_queries
from tests.conftest import as_sorted

JOBS = {
    "full_document_build": documents.film_documents_all,
    "film_feed": documents.film_feed,
    "film_feed_literal": documents.film_feed_literal,
    "genre_feed": documents.genre_feed,
    "person_feed": documents.person_feed,
    "changed_since": changes.changed_since,
    "changed_dimension": changes.changed_dimension,
    "join_credits": documents.join_credits,
    "join_genres": documents.join_genres,
    "collect_genres": documents.collect_genres,
    "collect_credits": documents.collect_credits,
    "films_by_changed_genre": changes.films_by_changed_genre,
    "films_by_changed_person": changes.films_by_changed_person,
    "affected_films": changes.affected_films,
    "resume_from_marks": changes.resume_from_marks,
    "row_count": changes.row_count,
    "unmapped_roles": changes.unmapped_roles,
    "change_fanout": changes.change_fanout,
    "sort_by_title": documents.sort_by_title,
    "latest_change_per_film": changes.latest_change_per_film,
    "film_change_sync": sync.film_change_sync,
    "genre_change_sync": sync.genre_change_sync,
    "person_change_sync": sync.person_change_sync,
    "sync_cycle": sync.sync_cycle,
}

TABLES = ["film_work", "genre", "person", "genre_film_work", "person_film_work", "sync_marks"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    sql = oracle_queries()[name]
    rel = duck.sql(sql)
    expected = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    result = JOBS[name](spark, sf001)
    assert result.columns == rel.columns
    actual = result.collect()
    assert len(actual) == len(expected)
    assert as_sorted(actual) == as_sorted(expected)
