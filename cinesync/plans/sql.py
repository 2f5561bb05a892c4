"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes one job's result directly from the tables, registered as views
under their own names. The tests run them in DuckDB and compare with the Spark jobs, so
the aggregate-first Spark plans are checked against independent joins.
"""

from __future__ import annotations

_CREDITS = """
credits AS (
  SELECT DISTINCT pfw.film_work_id, p.id AS person_id, p.full_name AS person_name, pfw.role AS person_role
  FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
)"""

_GENRE_LISTS = """
genre_lists AS (
  SELECT gfw.film_work_id, list_sort(list(DISTINCT g.name)) AS genres
  FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
  GROUP BY gfw.film_work_id
)"""

_PERSON_LISTS = """
person_lists AS (
  SELECT film_work_id,
         list({'person_id': person_id, 'person_name': person_name, 'person_role': person_role}
              ORDER BY person_id, person_name, person_role NULLS LAST) AS persons
  FROM credits GROUP BY film_work_id
)"""

_ROLE_LISTS = """
role_lists AS (
  SELECT film_work_id,
    list(person_name ORDER BY person_id, person_name) FILTER (WHERE person_role = 'director') AS director,
    list(person_name ORDER BY person_id, person_name) FILTER (WHERE person_role = 'actor') AS actors_names,
    list(person_name ORDER BY person_id, person_name) FILTER (WHERE person_role = 'writer') AS writers_names,
    list({'id': person_id, 'name': person_name} ORDER BY person_id, person_name)
      FILTER (WHERE person_role = 'actor') AS actors,
    list({'id': person_id, 'name': person_name} ORDER BY person_id, person_name)
      FILTER (WHERE person_role = 'writer') AS writers
  FROM credits GROUP BY film_work_id
)"""

_DOCUMENT_COLUMNS = """
  fw.id, fw.rating AS imdb_rating, coalesce(g.genres, []::VARCHAR[]) AS genre, fw.title, fw.description,
  coalesce(r.director, []::VARCHAR[]) AS director,
  coalesce(r.actors_names, []::VARCHAR[]) AS actors_names,
  coalesce(r.writers_names, []::VARCHAR[]) AS writers_names,
  coalesce(r.actors, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS actors,
  coalesce(r.writers, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS writers"""

# Every film's complete document.
FILM_DOCUMENTS_SQL = f"""
WITH {_CREDITS}, {_GENRE_LISTS}, {_ROLE_LISTS}
SELECT {_DOCUMENT_COLUMNS}
FROM film_work fw
LEFT JOIN genre_lists g ON g.film_work_id = fw.id
LEFT JOIN role_lists r ON r.film_work_id = fw.id
"""


def _feed(where: str, stamp: str = "fw.updated_at", extra_cte: str = "", join: str = "",
          empty_genres: str = "[]::VARCHAR[]") -> str:
    ctes = ", ".join(c for c in (_CREDITS, _GENRE_LISTS, _PERSON_LISTS, extra_cte) if c)
    return f"""
WITH {ctes}
SELECT fw.id, fw.rating AS imdb_rating, coalesce(g.genres, {empty_genres}) AS genres, fw.title,
       fw.description,
       coalesce(p.persons, []::STRUCT(person_id VARCHAR, person_name VARCHAR, person_role VARCHAR)[]) AS persons,
       {stamp} AS updated_at
FROM film_work fw {join}
LEFT JOIN genre_lists g ON g.film_work_id = fw.id
LEFT JOIN person_lists p ON p.film_work_id = fw.id
WHERE {where}
"""


# Films whose own row changed after the film feed's default mark, with all genres and credits.
FILM_FEED_SQL = _feed("fw.updated_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'")

# The same rows with [NULL] for films without genres.
FILM_FEED_LITERAL_SQL = _feed("fw.updated_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'",
                              empty_genres="[NULL]::VARCHAR[]")

# Films linked to genres changed after the genre feed's default mark.
GENRE_FEED_SQL = _feed(
    "TRUE", stamp="s.stamp",
    extra_cte="""stamps AS (
  SELECT gfw.film_work_id, max(g.updated_at) AS stamp FROM genre_film_work gfw
  JOIN genre g ON g.id = gfw.genre_id
  WHERE g.updated_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY gfw.film_work_id)""",
    join="JOIN stamps s ON s.film_work_id = fw.id")

# Films crediting people changed after the person feed's default mark.
PERSON_FEED_SQL = _feed(
    "TRUE", stamp="s.stamp",
    extra_cte="""stamps AS (
  SELECT pfw.film_work_id, max(p.updated_at) AS stamp FROM person_film_work pfw
  JOIN person p ON p.id = pfw.person_id
  WHERE p.updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00' GROUP BY pfw.film_work_id)""",
    join="JOIN stamps s ON s.film_work_id = fw.id")

# Film rows stamped strictly after the first-run mark.
CHANGED_SINCE_SQL = "SELECT * FROM film_work WHERE updated_at > TIMESTAMPTZ '2000-01-01 00:00:00+00'"

# Genres and people changed after the default dimension mark.
CHANGED_DIMENSION_SQL = """
SELECT 'genre' AS entity, id, name, updated_at FROM genre WHERE updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
UNION ALL
SELECT 'person', id, full_name, updated_at FROM person WHERE updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
"""

# Films with their credited people; films without credits keep one row of nulls.
JOIN_CREDITS_SQL = """
SELECT fw.id AS film_id, fw.title, c.id AS credit_id, c.person_id, c.full_name, c.role
FROM film_work fw LEFT JOIN (
  SELECT pfw.id, pfw.film_work_id, pfw.person_id, p.full_name, pfw.role
  FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id) c ON c.film_work_id = fw.id
"""

# Films with their genres; films without genres keep one row of nulls.
JOIN_GENRES_SQL = """
SELECT fw.id AS film_id, fw.title, l.genre_id, l.genre_name
FROM film_work fw LEFT JOIN (
  SELECT gfw.film_work_id, gfw.genre_id, g.name AS genre_name
  FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id) l ON l.film_work_id = fw.id
"""

# Distinct genre names per film, sorted.
COLLECT_GENRES_SQL = f"""
WITH {_GENRE_LISTS}
SELECT fw.id AS film_id, coalesce(g.genres, []::VARCHAR[]) AS genres
FROM film_work fw LEFT JOIN genre_lists g ON g.film_work_id = fw.id
"""

# Distinct credit triples per film, sorted with null roles last.
COLLECT_CREDITS_SQL = f"""
WITH {_CREDITS}, {_PERSON_LISTS}
SELECT fw.id AS film_id,
       coalesce(p.persons, []::STRUCT(person_id VARCHAR, person_name VARCHAR, person_role VARCHAR)[]) AS persons
FROM film_work fw LEFT JOIN person_lists p ON p.film_work_id = fw.id
"""

# Films per changed genre count.
FILMS_BY_CHANGED_GENRE_SQL = """
SELECT gfw.film_work_id, count(DISTINCT gfw.genre_id) AS changed_genres
FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
WHERE g.updated_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY gfw.film_work_id
"""

# Films per changed person count.
FILMS_BY_CHANGED_PERSON_SQL = """
SELECT pfw.film_work_id, count(DISTINCT pfw.person_id) AS changed_people
FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
WHERE p.updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00' GROUP BY pfw.film_work_id
"""

# Each film touched by one cycle at the default marks, with its reasons.
AFFECTED_FILMS_SQL = """
WITH touched AS (
  SELECT id, TRUE AS by_film, FALSE AS by_genre, FALSE AS by_person FROM film_work
  WHERE updated_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'
  UNION ALL
  SELECT gfw.film_work_id, FALSE, TRUE, FALSE FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
  WHERE g.updated_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL
  SELECT pfw.film_work_id, FALSE, FALSE, TRUE FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
  WHERE p.updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00')
SELECT id, bool_or(by_film) AS by_film, bool_or(by_genre) AS by_genre, bool_or(by_person) AS by_person
FROM touched GROUP BY id
"""

# Each key's newest saved mark, with the first-run default for the film key.
RESUME_FROM_MARKS_SQL = """
WITH newest AS (SELECT source_key, max(run_id) AS run_id FROM sync_marks GROUP BY source_key),
     marks AS (SELECT DISTINCT n.source_key, n.run_id, s.high_water FROM newest n
               JOIN sync_marks s ON s.source_key = n.source_key AND s.run_id = n.run_id)
SELECT source_key, run_id,
       CASE WHEN high_water IS NULL AND source_key = 'max_fw_upd_at'
            THEN TIMESTAMPTZ '2000-01-01 00:00:00+00' ELSE high_water END AS mark,
       (high_water IS NULL AND source_key = 'max_fw_upd_at') AS defaulted
FROM marks
"""

# Rows per catalogue table.
ROW_COUNT_SQL = """
SELECT 'film_work' AS table_name, count(*) AS rows FROM film_work UNION ALL
SELECT 'genre', count(*) FROM genre UNION ALL
SELECT 'person', count(*) FROM person UNION ALL
SELECT 'genre_film_work', count(*) FROM genre_film_work UNION ALL
SELECT 'person_film_work', count(*) FROM person_film_work
"""

# Credits whose role no document field shows.
UNMAPPED_ROLES_SQL = """
SELECT role, count(*) AS credits, count(DISTINCT film_work_id) AS films FROM person_film_work
WHERE role IS NULL OR role NOT IN ('director', 'actor', 'writer') GROUP BY role
"""

# Films a change to each genre or person would rebuild.
CHANGE_FANOUT_SQL = """
SELECT 'genre' AS entity, g.id, g.name, count(DISTINCT gfw.film_work_id) AS films
FROM genre g LEFT JOIN genre_film_work gfw ON gfw.genre_id = g.id GROUP BY g.id, g.name
UNION ALL
SELECT 'person', p.id, p.full_name, count(DISTINCT pfw.film_work_id)
FROM person p LEFT JOIN person_film_work pfw ON pfw.person_id = p.id GROUP BY p.id, p.full_name
"""

# The first page of films by raw title.
SORT_BY_TITLE_SQL = """
SELECT pos, id, title FROM (
  SELECT row_number() OVER (ORDER BY title, id) AS pos, id, title FROM film_work) WHERE pos <= 20
"""

# Newest changed genre and person time per touched film.
LATEST_CHANGE_PER_FILM_SQL = """
WITH g AS (SELECT gfw.film_work_id, max(ge.updated_at) AS latest_genre_change
           FROM genre_film_work gfw JOIN genre ge ON ge.id = gfw.genre_id
           WHERE ge.updated_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY 1),
     p AS (SELECT pfw.film_work_id, max(pe.updated_at) AS latest_person_change
           FROM person_film_work pfw JOIN person pe ON pe.id = pfw.person_id
           WHERE pe.updated_at > TIMESTAMPTZ '2026-09-01 00:00:00+00' GROUP BY 1)
SELECT coalesce(g.film_work_id, p.film_work_id) AS film_work_id, latest_genre_change, latest_person_change
FROM g FULL JOIN p ON g.film_work_id = p.film_work_id
"""


_MARKS = """
marks AS (
  SELECT k.source_key,
         CASE WHEN k.source_key = 'max_fw_upd_at'
              THEN coalesce(s.high_water, TIMESTAMPTZ '2000-01-01 00:00:00+00') ELSE s.high_water END AS mark
  FROM (SELECT source_key, max(run_id) AS run_id FROM sync_marks GROUP BY source_key) k
  JOIN (SELECT DISTINCT source_key, run_id, high_water FROM sync_marks) s
    ON s.source_key = k.source_key AND s.run_id = k.run_id
)"""

_SELECT_BY_FILM = """
  SELECT id FROM film_work
  WHERE updated_at > coalesce((SELECT mark FROM marks WHERE source_key = 'max_fw_upd_at'),
                              TIMESTAMPTZ '2000-01-01 00:00:00+00')"""
_SELECT_BY_GENRE = """
  SELECT gfw.film_work_id AS id FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
  WHERE g.updated_at > (SELECT mark FROM marks WHERE source_key = 'max_g_upd_at')"""
_SELECT_BY_PERSON = """
  SELECT pfw.film_work_id AS id FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
  WHERE p.updated_at > (SELECT mark FROM marks WHERE source_key = 'max_p_upd_at')"""


def _synced_documents(*selections: str) -> str:
    chosen = "\n  UNION\n".join(selections)
    return f"""
WITH {_CREDITS}, {_GENRE_LISTS}, {_ROLE_LISTS}, {_MARKS},
selected AS ({chosen})
SELECT {_DOCUMENT_COLUMNS}
FROM film_work fw
JOIN (SELECT DISTINCT * FROM selected) s ON s.id = fw.id
LEFT JOIN genre_lists g ON g.film_work_id = fw.id
LEFT JOIN role_lists r ON r.film_work_id = fw.id
"""


# Documents one sync writes, by the saved marks of the feeds it runs.
FILM_CHANGE_SYNC_SQL = _synced_documents(_SELECT_BY_FILM)
GENRE_CHANGE_SYNC_SQL = _synced_documents(_SELECT_BY_GENRE)
PERSON_CHANGE_SYNC_SQL = _synced_documents(_SELECT_BY_PERSON)
SYNC_CYCLE_SQL = _synced_documents(_SELECT_BY_FILM, _SELECT_BY_GENRE, _SELECT_BY_PERSON)


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "full_document_build": FILM_DOCUMENTS_SQL,
        "film_feed": FILM_FEED_SQL,
        "film_feed_literal": FILM_FEED_LITERAL_SQL,
        "genre_feed": GENRE_FEED_SQL,
        "person_feed": PERSON_FEED_SQL,
        "changed_since": CHANGED_SINCE_SQL,
        "changed_dimension": CHANGED_DIMENSION_SQL,
        "join_credits": JOIN_CREDITS_SQL,
        "join_genres": JOIN_GENRES_SQL,
        "collect_genres": COLLECT_GENRES_SQL,
        "collect_credits": COLLECT_CREDITS_SQL,
        "films_by_changed_genre": FILMS_BY_CHANGED_GENRE_SQL,
        "films_by_changed_person": FILMS_BY_CHANGED_PERSON_SQL,
        "affected_films": AFFECTED_FILMS_SQL,
        "resume_from_marks": RESUME_FROM_MARKS_SQL,
        "row_count": ROW_COUNT_SQL,
        "unmapped_roles": UNMAPPED_ROLES_SQL,
        "change_fanout": CHANGE_FANOUT_SQL,
        "sort_by_title": SORT_BY_TITLE_SQL,
        "latest_change_per_film": LATEST_CHANGE_PER_FILM_SQL,
        "film_change_sync": FILM_CHANGE_SYNC_SQL,
        "genre_change_sync": GENRE_CHANGE_SYNC_SQL,
        "person_change_sync": PERSON_CHANGE_SYNC_SQL,
        "sync_cycle": SYNC_CYCLE_SQL,
    }
