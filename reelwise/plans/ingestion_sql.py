"""DuckDB reference queries for the jobs in ``ingestion``."""

from reelwise.plans.inputs_sql import (
    LEVEL_STATISTICS,
    VALID_RATING_PREDICATE,
    build_split_ctes,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_DIGITS_PATTERN = "'[0-9]{1,18}'"


def _build_csv_fields_ctes(lines_table: str, header: str) -> str:
    """Build CTEs ending in ``fields``: one row per CSV data line, with a ``well_formed`` flag and value list ``f``."""
    n_fields = len(header.split(","))
    pattern = "^" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + "$"
    return rf"""
texts AS (SELECT *, regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS text FROM {lines_table}),
fields AS (
    SELECT line_id, file_name, regexp_matches(text, '{pattern}') AS well_formed,
           [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN [{", ".join(f"regexp_extract(text, '{pattern}', {i + 1})" for i in range(n_fields))}]] AS f
    FROM texts
    WHERE text NOT IN ('', '{header}')
)"""


_PARSED_MOVIES_CTES = f"""{_build_csv_fields_ctes("movie_lines", "movieId,title,genres")},
parsed AS (
    SELECT line_id, file_name,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN regexp_full_match(f[1], {_DIGITS_PATTERN}) THEN 'ok'
                ELSE 'bad_id' END AS status,
           if(status = 'ok', TRY_CAST(f[1] AS BIGINT), NULL) AS movie_id,
           if(status = 'ok', f[2], NULL) AS title,
           if(status = 'ok', f[3], NULL) AS genres
    FROM fields
)"""

INGEST_RATING_FILES = rf"""
WITH {_build_csv_fields_ctes("rating_lines", "userId,movieId,rating,timestamp")}
SELECT line_id, file_name,
       CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN (regexp_full_match(f[1], {_DIGITS_PATTERN}) AND regexp_full_match(f[2], {_DIGITS_PATTERN})) IS NOT TRUE THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') THEN 'bad_rating'
            WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[4], {_DIGITS_PATTERN}) THEN 'bad_time'
            ELSE 'ok' END AS status,
       if(status = 'ok', TRY_CAST(f[1] AS BIGINT), NULL) AS user_id,
       if(status = 'ok', TRY_CAST(f[2] AS BIGINT), NULL) AS movie_id,
       if(status = 'ok', TRY_CAST(f[3] AS DOUBLE), NULL) AS rating,
       if(status = 'ok', TRY_CAST(f[4] AS BIGINT), NULL) AS ts
FROM fields
"""

INGEST_CATALOG_FILES = f"WITH {_PARSED_MOVIES_CTES} FROM parsed"

MERGE_RATING_FEED = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (FROM ratings UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM rating_feed)
WHERE {VALID_RATING_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1
"""

MERGE_CATALOG_UPDATES = f"""
WITH {_PARSED_MOVIES_CTES},
updates AS (FROM parsed WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT u.movie_id, u.title, u.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN u.title IS DISTINCT FROM m.title OR u.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'kept' END AS outcome
FROM updates u LEFT JOIN movies m ON u.movie_id = m.movie_id
UNION ALL SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN updates USING (movie_id)
"""

REFRESH_RATING_STATS = f"""
WITH everything AS (FROM ratings UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (received_at) FROM rating_feed),
{build_split_ctes("everything")}
{LEVEL_STATISTICS}
"""
