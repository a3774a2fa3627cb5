"""Shared SQL fragments for the DuckDB reference queries that define the expected output of the jobs.

The queries are in the ``_sql`` module next to each job module, and the tests compare their results with the
jobs' output. They expect one view per input table and are written for clarity on small data, not for scale.
"""

VALID_RATING_PREDICATE = "ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"

TITLE_YEAR = (
    r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[\t-\r\x85\pZ]*$', 1) AS INTEGER)"
)

GENRE_LABELS = "list_sort(list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '')))"

GENRE_NAMES = f"list_filter({GENRE_LABELS}, lambda g: g <> '(no genres listed)')"


def build_split_ctes(ratings_table: str) -> str:
    """Build the ``split``, ``train``, ``test`` and ``overall`` CTEs over a ratings table."""
    return f"""
split AS (
    SELECT if(row_number() OVER newest_first = 1, 'test', 'train') AS split,
           user_id, movie_id, rating, ts, (rating >= 4)::INTEGER AS liked
    FROM {ratings_table}
    WHERE {VALID_RATING_PREDICATE}
    WINDOW newest_first AS (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
),
train AS (FROM split WHERE split = 'train'),
test AS (FROM split WHERE split = 'test'),
overall AS (SELECT avg(rating) AS mean_stars, 5 * avg(liked) AS like_stars FROM train)"""


SPLIT_CTES = build_split_ctes("ratings")

CELLS_CTES = f"""{SPLIT_CTES},
cells AS (SELECT user_id, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL)"""

LEVEL_STATISTICS = """
SELECT 'user' AS level, user_id AS id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM train GROUP BY user_id
UNION ALL SELECT 'movie', movie_id, count(*), avg(rating) FROM train GROUP BY movie_id
UNION ALL SELECT 'all', 0, count(*), avg(rating) FROM train
"""

POPULARITY_CTE = """
popularity AS (
    SELECT movie_id, count(rating) AS movie_count, coalesce(avg(rating), mean_stars) AS movie_avg,
           (coalesce(sum(rating), 0) + 10 * mean_stars) / (count(rating) + 10) AS rating_score,
           (coalesce(sum(rating), 0) + 10 * like_stars) / (count(rating) + 10) AS like_score
    FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM split) LEFT JOIN train USING (movie_id), overall
    GROUP BY movie_id, mean_stars, like_stars
)"""

NEIGHBOURS_CTES = f"""{CELLS_CTES},
weights AS (
    SELECT *, mean_rating / sqrt(sum(mean_rating * mean_rating) OVER (PARTITION BY user_id)) AS weight FROM cells
),
similarities AS (
    SELECT a.user_id, b.user_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY ALL
),
neighbours AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank,
           neighbour_id, similarity
    FROM similarities
    QUALIFY rank <= 10
),
votes AS (
    SELECT n.user_id, movie_id, count(*)::INTEGER AS n_neighbours,
           sum(similarity * mean_rating) / sum(similarity) AS user_sim_score
    FROM neighbours n JOIN cells c ON c.user_id = n.neighbour_id
    GROUP BY ALL
)"""

CATALOG_CTE = f"""
catalogue AS (
    SELECT movie_id, title, title_year, coalesce(title_year, median(title_year) OVER ())::DOUBLE AS year, genre_names
    FROM (SELECT *, {TITLE_YEAR} AS title_year, {GENRE_NAMES} AS genre_names FROM movies)
)"""


def build_feature_ctes(pairs_table: str) -> str:
    """Build CTEs ending in ``features``, which adds feature columns to a table of user-movie pairs."""
    return f"""{NEIGHBOURS_CTES}, {CATALOG_CTE},
features AS (
    SELECT p.*,
           coalesce(u.mean, mean_stars) AS user_avg, coalesce(u.n, 0) AS user_count,
           coalesce(m.mean, mean_stars) AS movie_avg, coalesce(m.n, 0) AS movie_count,
           user_avg * movie_avg AS interaction, user_avg - movie_avg AS diff, abs(diff) AS abs_diff,
           coalesce(v.user_sim_score, mean_stars) AS user_sim_score,
           coalesce(c.year, (SELECT median(year) FROM catalogue)) AS year,
           coalesce(c.genre_names, []) AS genre_names
    FROM {pairs_table} p
    LEFT JOIN (SELECT user_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY ALL) u USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY ALL) m USING (movie_id)
    LEFT JOIN votes v USING (user_id, movie_id)
    LEFT JOIN catalogue c USING (movie_id), overall
)"""
