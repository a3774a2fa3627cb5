"""DuckDB reference queries for the jobs in ``exploration``."""

from reelwise.plans.inputs_sql import GENRE_LABELS, GENRE_NAMES, TITLE_YEAR

_CLEAN_RATINGS_CTE = "clean AS (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM ratings)"

_ACTIVITY_CTE = """
activity AS (
    SELECT 'user' AS side, count(*) AS n FROM ratings GROUP BY user_id
    UNION ALL SELECT 'movie', count(*) FROM ratings GROUP BY movie_id
)"""

COLUMN_PROFILE = f"""
WITH {_CLEAN_RATINGS_CTE},
counted (table_name, column_name, data_type, n_rows, n_filled) AS (
    SELECT 'ratings', 'user_id', 'bigint', count(*), count(user_id) FROM clean
    UNION ALL SELECT 'ratings', 'movie_id', 'bigint', count(*), count(movie_id) FROM clean
    UNION ALL SELECT 'ratings', 'rating', 'double', count(*), count(rating) FROM clean
    UNION ALL SELECT 'ratings', 'ts', 'bigint', count(*), count(ts) FROM clean
    UNION ALL SELECT 'movies', 'movie_id', 'bigint', count(*), count(movie_id) FROM movies
    UNION ALL SELECT 'movies', 'title', 'string', count(*), count(title) FROM movies
    UNION ALL SELECT 'movies', 'genres', 'string', count(*), count(genres) FROM movies
    UNION ALL SELECT 'movies', 'year', 'int', count(*), count({TITLE_YEAR}) FROM movies
)
SELECT * EXCLUDE (n_filled), n_rows - n_filled AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_percent FROM counted
"""

DUPLICATE_COUNTS = f"""
WITH {_CLEAN_RATINGS_CTE},
counted (table_name, scope, n_rows, n_distinct) AS (
    SELECT 'ratings', 'row', count(*), count(DISTINCT (user_id, movie_id, rating, ts)) FROM clean
    UNION ALL SELECT 'ratings', 'key', count(*), count(DISTINCT (user_id, movie_id)) FROM clean
    UNION ALL SELECT 'movies', 'row', count(*), count(DISTINCT (movie_id, title, genres)) FROM movies
    UNION ALL SELECT 'movies', 'key', count(*), count(DISTINCT movie_id) FROM movies
)
SELECT table_name, scope, n_rows, n_rows - n_distinct AS n_duplicates FROM counted
"""

UNRATED_MOVIES = (
    "SELECT movie_id, title, genres FROM movies ANTI JOIN ratings USING (movie_id)"
)

UNTITLED_RATED_MOVIES = """
SELECT r.movie_id, m.movie_id IS NOT NULL AS listed, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE title IS NULL
GROUP BY ALL
"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_ratings, 100 * count(*) / sum(count(*)) OVER () AS percent, (rating >= 4)::INTEGER AS liked
FROM ratings
WHERE NOT isnan(rating)
GROUP BY rating
"""

RATING_SUMMARY = """
SELECT avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std,
       min(rating) AS rating_min, max(rating) AS rating_max, quantile_cont(rating, 0.25) AS rating_q1,
       median(rating) AS rating_median, quantile_cont(rating, 0.75) AS rating_q3
FROM ratings
WHERE NOT isnan(rating)
"""

RATING_CLASS_BALANCE = f"""
WITH {_CLEAN_RATINGS_CTE}
SELECT liked, count(user_id) AS n_ratings, 100 * n_ratings / nullif(sum(n_ratings) OVER (), 0) AS percent
FROM (VALUES (0), (1)) classes (liked) LEFT JOIN clean ON liked = if(rating >= 4, 1, 0)
GROUP BY liked
"""

ACTIVITY_SUMMARY = f"""
WITH {_ACTIVITY_CTE}
SELECT side, count(n) AS n_ids, avg(n) AS mean_count, stddev_samp(n) AS std_count, min(n) AS min_count,
       quantile_cont(n, 0.25) AS q1_count, median(n) AS median_count, quantile_cont(n, 0.75) AS q3_count,
       max(n) AS max_count, count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n < 10) AS n_under_10,
       count(*) FILTER (n < 20) AS n_under_20, count(*) FILTER (n >= 100) AS n_100_plus,
       100 * n_single / nullif(n_ids, 0) AS single_percent, 100 * n_under_10 / nullif(n_ids, 0) AS under_10_percent
FROM (VALUES ('user'), ('movie')) sides (side) LEFT JOIN activity USING (side)
GROUP BY side
"""

MATRIX_SPARSITY = f"""
SELECT *, n_ratings / nullif(n_users, 0) AS ratings_per_user,
       1 - n_ratings / nullif(n_users * n_listed_movies, 0) AS sparsity,
       1 - n_ratings / nullif(n_users * n_rated_movies, 0) AS rated_sparsity
FROM (
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_rated_movies,
           (SELECT count(*) FROM movies) AS n_listed_movies,
           (SELECT count(*) FROM ({UNRATED_MOVIES})) AS n_unrated_movies
    FROM ratings
)
"""

GENRE_SUPPLY_AND_DEMAND = f"""
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(user_id) AS n_ratings
FROM (SELECT movie_id, unnest({GENRE_NAMES}) AS genre FROM movies) LEFT JOIN ratings USING (movie_id)
GROUP BY genre
"""

GENRE_LABEL_COUNTS = f"""
SELECT label, count(*) AS n_movies FROM (SELECT unnest({GENRE_LABELS}) AS label FROM movies) GROUP BY label
"""

RELEASE_YEAR_SUMMARY = f"""
SELECT count(year) AS n_dated, min(year) AS year_min, median(year) AS year_median, max(year) AS year_max,
       count(*) FILTER (year BETWEEN 2010 AND 2019) AS n_2010s
FROM (SELECT {TITLE_YEAR} AS year FROM movies)
"""

RATINGS_BY_YEAR = """
SELECT year(day)::INTEGER AS rating_year, count(*) AS n_ratings, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT CASE WHEN ts >= epoch(DATE '1678-01-01') AND ts < epoch(DATE '2262-01-01')
                THEN make_timestamp(ts * 1000000)::DATE END AS day
    FROM ratings
)
GROUP BY ALL
"""

LINEAR_HISTOGRAMS = f"""
WITH {_ACTIVITY_CTE},
points AS (
    SELECT 'ratings_per_' || side AS subject, n FROM activity
    UNION ALL SELECT 'release_year', {TITLE_YEAR} AS n FROM movies WHERE n IS NOT NULL
),
bins AS (
    SELECT subject, unnest(range(50))::INTEGER AS bin,
           min(n) - (min(n) = max(n))::INTEGER / 2 AS low, max(n) + (min(n) = max(n))::INTEGER / 2 AS high
    FROM points
    GROUP BY subject
)
SELECT subject, bin, low + bin * (high - low) / 50 AS lower_edge, low + (bin + 1) * (high - low) / 50 AS upper_edge,
       count(*) FILTER (bin = least(49, floor(50 * (n - low) / (high - low)))) AS n_values
FROM bins JOIN points USING (subject)
GROUP BY subject, bin, low, high
"""

LOG_HISTOGRAMS = f"""
WITH {_ACTIVITY_CTE},
bins AS (SELECT side, unnest(range(39))::INTEGER AS bin, max(n) + 1 AS top FROM activity GROUP BY side)
SELECT 'ratings_per_' || side AS subject, bin, top ^ (bin / 39) AS lower_edge, top ^ ((bin + 1) / 39) AS upper_edge,
       count(*) FILTER (bin = floor(round(39 * ln(n) / ln(top), 11))) AS n_values
FROM bins JOIN activity USING (side)
GROUP BY side, bin, top
"""

MOST_ACTIVE_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS rank, user_id, count(*) AS n_ratings
FROM ratings
GROUP BY user_id
QUALIFY rank <= 10
"""

MOST_RATED_MOVIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INTEGER AS rank, movie_id, title, count(*) AS n_ratings
FROM ratings LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
QUALIFY rank <= 10
"""

BEST_AVERAGE_MOVIES = """
SELECT row_number() OVER (ORDER BY avg(rating) DESC, count(*) DESC, movie_id)::INTEGER AS rank,
       movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ratings LEFT JOIN movies USING (movie_id)
WHERE NOT isnan(rating)
GROUP BY movie_id, title
HAVING count(*) >= 20
QUALIFY rank <= 10
"""
