"""DuckDB reference queries for the summary metrics returned by the jobs in ``reports``."""

from reelwise.plans import exploration_sql as sections

DATA_REPORT = f"""
SELECT sizes.* EXCLUDE (rated_sparsity), rating_mean, rating_median, rating_std,
       100 * n_liked / nullif(n_ratings, 0) AS liked_percent, n_liked / nullif(n_ratings - n_liked, 0) AS liked_ratio,
       releases.*, first_date, last_date
FROM ({sections.MATRIX_SPARSITY}) sizes,
     ({sections.RATING_SUMMARY}),
     (SELECT count(*) AS n_liked FROM ratings WHERE rating >= 4 AND NOT isnan(rating)),
     ({sections.RELEASE_YEAR_SUMMARY}) releases,
     (SELECT min(first_date) AS first_date, max(last_date) AS last_date FROM ({sections.RATINGS_BY_YEAR}))
"""

QUICK_DATA_REPORT = f"""
SELECT n_ratings, n_listed_movies AS n_movie_rows,
       (SELECT sum(n_null)::BIGINT FROM ({sections.COLUMN_PROFILE}) WHERE column_name <> 'year') AS n_null_cells,
       n_ratings - (SELECT count(DISTINCT (user_id, movie_id)) FROM ratings) AS n_repeated_pairs,
       rating_min, rating_q1, rating_median, rating_q3, rating_max, rated_sparsity AS sparsity,
       (SELECT count(*) FROM ({sections.GENRE_LABEL_COUNTS})) AS n_genre_labels, n_merged, n_untitled
FROM ({sections.MATRIX_SPARSITY}),
     ({sections.RATING_SUMMARY}),
     (SELECT count(*) AS n_merged, count(*) - count(title) AS n_untitled FROM ratings LEFT JOIN movies USING (movie_id))
"""
