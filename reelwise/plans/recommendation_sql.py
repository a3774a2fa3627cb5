"""DuckDB reference queries for the jobs in ``recommendation`` that do not fit a model."""

from reelwise.plans.inputs_sql import CELLS_CTES, NEIGHBOURS_CTES, POPULARITY_CTE

POPULARITY_RECOMMENDATIONS = f"""
WITH {CELLS_CTES}, {POPULARITY_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(rating_score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, title, rating_score AS score
FROM (SELECT user_id, movies.* FROM test, movies)
JOIN popularity USING (movie_id)
ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {NEIGHBOURS_CTES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(user_sim_score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, title, user_sim_score
FROM votes JOIN movies USING (movie_id) ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10
"""
