"""DuckDB reference queries for the popularity and neighbour jobs in ``collaborative``."""

from reelwise.plans.inputs_sql import NEIGHBOURS_CTES, POPULARITY_CTE, SPLIT_CTES

POPULARITY_SCORES = f"WITH {SPLIT_CTES}, {POPULARITY_CTE} FROM popularity"

USER_NEIGHBOURS = f"WITH {NEIGHBOURS_CTES} FROM neighbours"

NEIGHBOUR_SCORES = f"WITH {NEIGHBOURS_CTES} FROM votes"

REQUEST_NEIGHBOUR_SCORES = f"""
WITH {NEIGHBOURS_CTES},
by_everyone AS (
    SELECT request_id, count(*) AS n, sum(similarity * mean_rating) / sum(similarity) AS score
    FROM score_requests r
    JOIN cells c ON c.movie_id = r.movie_id
    JOIN similarities s ON s.user_id = r.user_id AND s.neighbour_id = c.user_id
    GROUP BY request_id
)
SELECT request_id, user_id, movie_id, coalesce(n, 0) AS n_raters, score AS all_users_score,
       user_sim_score AS top10_score
FROM score_requests LEFT JOIN by_everyone USING (request_id) LEFT JOIN votes USING (user_id, movie_id)
"""
