"""DuckDB reference queries for the jobs in ``splitting`` that do not use random sampling."""

from reelwise.plans.inputs_sql import SPLIT_CTES, VALID_RATING_PREDICATE

LEAVE_LAST_OUT_SPLIT = f"WITH {SPLIT_CTES} SELECT * EXCLUDE (liked) FROM split"

CROSS_VALIDATION_FOLDS = f"""
WITH {SPLIT_CTES}
SELECT * EXCLUDE (split, place),
       (ntile(3) OVER (ORDER BY place) - 1)::INTEGER AS fold,
       (ntile(3) OVER (PARTITION BY liked ORDER BY place) - 1)::INTEGER AS stratified_fold
FROM (SELECT *, row_number() OVER (ORDER BY user_id, ts, movie_id, rating) AS place FROM train)
"""

CLASS_BALANCE_BY_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT part AS split, label AS liked, count(rating) AS n_rows,
       100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY part), 0) AS percent
FROM (SELECT part, unnest([0, 1]) AS label FROM unnest(['train', 'test', 'total']) parts (part))
LEFT JOIN split s ON part IN (s.split, 'total') AND label = s.liked
GROUP BY part, label
"""

SPLIT_COVERAGE = f"""
WITH {SPLIT_CTES}
SELECT (SELECT count(*) FROM ratings) AS n_input,
       (SELECT count(*) FROM ratings WHERE ({VALID_RATING_PREDICATE}) IS NOT TRUE) AS n_unusable,
       (SELECT count(*) FROM (SELECT 1 FROM ratings WHERE {VALID_RATING_PREDICATE} GROUP BY user_id HAVING count(*) = 1)) AS n_lone,
       count(*) AS n_train,
       (SELECT count(*) FROM test) AS n_test,
       count(*) / (SELECT nullif(count(*), 0) FROM ratings) AS train_share,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_train_movies,
       (SELECT count(*) FROM test ANTI JOIN train USING (movie_id)) AS n_cold_test,
       (SELECT count(*) FROM test SEMI JOIN train USING (user_id, movie_id)) AS n_seen_test
FROM train
"""
