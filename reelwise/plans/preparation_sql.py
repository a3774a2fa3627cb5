"""DuckDB reference queries for the jobs in ``preparation`` that do not need matrix factorization."""

from reelwise.plans.exploration_sql import DUPLICATE_COUNTS
from reelwise.plans.inputs_sql import (
    CATALOG_CTE,
    CELLS_CTES,
    LEVEL_STATISTICS,
    SPLIT_CTES,
    build_feature_ctes,
)

_NUMERIC_FEATURES = (
    "user_avg",
    "user_count",
    "movie_avg",
    "movie_count",
    "interaction",
    "abs_diff",
    "user_sim_score",
    "year",
)

_DISTINCT_GENRES_SQL = "SELECT DISTINCT unnest(genre_names) AS genre FROM catalogue"


def _z_score_sql(feature: str) -> str:
    mean, stddev = (
        f"{agg_func}({feature}) FILTER (split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"coalesce(({feature} - {mean}) / if({stddev} > 1e-9, {stddev}, 1), 0) AS z_{feature}"


TRAINING_FEATURES = f"WITH {build_feature_ctes('split')} FROM features"

MOVIE_FEATURES = f"WITH {CATALOG_CTE} FROM catalogue"

TRAIN_RATING_STATS = f"WITH {SPLIT_CTES} {LEVEL_STATISTICS}"

RATING_MATRIX = f"WITH {CELLS_CTES} FROM cells"

STANDARDIZED_FEATURES = f"""
WITH {build_feature_ctes("split")},
flags AS (
    SELECT genre, avg(list_contains(genre_names, genre)::INTEGER) AS share,
           coalesce(nullif(sqrt(share * (1 - share)), 0), 1) AS divisor
    FROM ({_DISTINCT_GENRES_SQL}), features
    WHERE split = 'train'
    GROUP BY genre
)
SELECT split, user_id, movie_id, {", ".join(map(_z_score_sql, _NUMERIC_FEATURES))},
       [(list_contains(genre_names, g.genre)::INTEGER - g.share) / g.divisor FOR g IN genre_list] AS z_genres
FROM features, (SELECT coalesce(list(flags ORDER BY genre), []) AS genre_list FROM flags)
"""

CANDIDATE_FEATURES = f"""
WITH {build_feature_ctes("score_requests")}
SELECT request_id, user_id, movie_id, n_ratings IS NOT NULL AS seen,
       features.* EXCLUDE (request_id, user_id, movie_id, requested_at)
FROM features LEFT JOIN cells USING (user_id, movie_id)
"""

FEATURE_CORRELATIONS = f"""
WITH {build_feature_ctes("split")},
numbered AS (SELECT row_number() OVER () AS row_id, * FROM features WHERE split = 'train'),
long AS (
    SELECT row_id, unnest({[*_NUMERIC_FEATURES, "liked", "rating"]}) AS name,
           unnest([{", ".join(_NUMERIC_FEATURES)}, liked, rating]) AS value
    FROM numbered
),
changing AS (FROM long QUALIFY max(value) OVER (PARTITION BY name) - min(value) OVER (PARTITION BY name) > 1e-12)
SELECT a.name AS variable_a, b.name AS variable_b, corr(a.value, b.value) AS correlation
FROM changing a JOIN changing b USING (row_id)
GROUP BY ALL
"""

PREPARED_DATA_QUALITY = f"""
WITH {build_feature_ctes("split")},
gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM features)
SELECT (SELECT count(*) FROM features) AS n_prepared,
       (SELECT list_sum(list_value(*COLUMNS(*)))::BIGINT FROM gaps) AS n_null_cells,
       (SELECT 8 + count(*) FROM ({_DISTINCT_GENRES_SQL}))::INTEGER AS n_features,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT sum(n_duplicates)::BIGINT FROM ({DUPLICATE_COUNTS}) WHERE scope = 'row') AS n_duplicates
FROM ratings
"""
