"""DuckDB reference queries for the jobs in ``evaluation`` that involve no model fitting or sampling."""

from reelwise.plans.inputs_sql import NEIGHBOURS_CTES, POPULARITY_CTE, SPLIT_CTES

_LIST_METRICS_CTES = """
relevant AS (
    SELECT user_id, movie_id, max(rating) AS relevance,
           row_number() OVER (PARTITION BY user_id ORDER BY max(rating) DESC) AS place
    FROM rating_feed
    WHERE rating BETWEEN 4 AND 5
    GROUP BY user_id, movie_id
),
cuts AS (SELECT *, unnest([5, 10, 20]) AS k FROM ranked_lists),
ideal AS (
    SELECT list_id, k, count(*) AS n,
           sum((2 ^ relevance - 1) / log2(place + 1)) FILTER (place <= k) AS graded,
           sum(1 / log2(place + 1)) FILTER (place <= k) AS plain
    FROM cuts JOIN relevant USING (user_id)
    GROUP BY ALL
),
hits AS (
    SELECT list_id, k, i, relevance, row_number() OVER (PARTITION BY list_id, k ORDER BY i) AS so_far
    FROM (SELECT list_id, k, user_id, unnest(movie_ids) AS movie_id, generate_subscripts(movie_ids, 1) AS i FROM cuts)
    JOIN relevant USING (user_id, movie_id)
    WHERE i <= k
),
found AS (
    SELECT list_id, k, count(*) AS n, sum(so_far / i) AS precisions,
           sum((2 ^ relevance - 1) / log2(i + 1)) AS graded, sum(1 / log2(i + 1)) AS plain
    FROM hits
    GROUP BY ALL
),
judged AS (
    SELECT list_id, ranker, k, coalesce(ideal.n, 0) AS n_relevant,
           coalesce(found.n / k, 0) AS hit_share, coalesce(found.n / ideal.n, 0) AS recall,
           (found.n IS NOT NULL)::DOUBLE AS hit, coalesce(precisions / least(ideal.n, k), 0) AS ap,
           coalesce(found.graded / ideal.graded, 0) AS ndcg, coalesce(found.plain / ideal.plain, 0) AS binary_ndcg
    FROM cuts LEFT JOIN ideal USING (list_id, k) LEFT JOIN found USING (list_id, k)
)"""

RANKED_LIST_METRICS = f"""
WITH {_LIST_METRICS_CTES}
SELECT list_id, n_relevant, hit_share AS precision_at_10, recall AS recall_at_10, hit AS hit_at_10, ap AS ap_at_10,
       ndcg AS ndcg_at_10, binary_ndcg AS binary_ndcg_at_10
FROM judged
WHERE k = 10
"""

RANKER_COMPARISON = f"""
WITH {_LIST_METRICS_CTES}
SELECT ranker, k, count(*) AS n_lists, count(*) FILTER (n_relevant > 0) AS n_evaluated,
       sum(hit_share) / greatest(n_evaluated, 1) AS precision_at_k,
       sum(recall) / greatest(n_evaluated, 1) AS recall_at_k,
       sum(hit) / greatest(n_evaluated, 1) AS hit_at_k,
       sum(ap) / greatest(n_evaluated, 1) AS map_at_k,
       sum(ndcg) / greatest(n_evaluated, 1) AS ndcg_at_k
FROM judged
GROUP BY ranker, k
"""

BASELINE_RANKING_FULL_CATALOG = f"""
WITH {NEIGHBOURS_CTES}, {POPULARITY_CTE},
scorers AS (SELECT ['like_score', 'rating_score', 'movie_count', 'user_sim_score'] AS names),
scored AS (
    SELECT user_id, movie_id, target, unnest(names) AS scorer,
           unnest([like_score, rating_score, movie_count, coalesce(user_sim_score, mean_stars)]) AS score
    FROM (SELECT user_id, movies.movie_id, test.movie_id AS target FROM test, movies WHERE liked = 1)
    JOIN popularity USING (movie_id)
    LEFT JOIN votes USING (user_id, movie_id)
    ANTI JOIN cells USING (user_id, movie_id), overall, scorers
),
hits AS (
    SELECT scorer, row_number() OVER (PARTITION BY scorer, user_id ORDER BY round(score, 9) DESC, movie_id) AS place
    FROM scored
    QUALIFY place <= 10 AND movie_id = target
)
SELECT scorer, n_users, count(place) / 10 / greatest(n_users, 1) AS precision_at_10,
       count(place) / greatest(n_users, 1) AS recall_at_10,
       coalesce(sum(1 / log2(place + 1)) / n_users, 0) AS ndcg_at_10,
       count(place) / greatest(n_users, 1) AS hit_at_10,
       coalesce(sum(1 / place) / n_users, 0) AS map_at_10
FROM (SELECT unnest(names) AS scorer, (SELECT count(*) FROM test WHERE liked = 1) AS n_users FROM scorers)
LEFT JOIN hits USING (scorer)
GROUP BY scorer, n_users
"""

_POPULARITY_CTES = f"""{SPLIT_CTES}, {POPULARITY_CTE},
scored AS (SELECT split, liked, like_score AS score FROM split JOIN popularity USING (movie_id)),
steps AS (
    SELECT split, round(score, 9) AS threshold, sum(liked) AS likes, sum(1 - liked) AS dislikes,
           row_number() OVER from_top AS point,
           sum(likes) OVER from_top::BIGINT AS tp, sum(dislikes) OVER from_top::BIGINT AS fp
    FROM scored
    GROUP BY split, threshold
    WINDOW from_top AS (PARTITION BY split ORDER BY threshold DESC)
)"""

POPULARITY_LIKE_METRICS = f"""
WITH {_POPULARITY_CTES},
guesses AS (
    SELECT *, (score - min(score) OVER own) / (max(score) OVER own - min(score) OVER own + 1e-9) > 0.5 AS guess
    FROM scored
    WINDOW own AS (PARTITION BY split)
),
areas AS (SELECT split, sum(dislikes * (tp - likes / 2)) / nullif(max(tp) * max(fp), 0) AS auc FROM steps GROUP BY ALL)
SELECT split, count(*) AS n_rows,
       count(*) FILTER (guess AND liked = 1) AS tp, count(*) FILTER (guess AND liked = 0) AS fp,
       count(*) FILTER (NOT guess AND liked = 1) AS fn, count(*) FILTER (NOT guess AND liked = 0) AS tn,
       (tp + tn) / n_rows AS accuracy, tp / greatest(tp + fp, 1) AS like_precision,
       tp / greatest(tp + fn, 1) AS like_recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, auc
FROM guesses JOIN areas USING (split)
GROUP BY split, auc
"""

POPULARITY_ROC_CURVE = f"""
WITH {_POPULARITY_CTES}
SELECT *, tp / nullif(max(tp) OVER own, 0) AS tpr, fp / nullif(max(fp) OVER own, 0) AS fpr
FROM (SELECT split, point, threshold, tp, fp FROM steps UNION SELECT split, 0, NULL, 0, 0 FROM steps)
WINDOW own AS (PARTITION BY split)
"""

BASELINE_RATING_ERRORS = f"""
WITH {NEIGHBOURS_CTES}, {POPULARITY_CTE},
predicted AS (
    SELECT split, rating, unnest(['global_mean', 'popularity', 'neighbours']) AS predictor,
           unnest([mean_stars, rating_score, coalesce(user_sim_score, mean_stars)]) - rating AS miss
    FROM split JOIN popularity USING (movie_id) LEFT JOIN votes USING (user_id, movie_id), overall
)
SELECT predictor, split, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       round(1 - avg(miss * miss) / nullif(var_pop(rating), 0), 9) AS r2
FROM predicted
GROUP BY ALL
"""
