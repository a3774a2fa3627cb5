"""DuckDB reference queries for the results of the jobs in ``streams`` after all input is processed."""

from reelwise.plans.inputs_sql import VALID_RATING_PREDICATE, build_split_ctes

_EVENTS_CTE = "events AS (SELECT DISTINCT * FROM rating_feed)"

STREAM_RATING_INGEST = f"""
WITH {_EVENTS_CTE}
SELECT event_id, user_id, movie_id, rating, ts, make_timestamp(epoch_us(received_at))::DATE AS received_date,
       CASE WHEN (rating BETWEEN 0.5 AND 5) IS NOT TRUE THEN 'bad_rating'
            WHEN ts IS NULL THEN 'no_time'
            WHEN ts < floor(epoch(received_at)) - 86400 THEN 'late'
            ELSE 'ok' END AS status
FROM events
"""

STREAM_MOVIE_POPULARITY = f"""
WITH {_EVENTS_CTE}, used AS (FROM events WHERE {VALID_RATING_PREDICATE})
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating,
       (sum(rating) + 10 * (SELECT avg(rating) FROM used)) / (count(*) + 10) AS score
FROM used LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
"""

STREAM_USER_HOLDOUT = f"""
WITH {_EVENTS_CTE}, {build_split_ctes("events")}
SELECT user_id, test.movie_id AS test_movie_id, test.rating AS test_rating, test.ts AS test_ts,
       count(*) AS user_count, avg(train.rating) AS user_avg
FROM test JOIN train USING (user_id)
GROUP BY ALL
"""
