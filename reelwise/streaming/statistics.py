"""Movie popularity and each user's held-out rating, updated incrementally from the live rating feed.

Both are streaming aggregations with one state row per key, and each micro-batch upserts the keys it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.defaults import MIN_RATINGS_PER_USER
from reelwise.functions.ratings import is_usable
from reelwise.functions.scores import bayesian_average
from reelwise.operators.statistics import RATING_STRUCT, aggregate_user_ratings
from reelwise.sources.outputs import KeyedTable
from reelwise.streaming.runner import deduplicate_events, start


def _movie_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/movies",
        "movie_id bigint, n_ratings bigint, rating_sum double",
        ["movie_id"],
    )


def _user_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        f"user_id bigint, n_ratings bigint, rating_sum double, latest {RATING_STRUCT}"
    )
    return KeyedTable(spark, f"{output}/users", schema, ["user_id"])


def start_movie_popularity(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the count and sum of valid ratings per movie."""
    events = deduplicate_events(feed.filter(is_usable()))
    totals = events.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    return start(
        totals,
        output,
        _movie_totals_table(feed.sparkSession, output).upsert,
        "update",
        interval,
    )


def current_popularity(movies: DataFrame, output: str) -> DataFrame:
    """Return each rated movie's current ``title``, ``n_ratings``, ``avg_rating`` and Bayesian ``score``.

    Every event changes the global mean and therefore every score, so scores are computed on read.
    """
    totals = _movie_totals_table(movies.sparkSession, output).read()
    rating_sum = F.col("rating_sum")
    n_ratings = F.col("n_ratings")
    global_mean = totals.agg(F.sum(rating_sum) / F.sum(n_ratings)).scalar()
    return totals.join(movies, "movie_id", "left").select(
        "movie_id",
        "title",
        "n_ratings",
        (rating_sum / n_ratings).alias("avg_rating"),
        bayesian_average(rating_sum, n_ratings, global_mean).alias("score"),
    )


def start_user_holdout(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the count, sum and latest of each user's valid ratings."""
    totals = aggregate_user_ratings(deduplicate_events(feed.filter(is_usable())))
    return start(
        totals,
        output,
        _user_totals_table(feed.sparkSession, output).upsert,
        "update",
        interval,
    )


def current_holdout(spark: SparkSession, output: str) -> DataFrame:
    """Return the current held-out rating and the count and mean of the rest, for each user with enough ratings."""
    n_train = F.col("n_ratings") - 1
    return (
        _user_totals_table(spark, output)
        .read()
        .filter(F.col("n_ratings") >= MIN_RATINGS_PER_USER)
        .select(
            "user_id",
            *(
                F.col(f"latest.{name}").alias(f"test_{name}")
                for name in ("movie_id", "rating", "ts")
            ),
            n_train.alias("user_count"),
            ((F.col("rating_sum") - F.col("latest.rating")) / n_train).alias(
                "user_avg"
            ),
        )
    )
