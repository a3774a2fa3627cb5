"""Counts and means of training ratings per user-movie pair, user and movie, and derived popularity scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.defaults import LIKED_THRESHOLD, MAX_STARS
from reelwise.functions.ratings import is_usable, liked, recency_key
from reelwise.functions.scores import bayesian_average
from reelwise.operators.splits import RATING_COLUMNS

# Schema of a single rating nested in a user's row.
RATING_STRUCT = "struct<ts: bigint, movie_id: bigint, rating: double>"


def aggregate_user_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate each user's usable ratings into ``n_ratings``, ``rating_sum`` and the ``latest`` rating.

    Supports both batch and streaming DataFrames.
    """
    return (
        ratings.filter(is_usable())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.max(recency_key()).alias("latest"),
        )
    )


def held_out_ratings(ratings: DataFrame) -> DataFrame:
    """Return the test rows of the leave-last-out split, for jobs that do not need individual training rows."""
    return (
        aggregate_user_ratings(ratings)
        .filter(F.col("n_ratings") > 1)
        .select("user_id", "latest.*")
    )


def weighted_split(ratings: DataFrame) -> DataFrame:
    """Return the leave-last-out split as rows weighted by ``n_rows``, for jobs that only need additive aggregates.

    Every usable rating is added to train with weight +1, and each user's latest is retracted with weight -1. This
    gives the same sums as the row-level split without a join against the ratings.
    """
    latest = aggregate_user_ratings(ratings).select("user_id", "latest.*", "n_ratings")
    weights = F.create_map(
        F.lit("train"), F.lit(-1), F.lit("test"), (F.col("n_ratings") > 1).cast("int")
    )
    adjustments = latest.select(
        F.explode(weights).alias("split", "n_rows"), *RATING_COLUMNS
    )
    train = ratings.filter(is_usable()).withColumns(
        {"split": F.lit("train"), "n_rows": F.lit(1)}
    )
    return adjustments.unionByName(train.select(*adjustments.columns))


def sum_row_counts(weighted: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``n_rows`` by the keys, dropping groups whose weights cancel out."""
    return (
        weighted.groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
    )


def mean_rating() -> Column:
    """Return an aggregate expression for the mean ``rating`` weighted by ``n_rows``; null if there are no rows."""
    return F.try_divide(F.sum(F.col("rating") * F.col("n_rows")), F.sum("n_rows"))


def rating_cells(train: DataFrame) -> DataFrame:
    """Build the sparse user-by-movie matrix, with ``n_ratings`` and ``mean_rating`` for every rated pair.

    Rows are weighted by ``n_rows`` if that column exists, and count once otherwise.
    """
    weighted = (
        train if "n_rows" in train.columns else train.withColumn("n_rows", F.lit(1))
    )
    cells = weighted.groupBy("user_id", "movie_id").agg(
        F.sum("n_rows").alias("n_ratings"), mean_rating().alias("mean_rating")
    )
    return cells.filter(F.col("n_ratings") > 0)


def global_mean(cells: DataFrame) -> float | None:
    """Return the mean of all ratings aggregated in ``cells``, or None if there are none."""
    return cells.agg(
        F.try_divide(
            F.sum(F.col("mean_rating") * F.col("n_ratings")), F.sum("n_ratings")
        )
    ).first()[0]


def side_statistics(train: DataFrame, side: str) -> DataFrame:
    """Compute ``<side>_avg`` and ``<side>_count`` per id, where ``side`` is ``user`` or ``movie``."""
    return train.groupBy(f"{side}_id").agg(
        F.avg("rating").alias(f"{side}_avg"), F.count("*").alias(f"{side}_count")
    )


def level_totals(train: DataFrame) -> DataFrame:
    """Aggregate weighted rows into ``n_ratings`` and ``rating_sum`` per ``level`` (user or movie) and ``id``."""
    ids_by_level = F.create_map(
        F.lit("user"), F.col("user_id"), F.lit("movie"), F.col("movie_id")
    )
    return (
        train.select(F.explode(ids_by_level).alias("level", "id"), "rating", "n_rows")
        .groupBy("level", "id")
        .agg(
            F.sum("n_rows").alias("n_ratings"),
            F.sum(F.col("rating") * F.col("n_rows")).alias("rating_sum"),
        )
    )


def level_statistics(totals: DataFrame) -> DataFrame:
    """Compute counts and means from ``level_totals``, adding a grand total row with level ``all``."""
    rated = totals.filter(F.col("n_ratings") > 0).select(
        "level", "id", "n_ratings", "rating_sum"
    )
    is_user_level = F.col("level") == "user"
    overall = rated.agg(
        F.coalesce(F.sum(F.when(is_user_level, F.col("n_ratings"))), F.lit(0)).alias(
            "n_ratings"
        ),
        F.sum(F.when(is_user_level, F.col("rating_sum"))).alias("rating_sum"),
    ).withColumns({"level": F.lit("all"), "id": F.lit(0)})
    return rated.unionByName(overall).select(
        "level",
        "id",
        "n_ratings",
        F.try_divide("rating_sum", "n_ratings").alias("avg_rating"),
    )


def popularity(
    rating_counts: DataFrame,
    catalog: DataFrame | None = None,
    threshold: float = LIKED_THRESHOLD,
) -> DataFrame:
    """Compute popularity for every movie that is rated or in ``catalog``, from counts by split, movie and rating.

    Both scores are Bayesian averages: ``rating_score`` shrinks a movie's mean toward the mean training rating, and
    ``like_score`` toward the fraction of liked training ratings, scaled to stars.
    """
    train = rating_counts.withColumn(
        "n_rows", F.when(F.col("split") == "train", F.col("n_rows")).otherwise(0)
    )
    liked_fraction = F.try_divide(
        F.sum(liked(threshold) * F.col("n_rows")), F.sum("n_rows")
    )
    rating_prior = train.agg(mean_rating()).scalar()
    like_prior = train.agg(MAX_STARS * liked_fraction).scalar()
    if catalog is not None:
        train = train.unionByName(
            catalog.select("movie_id", F.lit(0).alias("n_rows")),
            allowMissingColumns=True,
        )
    totals = train.groupBy("movie_id").agg(
        F.sum("n_rows").alias("movie_count"),
        F.coalesce(F.sum(F.col("rating") * F.col("n_rows")), F.lit(0.0)).alias(
            "rating_sum"
        ),
    )
    rating_sum = F.col("rating_sum")
    count = F.col("movie_count")
    return totals.select(
        "movie_id",
        "movie_count",
        F.coalesce(F.try_divide(rating_sum, count), rating_prior).alias("movie_avg"),
        bayesian_average(rating_sum, count, rating_prior).alias("rating_score"),
        bayesian_average(rating_sum, count, like_prior).alias("like_score"),
    )
