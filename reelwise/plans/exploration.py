"""Exploratory analysis jobs for the raw ratings and catalogue. Invalid rows are not filtered out."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.defaults import TOP_K
from reelwise.operators import distributions, quality
from reelwise.operators.histograms import equal_width_histograms, log_width_histograms
from reelwise.sources.tables import read_movies, read_ratings


def _load_rating_counts(
    spark: SparkSession, data_dir: str
) -> distributions.RatingCounts:
    return distributions.RatingCounts(read_ratings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count of each input column and of the year parsed from titles."""
    return quality.input_nulls(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys in the ratings and catalogue, which can distort downstream results."""
    return quality.input_repeats(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue movies that have no ratings."""
    return quality.without_ratings(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def untitled_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated movies that are missing from the catalogue or have a null title."""
    return quality.without_title(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per star value and flag the values labelled as liked."""
    return distributions.star_counts(_load_rating_counts(spark, data_dir))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of the ratings."""
    return distributions.star_summary(_load_rating_counts(spark, data_dir))


def rating_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ratings in the liked and not-liked classes."""
    return distributions.like_balance(_load_rating_counts(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the long-tailed distributions of ratings per user and per movie."""
    return distributions.activity_tails(_load_rating_counts(spark, data_dir))


def approximate_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and activity quartiles to profile very large rating tables cheaply."""
    return distributions.estimated_profile(read_ratings(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and sparsity of the user-movie matrix, over catalogue movies and over rated movies."""
    return distributions.matrix_size(
        _load_rating_counts(spark, data_dir), read_movies(spark, data_dir)
    )


def genre_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue movies and ratings per genre."""
    return distributions.genre_popularity(
        _load_rating_counts(spark, data_dir), read_movies(spark, data_dir)
    )


def genre_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre label, including ``(no genres listed)``."""
    return distributions.label_counts(read_movies(spark, data_dir))


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range and median of release years parsed from titles, plus the count for the 2010s."""
    return distributions.release_years(read_movies(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by the UTC year of their timestamp, grouping invalid timestamps separately."""
    return distributions.yearly_counts(_load_rating_counts(spark, data_dir))


def linear_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of ratings per user, ratings per movie and release years, each with 50 equal-width bins."""
    histogram_inputs = distributions.histogram_inputs(
        _load_rating_counts(spark, data_dir), read_movies(spark, data_dir)
    )
    return equal_width_histograms(histogram_inputs)


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of ratings per user and per movie, with log-spaced bins to show the long tails."""
    return log_width_histograms(
        distributions.histogram_inputs(_load_rating_counts(spark, data_dir))
    )


def most_active_users(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` users by rating count."""
    return distributions.most_active(_load_rating_counts(spark, data_dir), "user", k)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` movies by rating count, with their titles."""
    return distributions.most_rated(
        _load_rating_counts(spark, data_dir), read_movies(spark, data_dir), k
    )


def best_average_movies(
    spark: SparkSession, data_dir: str, k: int = TOP_K, min_ratings: int = 20
) -> DataFrame:
    """Return the top ``k`` movies by mean rating, requiring at least ``min_ratings`` ratings for a reliable mean."""
    return distributions.best_rated(
        _load_rating_counts(spark, data_dir),
        read_movies(spark, data_dir),
        k,
        min_ratings,
    )
