"""Distributions of the raw ratings by rating value, user, movie, genre and year. Invalid rows are included."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.movies import genre_labels, genre_names, title_year
from reelwise.functions.ratings import liked, rating_date
from reelwise.functions.scores import percent, total
from reelwise.operators.catalog import with_titles
from reelwise.operators.ordering import exact_quantiles, top
from reelwise.operators.reshaping import (
    unpivot_metrics,
    union_with_label,
    cross_join_all,
)
from reelwise.sources.workspace import store

SIDES = ("user", "movie")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_GROUPING_COLUMNS = ("user_id", "movie_id", "rating", "date")


@dataclass(frozen=True)
class RatingCounts:
    """Rating counts by ``user_id``, ``movie_id``, ``rating`` or ``date``, from which the distributions are derived."""

    ratings: DataFrame
    stored: DataFrame | None = None

    @classmethod
    def shared(cls, ratings: DataFrame) -> "RatingCounts":
        """Materialize all four aggregations in a single scan, so that report sections can reuse them."""
        rows = _with_date_and_stars(ratings)
        key = F.coalesce(
            *(F.when(F.grouping(name) == 0, name) for name in _GROUPING_COLUMNS)
        ).alias("key")
        counts = rows.groupingSets(
            [[name] for name in _GROUPING_COLUMNS], *_GROUPING_COLUMNS
        ).agg(key, *_rating_aggregates())
        return cls(ratings, store(counts, "rating-counts"))

    def by(self, key: str) -> DataFrame:
        """Return ``n_ratings``, ``n_given`` (excluding null and NaN ratings) and ``avg_rating`` grouped by ``key``."""
        if self.stored is None:
            return (
                _with_date_and_stars(self.ratings)
                .groupBy(key)
                .agg(*_rating_aggregates())
            )
        return self.stored.filter(F.col("key") == key).select(
            key, "n_ratings", "n_given", "avg_rating"
        )


def _with_date_and_stars(ratings: DataFrame) -> DataFrame:
    return ratings.withColumns(
        {"date": rating_date(), "stars": F.nanvl("rating", F.lit(None))}
    )


def _rating_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_ratings"),
        F.count("stars").alias("n_given"),
        F.avg("stars").alias("avg_rating"),
    ]


def activity(counts: RatingCounts, side: str) -> DataFrame:
    """Return ``n_ratings`` per ``user`` or per ``movie``."""
    return counts.by(f"{side}_id").select(f"{side}_id", "n_ratings")


def _non_null_rating_counts(counts: RatingCounts) -> DataFrame:
    return counts.by("rating").dropna(subset="rating").select("rating", "n_ratings")


def star_counts(counts: RatingCounts) -> DataFrame:
    """Return ``n_ratings``, the ``percent`` of all non-null ratings, and the ``liked`` flag per rating value."""
    value_counts = _non_null_rating_counts(counts)
    percentage = percent(
        F.col("n_ratings"), value_counts.agg(F.sum("n_ratings")).scalar()
    )
    return value_counts.withColumns({"percent": percentage, "liked": liked()})


def star_summary(counts: RatingCounts) -> DataFrame:
    """Return one row with the mean, sample standard deviation, min, max and exact quartiles of non-null ratings."""
    value_counts = store(_non_null_rating_counts(counts), "star-counts")
    rating = F.col("rating")
    n = F.col("n_ratings")
    mean = F.lit(value_counts.agg(F.sum(rating * n) / F.sum(n)).first()[0]).cast(
        "double"
    )
    stddev = F.sqrt(F.try_divide(F.sum(n * (rating - mean) ** 2), F.sum(n) - 1))
    stats = {"mean": mean, "std": stddev, "min": F.min(rating), "max": F.max(rating)}
    quartiles = {
        f"rating_{name}": probability for name, probability in QUARTILES.items()
    }
    return cross_join_all(
        value_counts.agg(
            *(stat.alias(f"rating_{name}") for name, stat in stats.items())
        ),
        exact_quantiles(value_counts, "rating", "n_ratings", quartiles),
    )


def like_balance(counts: RatingCounts) -> DataFrame:
    """Return the class balance: ``n_ratings`` and ``percent`` for liked rows and for all other rows."""
    class_counts = F.array(
        *(total(F.when(liked() == label, F.col("n_ratings"))) for label in (0, 1))
    )
    return (
        counts.by("rating")
        .agg(class_counts.alias("counts"), total("n_ratings").alias("all"))
        .select(F.posexplode("counts").alias("liked", "n_ratings"), "all")
        .select(
            "liked",
            "n_ratings",
            percent(F.col("n_ratings"), F.col("all")).alias("percent"),
        )
    )


def activity_tails(counts: RatingCounts) -> DataFrame:
    """Return summary statistics for the number of ratings per user and per movie.

    Exact quartiles need one counter per distinct count, and ``n`` rows produce at most about ``sqrt(2 n)`` of those.
    """
    n, n_ids = F.col("n_ratings"), F.count("*")
    tail_conditions = {
        "single": n == 1,
        "under_10": n < 10,
        "under_20": n < 20,
        "100_plus": n >= 100,
    }
    aggregates = [
        n_ids.alias("n_ids"),
        F.avg(n).alias("mean_count"),
        F.stddev_samp(n).alias("std_count"),
        F.min(n).alias("min_count"),
        *(
            F.percentile(n, list(QUARTILES.values()))[i].alias(f"{name}_count")
            for i, name in enumerate(QUARTILES)
        ),
        F.max(n).alias("max_count"),
        *(
            F.count_if(condition).alias(f"n_{name}")
            for name, condition in tail_conditions.items()
        ),
        *(
            percent(F.count_if(tail_conditions[name]), n_ids).alias(f"{name}_percent")
            for name in ("single", "under_10")
        ),
    ]
    return union_with_label(
        {side: activity(counts, side).agg(*aggregates) for side in SIDES}, "side"
    )


def estimated_profile(ratings: DataFrame) -> DataFrame:
    """Return distinct counts and activity quartiles as ``metric`` and ``estimate`` rows, using fixed-size sketches.

    The distinct user-movie pair count is accurate to about 1%; an exact count would shuffle nearly every row.
    """
    distinct_pairs = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("user_id", "movie_id"), 16)
    )
    quartiles = F.percentile_approx("n_ratings", list(QUARTILES.values()), 2_000)
    activity_stats = [
        activity(RatingCounts(ratings), side).agg(
            F.count("*").alias(f"{side}s"),
            *(quartiles[i].alias(f"{side}_{name}") for i, name in enumerate(QUARTILES)),
        )
        for side in SIDES
    ]
    return unpivot_metrics(
        cross_join_all(ratings.agg(distinct_pairs.alias("pairs")), *activity_stats),
        "estimate",
    )


def matrix_size(counts: RatingCounts, movies: DataFrame) -> DataFrame:
    """Return one row with the rating, user and movie counts and the sparsity of the user-movie matrix.

    ``sparsity`` is computed over all catalogue movies, and ``rated_sparsity`` over rated movies.
    """
    user_stats = activity(counts, "user").agg(
        total("n_ratings").alias("n_ratings"), F.count("*").alias("n_users")
    )
    all_movies = activity(counts, "movie").join(
        movies.select("movie_id", F.lit(1).alias("listed")), "movie_id", "full"
    )
    movie_stats = all_movies.agg(
        F.count("n_ratings").alias("n_rated_movies"),
        F.count("listed").alias("n_listed_movies"),
        F.count_if(F.col("n_ratings").isNull()).alias("n_unrated_movies"),
    )
    ratings_per_user = F.try_divide("n_ratings", "n_users")
    return cross_join_all(user_stats, movie_stats).withColumns(
        {
            "ratings_per_user": ratings_per_user,
            "sparsity": 1 - F.try_divide(ratings_per_user, "n_listed_movies"),
            "rated_sparsity": 1 - F.try_divide(ratings_per_user, "n_rated_movies"),
        }
    )


def genre_popularity(counts: RatingCounts, movies: DataFrame) -> DataFrame:
    """Return ``n_movies`` and their total ``n_ratings`` per ``genre``."""
    return (
        movies.join(activity(counts, "movie"), "movie_id", "left")
        .select(F.explode(genre_names()).alias("genre"), "n_ratings")
        .groupBy("genre")
        .agg(F.count("*").alias("n_movies"), total("n_ratings").alias("n_ratings"))
    )


def label_counts(movies: DataFrame) -> DataFrame:
    """Return ``n_movies`` per genre ``label``, including the label for movies without a genre."""
    return (
        movies.select(F.explode(genre_labels()).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_movies"))
    )


def release_years(movies: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the release years parsed from titles."""
    year = F.col("year")
    return movies.select(title_year().alias("year")).agg(
        F.count(year).alias("n_dated"),
        F.min(year).alias("year_min"),
        F.median(year).alias("year_median"),
        F.max(year).alias("year_max"),
        F.count_if(year.between(2010, 2019)).alias("n_2010s"),
    )


def yearly_counts(counts: RatingCounts) -> DataFrame:
    """Return ``n_ratings`` and the first and last date per ``rating_year``. Invalid timestamps get a null year."""
    return (
        counts.by("date")
        .groupBy(F.year("date").alias("rating_year"))
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def most_active(counts: RatingCounts, side: str, k: int) -> DataFrame:
    """Return the ``k`` users or movies with the most ratings."""
    key = f"{side}_id"
    return top(activity(counts, side), [F.desc("n_ratings"), key], k).select(
        "rank", key, "n_ratings"
    )


def most_rated(counts: RatingCounts, movies: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` movies with the most ratings, with their titles."""
    return with_titles(most_active(counts, "movie", k), movies).select(
        "rank", "movie_id", "title", "n_ratings"
    )


def best_rated(
    counts: RatingCounts, movies: DataFrame, k: int, min_ratings: int = 20
) -> DataFrame:
    """Return the top ``k`` movies by mean rating, with titles, among those with at least ``min_ratings`` ratings."""
    movie_stats = counts.by("movie_id").select(
        "movie_id", "avg_rating", F.col("n_given").alias("n_ratings")
    )
    eligible_movies = movie_stats.filter(F.col("n_ratings") >= max(min_ratings, 1))
    top_movies = top(
        eligible_movies, [F.desc("avg_rating"), F.desc("n_ratings"), "movie_id"], k
    )
    return with_titles(top_movies, movies).select(
        "rank", "movie_id", "title", "avg_rating", "n_ratings"
    )


def histogram_inputs(
    counts: RatingCounts, movies: DataFrame | None = None
) -> Mapping[str, DataFrame]:
    """Return each histogram's input as an integer ``value`` column, including release years if ``movies`` is given."""
    count = F.col("n_ratings").alias("value")
    inputs = {
        f"ratings_per_{side}": activity(counts, side).select(count) for side in SIDES
    }
    if movies is not None:
        inputs["release_year"] = movies.select(title_year().alias("value")).dropna()
    return inputs
