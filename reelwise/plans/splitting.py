"""Jobs that split the ratings into train and test sets and audit the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.defaults import FOLDS, MIN_RATINGS_PER_USER, NEGATIVES, SEED
from reelwise.functions.ratings import is_usable, liked
from reelwise.functions.scores import percent, total
from reelwise.operators import splits
from reelwise.operators.candidates import sample_candidates
from reelwise.operators.reshaping import cross_join_all
from reelwise.operators.splits import RATING_COLUMNS
from reelwise.operators.statistics import held_out_ratings, weighted_split
from reelwise.plans.inputs import load_cells, load_split
from reelwise.session import run_concurrently
from reelwise.sources.tables import read_movies, read_ratings
from reelwise.sources.workspace import store


def leave_last_out_split(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS_PER_USER
) -> DataFrame:
    """Hold out each user's most recent rating as test data, so that models train only on their earlier ratings."""
    return splits.leave_last_out(read_ratings(spark, data_dir), min_ratings).select(
        "split", *RATING_COLUMNS
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split the valid ratings into 80% train and 20% test, reproducibly for a given seed."""
    ratings = splits.number_duplicate_ratings(read_ratings(spark, data_dir))
    return splits.random_split(ratings, seed=seed).select("split", *RATING_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Combine the train and test ratings and randomly split them 80/20, stratified by ``liked``."""
    return splits.stratified_split(load_split(spark, data_dir), seed=seed).select(
        "split", *RATING_COLUMNS, "liked"
    )


def cross_validation_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign train rows to unshuffled folds: contiguous for rating regression, stratified for classification."""
    train = splits.train_rows(
        splits.leave_last_out(read_ratings(spark, data_dir))
    ).withColumn("liked", liked())
    return splits.with_folds(train, folds).select(
        *RATING_COLUMNS, "liked", "fold", "stratified_fold"
    )


def sampled_candidates(
    spark: SparkSession, data_dir: str, negatives: int = NEGATIVES, seed: int = SEED
) -> DataFrame:
    """Build ranking test sets: each user's liked held-out movie plus sampled unseen movies (99 by default)."""
    liked_held_out = held_out_ratings(read_ratings(spark, data_dir)).filter(
        liked() == 1
    )
    targets, seen = run_concurrently(
        spark,
        lambda: store(liked_held_out, "targets"),
        lambda: load_cells(spark, data_dir),
    )
    return sample_candidates(
        targets, seen, read_movies(spark, data_dir), negatives, seed
    )


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("n_rows")))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of ``liked`` for train, test and both combined."""
    split_filters = {
        "train": F.col("split") == "train",
        "test": F.col("split") == "test",
        "total": F.lit(True),
    }
    class_stats = [
        F.struct(
            F.lit(name).alias("split"),
            F.lit(label).alias("liked"),
            _count_rows_where(in_split & (liked() == label)).alias("n_rows"),
            percent(
                _count_rows_where(in_split & (liked() == label)),
                _count_rows_where(in_split),
            ).alias("percent"),
        )
        for name, in_split in split_filters.items()
        for label in (0, 1)
    ]
    return (
        weighted_split(read_ratings(spark, data_dir))
        .agg(F.array(*class_stats).alias("cells"))
        .select(F.inline("cells"))
    )


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the temporal split: dropped rows, split sizes, and test rows with cold-start or already seen movies."""
    ratings = read_ratings(spark, data_dir)
    train, test = F.col("train"), F.col("test")
    split_counts = (
        weighted_split(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            *(
                _count_rows_where(F.col("split") == name).alias(name)
                for name in ("train", "test")
            )
        )
        .groupBy("movie_id")
        .agg(
            total(train).alias("train"),
            total(test).alias("test"),
            total(F.when(train > 0, test)).alias("seen"),
        )
        .agg(
            total(train).alias("n_train"),
            total(test).alias("n_test"),
            F.count_if(train > 0).alias("n_train_movies"),
            total(F.when(train == 0, test)).alias("n_cold_test"),
            total("seen").alias("n_seen_test"),
        )
    )
    input_counts = ratings.agg(
        F.count("*").alias("n_input"), F.count_if(~is_usable()).alias("n_unusable")
    )
    return cross_join_all(split_counts, input_counts).select(
        "n_input",
        "n_unusable",
        (
            F.col("n_input") - F.col("n_unusable") - F.col("n_train") - F.col("n_test")
        ).alias("n_lone"),
        "n_train",
        "n_test",
        F.try_divide("n_train", "n_input").alias("train_share"),
        F.col("n_test").alias("n_users"),
        "n_train_movies",
        "n_cold_test",
        "n_seen_test",
    )
