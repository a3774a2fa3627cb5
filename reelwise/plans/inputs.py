"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.defaults import COMPONENTS, LIKED_THRESHOLD
from reelwise.functions.ratings import liked
from reelwise.operators.dataset import Dataset
from reelwise.operators.features import FeatureTables
from reelwise.operators.splits import leave_last_out, train_rows
from reelwise.operators.statistics import rating_cells, sum_row_counts, weighted_split
from reelwise.sources.outputs import list_commits
from reelwise.sources.tables import read_movies, read_ratings, read_table
from reelwise.sources.workspace import discard, store, temporary_tables

REQUEST_COLUMNS = ("request_id", "user_id", "movie_id")


def load_split(
    spark: SparkSession, data_dir: str, liked_threshold: float = LIKED_THRESHOLD
) -> DataFrame:
    """Materialize the leave-last-out split with the ``liked`` label."""
    with temporary_tables() as keep:
        split = leave_last_out(read_ratings(spark, data_dir))
        return keep(store(split.withColumn("liked", liked(liked_threshold)), "split"))


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cells of the user-movie rating matrix for the training split."""
    return store(
        rating_cells(train_rows(weighted_split(read_ratings(spark, data_dir)))), "cells"
    )


def load_movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize row counts per split, movie and rating, which suffice for popularity scores and metrics."""
    return store(
        sum_row_counts(
            weighted_split(read_ratings(spark, data_dir)), "split", "movie_id", "rating"
        ),
        "movie-tally",
    )


def load_feature_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    factorized: bool = False,
    liked_threshold: float = LIKED_THRESHOLD,
) -> tuple[DataFrame, FeatureTables]:
    """Return the split and the feature tables fitted on its training rows, optionally with matrix factorization."""
    split = load_split(spark, data_dir, liked_threshold)
    components = COMPONENTS if factorized else 0
    return split, FeatureTables.fit(
        train_rows(split), read_movies(spark, data_dir), components=components
    )


def load_serving_tables(
    spark: SparkSession, data_dir: str, *, factorized: bool = False
) -> FeatureTables:
    """Fit feature tables for jobs that featurize pairs outside the split, discarding the split once it is read."""
    split = load_split(spark, data_dir)
    components = COMPONENTS if factorized else 0
    movies = read_movies(spark, data_dir)
    return FeatureTables.fit(
        train_rows(split),
        movies,
        components=components,
        when_read=lambda: discard(split),
    )


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    factorized: bool = False,
    liked_threshold: float | None = None,
) -> Dataset:
    """Load labelled feature rows, optionally with the matrix factorization score.

    If ``data_dir`` is the output directory of a preparation job, its rows are reused. Otherwise they are built
    from the raw tables with default parameters. If given, ``liked_threshold`` overrides the preparation's threshold.
    """
    if list_commits(spark, data_dir, last=1):
        dataset = Dataset.load(spark, data_dir)
        if factorized and not dataset.tables.factors:
            raise ValueError(
                f"This job needs the factorization, which the preparation in {data_dir} lacks."
            )
        dataset = dataset if factorized else dataset.without_factors()
    else:
        ratings = read_ratings(spark, data_dir)
        movies = read_movies(spark, data_dir)
        dataset = Dataset.from_ratings(
            ratings, movies, components=COMPONENTS if factorized else 0
        )
    return dataset if liked_threshold is None else dataset.relabelled(liked_threshold)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user-movie pairs requested for scoring."""
    return read_table(spark, data_dir, "score_requests").select(*REQUEST_COLUMNS)
