"""Jobs that run a streaming query over all available input and return its output table.

Rerunning a job with the same ``output`` resumes from its checkpoint. To keep a query running, call its
``start_`` function in ``reelwise.streaming`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.serving import Predictors
from reelwise.plans.prediction import rating_predictor
from reelwise.sources.outputs import list_commits, resolve_output_folder, publishing
from reelwise.sources.tables import read_movies, stream_table
from reelwise.sources.workspace import temporary_tables
from reelwise.streaming import ingest, scoring, statistics


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the rating feed: deduplicate events, flag late ones and quarantine invalid ones."""
    output = resolve_output_folder(spark, output)
    ingest.start_rating_ingest(
        stream_table(spark, data_dir, "rating_feed", files_per_batch), output
    ).awaitTermination()
    return (
        ingest.accepted_events(spark, output)
        .read()
        .unionByName(ingest.quarantined_events(spark, output).read())
    )


def stream_movie_popularity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and Bayesian average from the rating feed."""
    output = resolve_output_folder(spark, output)
    feed = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    statistics.start_movie_popularity(feed, output).awaitTermination()
    return statistics.current_popularity(read_movies(spark, data_dir), output)


def stream_user_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each user's latest rating in the feed as the holdout, with statistics for their remaining ratings."""
    output = resolve_output_folder(spark, output)
    feed = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    statistics.start_user_holdout(feed, output).awaitTermination()
    return statistics.current_holdout(spark, output)


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the stream of prediction requests with a linear model that is fitted and saved on the first run."""
    output = resolve_output_folder(spark, output)
    model_path = f"{output}/predictor"
    if not list_commits(spark, model_path):
        with temporary_tables(), publishing(spark, model_path) as folder:
            rating_predictor(spark, data_dir, "linear").save(folder)
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    scoring.start_request_scoring(
        requests, Predictors.load(spark, model_path), "linear", output
    ).awaitTermination()
    return scoring.predictions_table(spark, output).read()
