"""Streaming scoring of prediction requests using a saved model and saved feature tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwise.models.serving import Predictors
from reelwise.sources.outputs import AppendTable
from reelwise.streaming.runner import start


def predictions_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of scored requests."""
    schema = "request_id bigint, user_id bigint, movie_id bigint, cold boolean, predicted_rating double"
    return AppendTable(spark, f"{output}/predictions", schema)


def start_request_scoring(
    requests: DataFrame,
    predictors: Predictors,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each request with the named model and appends the prediction."""
    predictions = predictions_table(requests.sparkSession, output)

    def write_predictions(batch: DataFrame, label: str) -> None:
        batch_predictors = replace(
            predictors, tables=predictors.tables.narrowed_to(batch)
        )
        predictions.append(batch_predictors.predict(model, batch), label)

    return start(requests, output, write_predictions, "append", interval)
