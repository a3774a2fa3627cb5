"""Schemas and readers for the input tables.

A data folder contains each table as ``<name>.parquet``, either a single file or a folder of files. Ratings and
movies may be ``<name>.csv`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import filesystem

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_feed": "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
    "ranked_lists": "list_id bigint, ranker string, user_id bigint, movie_ids array<bigint>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder, preferring Parquet and falling back to CSV."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if filesystem.exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
    if filesystem.exists(spark, csv_path):
        return read_csv(spark, csv_path, SCHEMAS[name])
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read UTF-8 CSV files with a header row. Columns are matched by position, ignoring the header names.

    A malformed line fails the read. Use the ingestion jobs for files that may contain malformed lines.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=True,
        escape='"',
        mode="FAILFAST",
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings: ``user_id``, ``movie_id``, ``rating`` in stars and ``ts`` in Unix epoch seconds."""
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue: ``movie_id``, ``title`` and pipe-delimited ``genres``."""
    return read_table(spark, data_dir, "movies")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_folder(spark, f"{data_dir}/{name}.parquet"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file source requires a folder or a glob, so match a single file using a glob with one alternative.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
