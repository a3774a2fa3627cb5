"""Helpers for building input folders and comparing results."""

import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", tz="UTC")
_RATING_FIELDS = [
    ("user_id", _ID),
    ("movie_id", _ID),
    ("rating", pa.float64()),
    ("ts", _ID),
]
_LINE_FIELDS = [("line_id", _ID), ("file_name", _TEXT), ("line_text", _TEXT)]
COLUMNS = {
    "ratings": _RATING_FIELDS,
    "movies": [("movie_id", _ID), ("title", _TEXT), ("genres", _TEXT)],
    "rating_lines": _LINE_FIELDS,
    "movie_lines": _LINE_FIELDS,
    "rating_feed": [("event_id", _ID), *_RATING_FIELDS, ("received_at", _TIME)],
    "score_requests": [
        ("request_id", _ID),
        ("user_id", _ID),
        ("movie_id", _ID),
        ("requested_at", _TIME),
    ],
    "ranked_lists": [
        ("list_id", _ID),
        ("ranker", _TEXT),
        ("user_id", _ID),
        ("movie_ids", pa.list_(_ID)),
    ],
}


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows of one input table to a Parquet file."""
    schema = pa.schema(COLUMNS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    # Parquet statistics ignore NaN, so a reader relying on them could skip a filter that should drop NaN rows.
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, write_statistics=False)


def create_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a folder and return its path. Unspecified tables are written empty."""
    for name in COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(statement, data_dir).to_pandas()


def feature_matrix(pdf: pd.DataFrame, features) -> np.ndarray:
    """Build the model input matrix from numeric features and multi-hot encoded genres."""
    genre_flags = [
        [genre in names for names in pdf["genre_names"]] for genre in features.genres
    ]
    return np.column_stack([pdf[list(features.numeric)].to_numpy(float), *genre_flags])


def standardize_matrices(train: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Standardize each matrix with the mean and standard deviation of ``train``. Constant features become 0."""
    std = np.where(np.ptp(train, axis=0) > 1e-12, train.std(axis=0), np.inf)
    return [(matrix - train.mean(axis=0)) / std for matrix in (train, *others)]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def rmse(predicted: Sequence[float], actual: Sequence[float]) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            list(row.values()), list(expected_row.values()), tolerance
        ), f"{row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[Mapping]:
    sort_fields = sorted(table.schema, key=lambda field: "double" in str(field.type))
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[field.name]) for field in sort_fields],
    )


def _sort_key(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_sort_key, value))
    return repr(round(value, 6) + 0.0 if isinstance(value, float) else value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def shuffle_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle data file in a local session, keyed by file name."""
    sizes = {}
    for folder in (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    ):
        for file in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes
