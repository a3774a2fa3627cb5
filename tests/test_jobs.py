"""End-to-end job tests, from the input folder to results and published tables."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from reelwise.operators.features import NUMERIC_FEATURES, FeatureSet
from reelwise.plans import (
    exploration,
    exploration_sql,
    preparation_sql,
)
from reelwise.sources.outputs import get_published_folder
from tests.support import feature_matrix, run_sql_to_pandas, standardize_matrices


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    """Create a data folder from the small dataset with ratings and movies in CSV format."""
    folder = tmp_path_factory.mktemp("csv")
    for name in ("ratings", "movies"):
        pyarrow.csv.write_csv(
            pq.read_table(f"{small_dir}/{name}.parquet"), folder / f"{name}.csv"
        )
    pq.write_table(
        pq.read_table(f"{small_dir}/score_requests.parquet"),
        folder / "score_requests.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def rows(small_dir):
    return run_sql_to_pandas(preparation_sql.TRAINING_FEATURES, small_dir).sort_values(
        ["user_id", "ts", "movie_id", "rating"]
    )


@pytest.fixture(scope="module")
def features(small_dir):
    genres = sorted(
        run_sql_to_pandas(exploration_sql.GENRE_SUPPLY_AND_DEMAND, small_dir).genre
    )
    return FeatureSet(NUMERIC_FEATURES, tuple(genres)).without("nmf_score")


def table(spark, output_dir: str, name: str) -> pd.DataFrame:
    return spark.read.parquet(
        f"{get_published_folder(spark, output_dir)}/{name}"
    ).toPandas()


def read_csv_table(spark, output_dir: str, name: str) -> pd.DataFrame:
    parts = map(
        pd.read_csv, Path(get_published_folder(spark, output_dir), name).glob("*.csv")
    )
    return pd.concat(part for part in parts if len(part))


def least_squares(
    train: pd.DataFrame, test: pd.DataFrame, features: FeatureSet, alpha: float = 0.0
) -> tuple:
    """Fit least squares on ``train`` and return the predictions and per-feature contributions for ``test``."""
    x_train, x_test = standardize_matrices(
        feature_matrix(train, features), feature_matrix(test, features)
    )
    weights = np.linalg.pinv(
        x_train.T @ x_train + alpha * np.eye(x_train.shape[1]), 1e-12
    ) @ (train.rating @ x_train)
    return x_test @ weights + train.rating.mean(), x_test * weights


def test_approximate_profile_is_close_to_exact_profile(spark, medium_dir, empty_dir):
    estimates = dict(exploration.approximate_data_profile(spark, medium_dir).collect())
    ratings = run_sql_to_pandas("FROM ratings", medium_dir)
    assert estimates["pairs"] == pytest.approx(
        len(ratings.drop_duplicates(["user_id", "movie_id"])), rel=0.02
    )
    for entity in ("user", "movie"):
        counts = ratings[f"{entity}_id"].value_counts()
        assert estimates[f"{entity}s"] == len(counts)
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            estimate = estimates[f"{entity}_{name}"]
            assert (counts < estimate).mean() <= quantile + 0.01 and (
                counts <= estimate
            ).mean() >= quantile - 0.01
    empty_profile = dict(
        exploration.approximate_data_profile(spark, empty_dir).collect()
    )
    assert empty_profile == dict.fromkeys(estimates) | {
        "users": 0,
        "movies": 0,
        "pairs": 0,
    }
