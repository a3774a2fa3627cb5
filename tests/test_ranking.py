"""Tests for recommendations and ranking metrics against a brute-force ranking of all user-movie pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from reelwise.models.base import SuppliedModel
from reelwise.models.registry import MODELS_BY_TASK, fit_models
from reelwise.operators import catalog_search, neighbour_ranking
from reelwise.operators.catalog_search import Tiling
from reelwise.operators.factorization import Factors
from reelwise.session import create_small_df
from tests.support import feature_matrix

PAIR_KEY = ["user_id", "movie_id"]
SMALL_TILES = Tiling(seeds=8, users=7, movies=9)


@pytest.fixture(scope="module")
def models(odd_dataset):
    class RecencyClassifier:
        def predict_proba(self, pdf):
            probability = (
                pdf["year"] - 1900 + 10 * pdf["genre_Drama"] * pdf["user_sim_score"]
            ) / 200
            return np.column_stack([1 - probability, probability])

    fast_params = {
        "boosted_trees": {"trees": 12, "rate": 0.3},
        "mlp": {"max_epochs": 12, "rate": 0.01},
    }
    fitted = fit_models(
        odd_dataset.train,
        odd_dataset.features,
        "classification",
        MODELS_BY_TASK["classification"],
        fast_params,
    )
    return fitted | {
        "supplied": SuppliedModel(odd_dataset.features, RecencyClassifier())
    }


@pytest.fixture(scope="module")
def every_pair(spark, odd_dataset, models):
    """Cross join training users with all known movies, adding features, ``seen`` and a score column per model."""
    tables = odd_dataset.tables
    movies_df = (
        tables.movies.select("movie_id")
        .union(odd_dataset.test.select("movie_id"))
        .distinct()
    )
    pairs = (
        tables.users.select("user_id")
        .toPandas()
        .merge(movies_df.toPandas(), how="cross")
    )
    pdf = tables.describe(spark.createDataFrame(pairs)).toPandas()
    pdf["seen"] = pdf.merge(
        tables.cells.toPandas(), on=PAIR_KEY, how="left"
    ).n_ratings.notna()
    return pdf.assign(
        **{
            name: model.predict(feature_matrix(pdf, model.features))
            for name, model in models.items()
        }
    )


def rank_candidates(candidates: pd.DataFrame, score_col: str) -> pd.DataFrame:
    pdf = candidates.assign(
        score=candidates[score_col], order=-candidates[score_col].round(9)
    )
    pdf = pdf.sort_values(["order", "movie_id"])
    return pdf.assign(rank=pdf.groupby("user_id").cumcount() + 1)[
        ["user_id", "rank", "movie_id", "score"]
    ]


def top(candidates: pd.DataFrame, score_col: str, k: int) -> pa.Table:
    return pa.Table.from_pandas(
        rank_candidates(candidates, score_col).query("rank <= @k"), preserve_index=False
    )


@pytest.fixture
def all_giants(monkeypatch):
    """Treat every neighbour as a hot key ("giant") regardless of data size, and search two of them separately."""
    monkeypatch.setattr(neighbour_ranking, "_GIANT_VOTES_PER_CELL", 0)
    monkeypatch.setattr(neighbour_ranking, "_MAX_SEPARATE_GIANTS", 2)


def test_hot_neighbour_votes_are_not_duplicated_per_user(shuffling_spark, all_giants):
    hot_neighbours = range(1_000, 1_030)
    users = range(90)
    ratings = [
        (rater, movie, 0.5 + (rater + movie) % 10 / 2)
        for rater in hot_neighbours
        for movie in range(40)
    ]
    ratings += [(user, user % 40, 3.0) for user in users]
    cells_df = create_small_df(
        shuffling_spark, ratings, "user_id bigint, movie_id bigint, mean_rating double"
    )
    edges = [(user, 1, hot_neighbours[user % 30], 0.5) for user in users]
    neighbours_df = create_small_df(
        shuffling_spark,
        edges,
        "user_id bigint, rank int, neighbour_id bigint, similarity double",
    )
    hot_group, regular_group = neighbour_ranking.vote_groups(
        neighbours_df.select("user_id"), neighbours_df, cells_df
    )
    assert (
        hot_group.users.count(),
        hot_group.shared.count(),
        hot_group.own.count(),
        regular_group.own.count(),
    ) == (90, 30 * 40, 0, 0)

    def get_expected_position(user):
        scores = dict.fromkeys(range(45), 2.5) | {
            movie: r
            for rater, movie, r in ratings
            if rater == hot_neighbours[user % 30]
        }
        unseen = sorted(
            scores.keys() - {user % 40}, key=lambda movie: (-scores[movie], movie)
        )
        return unseen.index(user % 40 + 5) + 1

    targets_df = create_small_df(
        shuffling_spark,
        [(user, user % 40 + 5) for user in users],
        "user_id bigint, movie_id bigint",
    )
    catalog_df = shuffling_spark.range(45).toDF("movie_id")
    actual_df = neighbour_ranking.positions_by_neighbours(
        targets_df, neighbours_df, cells_df, catalog_df, 2.5
    )
    assert dict(actual_df.collect()) == {
        user: get_expected_position(user) for user in users
    }


@pytest.fixture
def pairs_scored(monkeypatch):
    """Return a list that records the number of user-movie pairs in the tiles of each search."""
    counts, original_tiles = [], catalog_search._tiles

    def spy_tiles(users_df, boxes, candidates_df, *args):
        counts.append(users_df.join(candidates_df, "cohort").count())
        return original_tiles(users_df, boxes, candidates_df, *args)

    monkeypatch.setattr(catalog_search, "_tiles", spy_tiles)
    return counts


def as_factors(spark, user_factors: np.ndarray, movie_factors: np.ndarray) -> Factors:
    return Factors(
        create_small_df(
            spark,
            enumerate(user_factors.tolist()),
            "user_id bigint, user_factors array<double>",
        ),
        create_small_df(
            spark,
            enumerate(movie_factors.tolist()),
            "movie_id bigint, movie_factors array<double>",
        ),
    )
