"""Tests for nearest neighbour search against brute-force cosine similarity over all user pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.operators import corating, neighbours, skew
from reelwise.operators.unlimited_neighbours import unlimited_neighbour_scores
from reelwise.plans import preparation_sql
from reelwise.plans.inputs import load_cells
from reelwise.sources.workspace import store
from tests.support import assert_same_rows, run_sql_to_pandas


@pytest.fixture
def always_cut(monkeypatch):
    """Force pruning of long rater lists, even when a full scan would be cheaper."""
    monkeypatch.setattr(neighbours, "_CUTTING_COST", 0)


def dense_similarities(cells: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    matrix = cells.pivot(
        index="user_id", columns="movie_id", values="mean_rating"
    ).fillna(0.0)
    normalized = matrix.to_numpy() / np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix, normalized @ normalized.T * (1 - np.eye(len(normalized)))


def dense_neighbours(cells: pd.DataFrame, k: int) -> pa.Table:
    matrix, similarities = dense_similarities(cells)
    rows = [
        {
            "user_id": int(user),
            "rank": rank,
            "neighbour_id": int(matrix.index[idx]),
            "similarity": float(scores[idx]),
        }
        for user, scores in zip(matrix.index, similarities, strict=True)
        for rank, idx in enumerate(
            np.argsort(-scores.round(9), kind="stable")[:k], start=1
        )
        if scores[idx] > 0
    ]
    return pa.Table.from_pylist(rows)


def make_long_tail_cells(n_users: int, seed: int) -> pd.DataFrame:
    """Generate ratings with three hot movies, a long tail, one heavy rater and many identical users."""
    rng = np.random.default_rng(seed)
    users = range(n_users)
    movies_by_user = {
        user: {
            0,
            *rng.choice(3, rng.integers(3)),
            *rng.choice(n_users, rng.integers(6)),
        }
        for user in users
    }
    movies_by_user[-1] = set(range(0, n_users, 2))
    rows = [
        (user, int(movie), rng.integers(1, 11) / 2)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    rows += [(user, 0, 4.0) for user in range(n_users, 3 * n_users // 2)]
    return pd.DataFrame(rows, columns=["user_id", "movie_id", "mean_rating"])


@pytest.mark.parametrize(("k", "depth"), [(10, 6), (3, 40)])
def test_pruned_search_is_exact_with_small_tiles(
    spark, always_cut, monkeypatch, k, depth
):
    monkeypatch.setattr(corating, "_CHUNK_ENTRIES", 8)
    cells = make_long_tail_cells(240, seed=k)
    actual_df = neighbours.nearest_neighbours(
        store(spark.createDataFrame(cells), "cells"), k, depth, tile_work=4_000
    )
    assert_same_rows(actual_df.toArrow(), dense_neighbours(cells, k))


def test_pruned_search_is_exact_on_edge_cases_without_broadcasts(
    shuffling_spark, always_cut, odd_dir
):
    actual_df = neighbours.nearest_neighbours(
        load_cells(shuffling_spark, odd_dir), depth=8
    )
    assert_same_rows(
        actual_df.toArrow(),
        dense_neighbours(run_sql_to_pandas(preparation_sql.RATING_MATRIX, odd_dir), 10),
    )


def test_rater_list_shuffle_per_wave_is_bounded_by_multiple_of_matrix_size(
    shuffling_spark, monkeypatch
):
    entries_per_wave = []

    def spy_grouped_evenly(df, *args):
        entries_per_wave.append(df.agg(F.sum(F.octet_length("raters"))).first()[0] / 16)
        return skew.grouped_evenly(df, *args)

    monkeypatch.setattr(corating, "grouped_evenly", spy_grouped_evenly)
    cells = make_long_tail_cells(240, seed=2)
    actual_df = neighbours.nearest_neighbours(
        store(shuffling_spark.createDataFrame(cells), "cells"), tile_work=5_000
    )
    assert_same_rows(actual_df.toArrow(), dense_neighbours(cells, 10))
    assert max(entries_per_wave) < 14 * len(cells) < sum(entries_per_wave)


@pytest.fixture
def products(monkeypatch):
    """Return a list that records the number of multiplications in each search."""
    counts = []

    def spy_map_tiles(queries_df, *args):
        counts.append(queries_df.groupBy().sum("n_raters").first()[0])
        return corating.map_tiles(queries_df, *args)

    monkeypatch.setattr(neighbours, "map_tiles", spy_map_tiles)
    return counts


def test_hot_movie_does_not_cause_quadratic_cost(spark, products):
    cells = make_long_tail_cells(20_000, seed=1)
    actual_df = neighbours.nearest_neighbours(
        store(spark.createDataFrame(cells), "cells")
    )
    assert actual_df.count() == 10 * cells.user_id.nunique()
    assert sum(products) < (cells.movie_id.value_counts() ** 2).sum() / 5


def make_similar_user_cells(n_users: int, step: float) -> pd.DataFrame:
    """Generate users with four rating patterns over two hot movies.

    Each user also rates one unique movie, ``step`` lower than the previous user did. This reduces
    their vector norm and so increases their normalized weights on the hot movies.
    """
    users = np.arange(n_users)
    ratings = [
        (0, 1.0 + users % 2),
        (1, 3.0 + users // 2 % 2),
        (2 + users, 5.0 - step * users),
    ]
    return pd.concat(
        pd.DataFrame({"user_id": users, "movie_id": m, "mean_rating": rating})
        for m, rating in ratings
    )


def test_search_cost_is_linear_with_few_rating_patterns(spark, always_cut, products):
    cells = make_similar_user_cells(8_000, step=1e-4)
    assert (
        neighbours.nearest_neighbours(
            store(spark.createDataFrame(cells), "cells")
        ).count()
        == 80_000
    )
    assert sum(products) <= 8_000 * (1 + 2 * 4 * 11)


def test_lower_weight_user_wins_tie_break_after_rounding(shuffling_spark, always_cut):
    cells = make_similar_user_cells(200, step=1.1e-10)
    actual_df = neighbours.nearest_neighbours(
        store(shuffling_spark.createDataFrame(cells), "cells"), k=2, depth=150
    )
    assert_same_rows(actual_df.toArrow(), dense_neighbours(cells, 2))


def test_approximate_neighbours_have_high_recall_when_all_users_rate_same_movie(spark):
    rng = np.random.default_rng(8)
    pairs = [
        (user, int(movie))
        for user in range(1_500)
        for movie in {0, *rng.choice(250, 1 + rng.integers(16))}
    ]
    ratings = rng.integers(1, 11, len(pairs)) / 2
    cells = pd.DataFrame(pairs, columns=["user_id", "movie_id"]).assign(
        mean_rating=ratings
    )
    approx = neighbours.approximate_neighbours(
        store(spark.createDataFrame(cells), "cells")
    ).toPandas()
    exact = dense_neighbours(cells, 10).to_pandas()
    assert len(approx.merge(exact, on=["user_id", "neighbour_id"])) >= 0.98 * len(exact)


def make_hot_movie_cells(n_users: int, n_hot: int, hot_share: float) -> pd.DataFrame:
    """Generate ratings, sampling about ``hot_share`` per user from ``n_hot`` movies and the rest from a long tail."""
    rng, rows = np.random.default_rng(n_hot), []
    for user in range(n_users):
        n_samples = rng.integers(4, 40)
        n_hot_samples = rng.binomial(n_samples, hot_share)
        movies = {
            *rng.choice(n_hot, n_hot_samples),
            *(n_hot + rng.choice(4 * n_users, n_samples - n_hot_samples)),
        }
        rows += [
            (user, int(movie), rng.integers(4, 11) / 2) for movie in sorted(movies)
        ]
    return pd.DataFrame(rows, columns=["user_id", "movie_id", "mean_rating"])


@pytest.mark.parametrize(("n_hot", "hot_share"), [(12, 0.4), (40, 0.8)])
def test_approximate_neighbours_have_high_per_user_recall_with_many_hot_movies(
    spark, n_hot, hot_share
):
    cells = make_hot_movie_cells(3_000, n_hot, hot_share)
    approx = neighbours.approximate_neighbours(
        store(spark.createDataFrame(cells), "cells")
    ).toPandas()
    exact = dense_neighbours(cells, 10).to_pandas()
    joined = exact.merge(
        approx,
        "left",
        on=["user_id", "neighbour_id"],
        suffixes=("", "_found"),
        validate="1:1",
    )
    assert len(approx) == len(exact)
    assert (joined.similarity - joined.similarity_found).abs().max() < 1e-9
    assert joined.similarity_found.notna().groupby(joined.user_id).mean().min() >= 0.8
    assert (
        approx.groupby("user_id").similarity.sum()
        / exact.groupby("user_id").similarity.sum()
    ).min() >= 0.95


@pytest.mark.parametrize(
    "popular_raters",
    [1_000, 15, 1],
    ids=["no blockbuster", "three", "as many as possible"],
)
def test_unlimited_scores_aggregate_across_tiles_and_hot_movies(spark, popular_raters):
    cells = make_long_tail_cells(120, seed=5).query("movie_id > 0 or user_id % 3 > 0")
    matrix, similarities = dense_similarities(cells)
    weight_sums = similarities @ (matrix > 0).to_numpy()
    weighted_ratings = similarities @ matrix.to_numpy()
    rater_counts = (similarities > 0).astype(int) @ (matrix > 0).to_numpy()
    indices = [
        (u, m)
        for u in range(len(matrix))
        for m in {0, 1, u % matrix.shape[1], 7 * u % matrix.shape[1]}
    ]
    pairs = [
        {"user_id": int(matrix.index[u]), "movie_id": int(matrix.columns[m])}
        for u, m in indices
    ]
    expected = [
        {
            **pair,
            "n_raters": int(rater_counts[idx]),
            "user_sim_score": float(weighted_ratings[idx] / weight_sums[idx]),
        }
        for pair, idx in zip(pairs, indices, strict=True)
        if rater_counts[idx]
    ]
    cells_df = store(spark.createDataFrame(cells), "cells")
    actual_df = unlimited_neighbour_scores(
        spark.createDataFrame(pd.DataFrame(pairs)), cells_df, popular_raters, 400
    )
    assert_same_rows(actual_df.toArrow(), pa.Table.from_pylist(expected))
