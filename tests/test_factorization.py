"""Tests for matrix factorization, using the dense rating matrix as a reference."""

import numpy as np
import pandas as pd
import pytest
from reelwise.operators.factorization import factorize, non_negative_least_squares
from reelwise.plans import preparation_sql
from reelwise.plans.inputs import load_cells
from reelwise.session import create_small_df
from tests.support import run_sql_to_pandas


def dense_matrix(data_dir: str) -> pd.DataFrame:
    cells = run_sql_to_pandas(preparation_sql.RATING_MATRIX, data_dir)
    return cells.pivot(
        index="user_id", columns="movie_id", values="mean_rating"
    ).fillna(0.0)


def collect_vectors_by_id(vectors_df) -> np.ndarray:
    return np.array([vector for _, vector in sorted(vectors_df.collect())])


def scores(factors) -> np.ndarray:
    return (
        collect_vectors_by_id(factors.users) @ collect_vectors_by_id(factors.movies).T
    )


def assert_good_fit(
    matrix: np.ndarray,
    user_factors: np.ndarray,
    movie_factors: np.ndarray,
    fit_error: float,
) -> None:
    assert user_factors.min() >= 0 and movie_factors.min() >= 0
    assert fit_error == pytest.approx(
        np.linalg.norm(matrix - user_factors @ movie_factors.T), rel=1e-6
    )
    svd_sum_of_squares = (np.linalg.svdvals(matrix)[: user_factors.shape[1]] ** 2).sum()
    assert (matrix**2).sum() - fit_error**2 >= 0.88 * svd_sum_of_squares


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    basis = rng.random((40, 6)) ** 4 * [1, 1, 0, 1, 5, 1]
    gram = basis.T @ basis
    rhs = rng.normal(0.2, 1, (3_000, 40)) @ basis
    solution = non_negative_least_squares(gram, rhs)
    gradient = (solution @ gram - rhs) / np.abs(rhs).max()
    assert solution.min() == 0 and not solution[:, 2].any()
    assert (
        np.abs(gradient[solution > 0]).max() < 2e-3
        and gradient[solution == 0].min() > -2e-3
    )


@pytest.mark.parametrize(
    "options",
    [{"start": "random"}, {"blocks": 20, "part_cells": 0}],
    ids=["random", "parts"],
)
def test_fits_well_with_alternative_initialization_or_partitioning(
    spark, odd_dir, options
):
    factors = factorize(load_cells(spark, odd_dir), components=3, **options)
    assert_good_fit(
        dense_matrix(odd_dir).to_numpy(),
        collect_vectors_by_id(factors.users),
        collect_vectors_by_id(factors.movies),
        factors.fit_error,
    )


def test_factors_are_reproducible_after_repartitioning(odd_dataset):
    refitted = factorize(odd_dataset.tables.cells.repartition(3), components=6)
    assert collect_vectors_by_id(refitted.movies) == pytest.approx(
        collect_vectors_by_id(odd_dataset.tables.factors.movies)
    )


def test_components_beyond_matrix_rank_are_zero(spark):
    cells = [(user, movie, user * movie / 2) for user in (1, 2, 3) for movie in (1, 2)]
    factors = factorize(
        create_small_df(
            spark, cells, "user_id bigint, movie_id bigint, mean_rating double"
        )
    )
    user_factors = collect_vectors_by_id(factors.users)
    movie_factors = collect_vectors_by_id(factors.movies)
    assert user_factors @ movie_factors.T == pytest.approx(
        np.outer([1, 2, 3], [1, 2]) / 2, abs=1e-4
    )
    assert not user_factors[:, 1:].any() and not movie_factors[:, 1:].any()
