"""Non-negative matrix factorization (NMF) of the rating matrix, treating unrated cells as zeros.

The zeros are never stored: they contribute only through the small Gram matrix of the user or movie factors.
The solver alternates between users and movies. Each row is an independent non-negative least-squares
problem, so it is solved locally within its partition.
"""

import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.defaults import COMPONENTS, SEED
from reelwise.functions.scores import dot
from reelwise.operators.skew import LookupSpec, bucket, lookup_all
from reelwise.operators.sparse_matrix import CELLS_PER_PARTITION, SparseMatrix, gram
from reelwise.session import create_small_df
from reelwise.sources.workspace import store_in_waves, temporary_tables

INIT_METHODS = ("nndsvd", "random")

# Randomized SVD (Halko, Martinsson and Tropp, 2011): extra dimensions to sample, and iterations to refine them.
_OVERSAMPLING = 10
_POWER_ITERATIONS = 3
# Coordinate descent per update: stop after this many sweeps, or once a row's relative change is within tolerance.
_MAX_SWEEPS = 200
_SWEEP_TOLERANCE = 1e-3
_ITERATIONS_PER_CHECK = 4
# Target pairs per scoring wave, and the maximum number of waves. Beyond that limit, the waves grow instead.
_WAVE_PAIRS, _MAX_WAVES = 1_000_000, 8


@dataclass(frozen=True)
class Factors:
    """Tables of ``user_id, user_factors`` and ``movie_id, movie_factors`` whose dot products score pairs."""

    users: DataFrame
    movies: DataFrame
    fit_error: float | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> "Factors":
        """Return the factors of an empty matrix."""
        schemas = (
            f"{side}_id bigint, {side}_factors array<double>"
            for side in ("user", "movie")
        )
        return cls(
            *(create_small_df(spark, [], schema) for schema in schemas), fit_error=0.0
        )

    @property
    def sides(self) -> list[LookupSpec]:
        """Both factor tables with their join keys, for ``lookup_all``."""
        return [(self.users, ["user_id"]), (self.movies, ["movie_id"])]

    def score(
        self, pairs: DataFrame, output_col: str, fallback: float | None
    ) -> DataFrame:
        """Add ``known`` (whether both vectors exist) and ``output_col`` (their dot product, or else ``fallback``)."""
        has_factors = (
            F.col("user_factors").isNotNull() & F.col("movie_factors").isNotNull()
        )
        scored = lookup_all(pairs, self.sides).withColumns(
            {"known": has_factors, output_col: factor_score(fallback)}
        )
        return scored.drop("user_factors", "movie_factors")

    def stored_scores(
        self, pairs: DataFrame, output_col: str, fallback: float | None
    ) -> DataFrame:
        """Apply ``score`` to a large materialized table in waves of users, because each pair shuffles a vector."""
        n_waves = min(max(1, math.ceil(pairs.count() / _WAVE_PAIRS)), _MAX_WAVES)

        def score_wave(wave: int) -> DataFrame:
            in_wave = bucket(n_waves, "user_id") == wave
            return Factors(self.users.filter(in_wave), self.movies).score(
                pairs.filter(in_wave), output_col, fallback
            )

        return store_in_waves(score_wave, n_waves, "factor-scores")


def factor_score(fallback: float | None) -> Column:
    """Return the dot product of the user and movie factors, or ``fallback`` if either is null."""
    return F.coalesce(dot("user_factors", "movie_factors"), F.lit(fallback))


def factorize(
    cells: DataFrame,
    components: int = COMPONENTS,
    start: str = "nndsvd",
    max_iterations: int = 500,
    tolerance: float = 1e-4,
    seed: int = SEED,
    blocks: int | None = None,
    part_cells: int = CELLS_PER_PARTITION,
) -> Factors:
    """Factorize materialized matrix cells. ``fit_error`` is the Frobenius norm of the residual, including zeros.

    The fit converges when the relative gain in explained sum of squares, averaged over the last few iterations, is
    within ``tolerance``. ``blocks`` and ``part_cells`` are passed to ``SparseMatrix`` and affect only performance.
    """
    if start not in INIT_METHODS:
        raise ValueError(f"start must be one of {INIT_METHODS}, not {start!r}")
    total_ss = cells.agg(F.sum(F.col("mean_rating") ** 2)).first()[0]
    if total_ss is None:
        return Factors.empty(cells.sparkSession)

    with temporary_tables() as keep_table, SparseMatrix(
        cells, blocks, part_cells
    ) as matrix:
        if start == "nndsvd":
            _init_nndsvd(matrix, components, seed)
        else:
            matrix.start("movie", components, seed)
        matrix.fit("user", non_negative_least_squares, dense=True)
        explained_ss = -math.inf
        for iterations in batched(range(max_iterations), _ITERATIONS_PER_CHECK):
            for side in ("movie", "user") * len(iterations):
                matrix.fit(side, non_negative_least_squares, measure=np.vdot)
            cross_term, user_gram, movie_gram = matrix.measured("user")
            prev_explained_ss, explained_ss = explained_ss, 2 * cross_term - np.vdot(
                user_gram, movie_gram
            )
            if (
                explained_ss - prev_explained_ss
                <= len(iterations) * tolerance * explained_ss
            ):
                break
        return Factors(
            keep_table(matrix.table("user")),
            keep_table(matrix.table("movie")),
            math.sqrt(max(total_ss - explained_ss, 0)),
        )


def _init_nndsvd(matrix: SparseMatrix, components: int, seed: int) -> None:
    """Initialize the movie factors with NNDSVD (Boutsidis and Gallopoulos, 2008).

    For each leading singular pair, keep the positive or negative part, whichever has the larger norm.
    """
    matrix.start("movie", components + _OVERSAMPLING, seed, -0.5, 0.5)
    for side in ("user", "movie") * _POWER_ITERATIONS:
        matrix.fit(side, _whiten, dense=True)
    movie_gram = matrix.total("movie", gram)
    matrix.fit("user", _whiten, dense=True)
    _, eigenvectors = _principal_directions(matrix.total("user", gram))

    def to_singular_vectors(movies: np.ndarray) -> np.ndarray:
        return _whiten(movie_gram, movies) @ eigenvectors

    user_sq_norms = matrix.total(
        "user", lambda users: _squared_norms_by_sign(users @ eigenvectors)
    )
    positive, negative = user_sq_norms * matrix.total(
        "movie", lambda movies: _squared_norms_by_sign(to_singular_vectors(movies))
    )
    signs = np.where(positive >= negative, 1.0, -1.0)
    matrix.change(
        "movie",
        lambda movies: np.maximum(to_singular_vectors(movies) * signs, 0.0)[
            :, :components
        ],
    )


def _principal_directions(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gram matrix's eigenvalues and eigenvectors, largest first. Eigenvectors beyond its rank are zeroed."""
    eigenvalues, eigenvectors = np.linalg.eigh(products)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    return (
        np.where(is_nonzero, eigenvalues, 1.0)[::-1],
        (eigenvectors * is_nonzero)[:, ::-1].copy(),
    )


def _whiten(products: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Apply to ``rows`` the transform that orthonormalizes the columns of a matrix with Gram matrix ``products``."""
    eigenvalues, eigenvectors = _principal_directions(products)
    return rows @ (eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T)


def _squared_norms_by_sign(rows: np.ndarray) -> np.ndarray:
    return np.stack(
        [(np.maximum(rows, 0) ** 2).sum(axis=0), (np.minimum(rows, 0) ** 2).sum(axis=0)]
    )


def non_negative_least_squares(products: np.ndarray, pulls: np.ndarray) -> np.ndarray:
    """For each row ``b`` of ``pulls``, solve for the ``x >= 0`` that minimizes ``x @ products @ x - 2 * b @ x``.

    Convergence is checked per row, so a row's solution does not depend on the other rows in the batch.
    """
    diagonal = np.diag(products)
    divisor = np.where(diagonal > 0, diagonal, 1.0)[:, None]
    off_diagonal = (products - np.diag(diagonal)) / divisor
    nonzero_components = np.flatnonzero(diagonal > 0).tolist()
    scaled_rhs = np.ascontiguousarray(pulls.T / divisor)
    active_rows = np.arange(len(pulls))
    x = np.zeros_like(scaled_rhs)
    solution = np.zeros(pulls.shape)
    for sweep in range(1, _MAX_SWEEPS + 1):
        prev_x = x.copy()
        for component in nonzero_components:
            np.maximum(
                scaled_rhs[component] - off_diagonal[component] @ x,
                0.0,
                out=x[component],
            )
        done = (
            diagonal @ (x - prev_x) ** 2 <= _SWEEP_TOLERANCE**2 * (diagonal @ x**2)
        ) | (sweep == _MAX_SWEEPS)
        if done.any():
            solution[active_rows[done]] = x[:, done].T
            scaled_rhs = scaled_rhs.compress(~done, axis=1)
            x = x.compress(~done, axis=1)
            active_rows = active_rows[~done]
        if not len(active_rows):
            break
    return solution
