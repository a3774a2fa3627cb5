"""Least-squares, ridge and logistic regression on standardized features.

All models are solved to convergence from statistics aggregated over the blocks. Least squares needs only
the precomputed moments, for any number of penalties; logistic regression takes a few Newton iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.scores import column_sum
from reelwise.models.base import (
    Model,
    baseline_prediction,
    response,
    sigmoid,
    summed_loss,
)
from reelwise.models.scaling import Scaler
from reelwise.models.training import TrainingSet, Trial, training_row_selector
from reelwise.operators.blocks import Block

# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
_COLLINEAR = 1e-12
_MAX_NEWTON_PASSES = 100
_NEWTON_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model on standardized features. For classification, the margin is interpreted as log odds."""

    scaler: Scaler
    weights: np.ndarray
    intercept: float
    classifies: bool

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return response(
            self.scaler.apply(inputs) @ self.weights + self.intercept, self.classifies
        )

    def ceiling(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return self.predict(np.where(self.weights > 0, high, low))

    def contributions(self) -> list[Column]:
        """Return a column expression for each feature's additive contribution to the margin."""
        return [
            value * float(w)
            for value, w in zip(
                self.scaler.columns(self.features), self.weights, strict=True
            )
        ]

    def column(self) -> Column:
        slopes = self.weights * self.scaler.factor
        terms = [
            F.coalesce((column - float(mean)) * float(slope), F.lit(0.0))
            for column, mean, slope in zip(
                self.features.columns(), self.scaler.mean, slopes, strict=True
            )
        ]
        margin = column_sum([F.lit(self.intercept), *terms])
        return 0.5 + 0.5 * F.tanh(0.5 * margin) if self.classifies else margin


def fit_least_squares(data: TrainingSet, trials: Sequence[Trial]) -> list[LinearModel]:
    """Minimize the summed squared error plus ``alpha`` (default 0) times the sum of squared weights.

    Returns the minimum-norm solution when features are collinear.
    """

    def solve(left_out: int | None, alpha: float = 0.0) -> LinearModel:
        moments = data.moments[left_out]
        scale = moments.scaler.factor
        gram = moments.products[:-1, :-1] * np.outer(scale, scale) + alpha * np.eye(
            len(scale)
        )
        weights = np.linalg.pinv(gram, _COLLINEAR, hermitian=True) @ (
            moments.products[:-1, -1] * scale
        )
        weights = np.where(moments.scaler.varies, weights, 0.0)
        return LinearModel(
            data.features, moments.scaler, weights, moments.label_mean, classifies=False
        )

    return [solve(trial.left_out, **trial.settings) for trial in trials]


def fit_logistic(data: TrainingSet, trials: Sequence[Trial]) -> list[LinearModel]:
    """Minimize ``C`` (default 1) times the summed log loss plus half the sum of squared weights."""
    fits = [_NewtonFit(data, trial.left_out, **trial.settings) for trial in trials]
    for _ in range(_MAX_NEWTON_PASSES):
        active_fits = [fit for fit in fits if not fit.done]
        if not active_fits:
            break
        points = [(fit.left_out, fit.scaler, fit.point) for fit in active_fits]
        for fit, totals in zip(
            active_fits,
            data.blocks.total(partial(_loss_derivatives, points)),
            strict=True,
        ):
            fit.step(*totals)
    return [
        LinearModel(
            data.features,
            fit.scaler,
            fit.point[1:],
            float(fit.point[0]),
            classifies=True,
        )
        for fit in fits
    ]


class _NewtonFit:
    """Newton solver state for one logistic model. ``point`` holds the intercept followed by the weights."""

    def __init__(self, data: TrainingSet, left_out: int | None, C: float = 1.0):
        moments = data.moments[left_out]
        n_features = len(data.features.names)
        self.left_out = left_out
        self.scaler = moments.scaler
        self.point = np.r_[
            baseline_prediction(moments.label_mean, classifies=True),
            np.zeros(n_features),
        ]
        self.done = not 0 < moments.label_mean < 1
        self._penalty = np.r_[0.0, np.full(n_features, 1 / C)]
        self._best_point = self.point
        self._best_objective = np.inf

    def step(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the previous step if it increased the objective."""
        objective = loss + self._penalty @ self.point**2 / 2
        if objective > self._best_objective * (1 + 1e-10):
            self.point = (self.point + self._best_point) / 2
            return
        newton_step = np.linalg.solve(
            hessian + np.diag(self._penalty), gradient + self._penalty * self.point
        )
        self._best_point, self._best_objective = self.point, objective
        self.point = self.point - newton_step
        self.done = np.abs(newton_step).max() < _NEWTON_TOLERANCE


def _loss_derivatives(points: Sequence[tuple], block: Block) -> list[tuple]:
    design_matrices, results = {}, []
    for left_out, scaler, coefficients in points:
        selector = training_row_selector(block, left_out)
        labels = block.labels[selector]
        if left_out not in design_matrices:
            design_matrices[left_out] = np.column_stack(
                [np.ones(len(labels)), scaler.apply(block.inputs[selector])]
            )
        design = design_matrices[left_out]
        margin = design @ coefficients
        probability = sigmoid(margin)
        weighted = design * np.sqrt(probability * (1 - probability))[:, None]
        results.append(
            (
                summed_loss(margin, labels, True),
                (probability - labels) @ design,
                weighted.T @ weighted,
            )
        )
    return results
