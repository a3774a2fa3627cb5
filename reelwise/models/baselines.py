"""Baseline models fitted with a single aggregation: popularity and calibrated matrix factorization."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.defaults import MAX_STARS, PRIOR_RATINGS
from reelwise.functions.scores import bayesian_average, clip_to_stars
from reelwise.models.base import Model
from reelwise.operators.dataset import get_label_column
from reelwise.operators.features import FeatureSet


@dataclass(frozen=True)
class Popularity(Model):
    """Non-personalized baseline that other models must beat.

    Scores each movie by its Bayesian average rating, or by its rating count if ``by_count`` is set.
    """

    prior: float
    strength: float = PRIOR_RATINGS
    by_count: bool = False

    @classmethod
    def fit(cls, train: DataFrame, task: str, **settings) -> "Popularity":
        """Fit the prior as the mean rating or, for classification, the like rate scaled to the star range."""
        label_mean = train.agg(F.avg(get_label_column(task))).first()[0] or 0.0
        prior = MAX_STARS * label_mean if task == "classification" else label_mean
        return cls(FeatureSet(("movie_avg", "movie_count")), prior, **settings)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self._score(*inputs.T)

    def column(self) -> Column:
        return self._score(*self.features.columns())

    def _score(self, average, count):
        return (
            1.0 * count
            if self.by_count
            else bayesian_average(average * count, count, self.prior, self.strength)
        )


@dataclass(frozen=True)
class CalibratedFactors(Model):
    """Linear calibration of the matrix factorization score to the label, clipped to the star range."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, train: DataFrame, task: str) -> "CalibratedFactors":
        """Fit by ordinary least squares. The slope is zero if the score is constant."""
        label = get_label_column(task)
        stats = train.agg(
            F.avg(label),
            F.avg("nmf_score"),
            F.covar_pop(label, "nmf_score"),
            F.var_pop("nmf_score"),
        )
        label_mean, score_mean, covariance, variance = (
            value or 0.0 for value in stats.first()
        )
        slope = covariance / variance if variance > 1e-18 else 0.0
        return cls(FeatureSet(("nmf_score",)), slope, label_mean - slope * score_mean)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * inputs[:, 0] + self.intercept, 0.0, MAX_STARS)

    def ceiling(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return self.predict(high if self.slope > 0 else low)

    def column(self) -> Column:
        return clip_to_stars(self.slope * F.col("nmf_score") + self.intercept)
