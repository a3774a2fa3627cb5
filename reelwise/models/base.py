"""What every fitted model offers."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.operators.features import FeatureSet


@dataclass(frozen=True)
class Model(ABC):
    """Scores feature rows: with the probability of liking, with stars, or with anything that ranks."""

    features: FeatureSet

    @abstractmethod
    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The score of each row of a matrix whose columns are ``features``."""

    def ceiling(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each row, a score that no input between ``low`` and ``high`` exceeds.

        A catalogue search skips movies whose ceiling is too low; this default rules none out.
        """
        return np.full(len(low), np.inf)

    def column(self) -> Column:
        """The score as an expression over feature rows."""

        def score(packed: pa.Array) -> pa.Array:
            return pa.array(self.predict(self.features.matrix(packed)), pa.float64())

        return F.arrow_udf(score, "double")(self.features.packed())


@dataclass(frozen=True)
class SuppliedModel(Model):
    """Any picklable estimator with ``predict_proba`` or ``predict`` on a pandas frame of named features."""

    estimator: object

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        frame = pd.DataFrame(inputs, columns=self.features.names)
        if hasattr(self.estimator, "predict_proba"):
            return np.asarray(self.estimator.predict_proba(frame), dtype=float)[:, 1]
        return np.asarray(self.estimator.predict(frame), dtype=float)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """The probability that belongs to log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def response(margin: np.ndarray, classifies: bool) -> np.ndarray:
    """A model's raw output on the scale of its label."""
    return sigmoid(margin) if classifies else margin


def summed_loss(margin: np.ndarray, labels: np.ndarray, classifies: bool) -> float:
    """The log loss or the squared error, summed over the rows."""
    losses = (
        np.logaddexp(0, margin) - labels * margin
        if classifies
        else (margin - labels) ** 2
    )
    return float(losses.sum())


def baseline_prediction(label_mean: float, classifies: bool) -> float:
    """The raw output with the least loss among those that ignore the features."""
    if not classifies:
        return label_mean
    # With one class the log odds are infinite; from 40 on, the probability is 0 or 1 in double precision.
    return (
        float(np.log(label_mean / (1 - label_mean)))
        if 0 < label_mean < 1
        else 80.0 * label_mean - 40.0
    )
