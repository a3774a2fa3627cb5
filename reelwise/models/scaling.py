"""Imputation and standardization of model inputs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.features import FeatureSet


@dataclass(frozen=True)
class Scaler:
    """Per-feature training mean and population standard deviation. Missing values are scaled to 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> "Scaler":
        """Compute feature means and standard deviations in a single aggregation."""
        columns = features.columns()
        moments = train_df.agg(
            F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
        ).first()
        return cls(*np.nan_to_num(np.array(moments, dtype=float)))

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of features whose standard deviation exceeds floating-point noise."""
        return self.deviation > 1e-9 * np.maximum(np.abs(self.mean), 1.0)

    @property
    def factor(self) -> np.ndarray:
        """Scale factor for centred values; 0 for features that were constant in training."""
        return 1.0 / np.where(self.varies, self.deviation, np.inf)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Standardize model inputs."""
        scaled = (inputs - self.mean) * self.factor
        scaled[np.isnan(scaled)] = 0.0
        return scaled

    def columns(self, features: FeatureSet) -> list[Column]:
        """Return a standardized column expression for each feature. Constant features are only centred."""
        divisors = np.where(self.varies, self.deviation, 1.0)
        return [
            F.coalesce((column - float(mean)) / float(divisor), F.lit(0.0))
            for column, mean, divisor in zip(
                features.columns(), self.mean, divisors, strict=True
            )
        ]
