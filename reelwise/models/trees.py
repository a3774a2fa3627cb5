"""Array-based decision trees and the boosted tree ensemble."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelwise.models.base import Model, response

# Trees are complete binary trees stored in level order. A row goes right if its value exceeds
# ``threshold``, which is the upper edge of ``bin``. An unsplit node routes every row left.
NODE = np.dtype(
    [("feature", np.int32), ("bin", np.uint8), ("threshold", float), ("gain", float)]
)
NO_SPLIT = (0, 255, np.inf, 0.0)

# (internal nodes, leaf values)
Tree = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees(Model):
    """Boosted ensemble that adds tree outputs to a base score. ``fills`` holds per-feature imputation values."""

    fills: np.ndarray
    constant: float
    trees: Sequence[Tree]
    classifies: bool

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        outputs = summed_outputs(
            self.trees, impute_columns(inputs, self.fills), "threshold"
        )
        return response(self.constant + outputs, self.classifies)

    def ceiling(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.full(len(low), self.constant)
        low = impute_columns(low, self.fills)
        high = impute_columns(high, self.fills)
        for nodes, leaves in self.trees:
            upper_bounds = leaves[:, None]
            while len(upper_bounds) > 1:
                level = nodes[len(upper_bounds) // 2 - 1 : len(upper_bounds) - 1]
                left = np.where(
                    low[level["feature"]] <= level["threshold"][:, None],
                    upper_bounds[0::2],
                    -np.inf,
                )
                right = np.where(
                    high[level["feature"]] > level["threshold"][:, None],
                    upper_bounds[1::2],
                    -np.inf,
                )
                upper_bounds = np.maximum(left, right)
            total += upper_bounds[0]
        return response(total, self.classifies)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain (reduction in squared residuals)."""
        splits = np.concatenate([nodes for nodes, _ in self.trees])
        gains = np.bincount(splits["feature"], splits["gain"], len(self.fills))
        return gains / (gains.sum() or 1.0)


def impute_columns(inputs: np.ndarray, fill_values: np.ndarray) -> np.ndarray:
    """Impute missing values and transpose the inputs to one row per feature."""
    return np.ascontiguousarray(np.where(np.isnan(inputs), fill_values, inputs).T)


def route_rows(nodes: np.ndarray, columns: np.ndarray, split_field: str) -> np.ndarray:
    """Return each row's node index within the level below ``nodes``.

    ``split_field`` is the node field that ``columns`` are compared against: ``threshold`` or ``bin``.
    """
    index = np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(nodes)))
    width = 1
    while width <= len(nodes):
        level = nodes[width - 1 : 2 * width - 1]
        goes_right = columns[level["feature"]] > level[split_field][:, None]
        index = 2 * index + (
            goes_right & (index == np.arange(width, dtype=index.dtype)[:, None])
        ).any(axis=0)
        width *= 2
    return index


def summed_outputs(
    trees: Sequence[Tree], columns: np.ndarray, split_field: str
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(columns.shape[1])
    for nodes, leaves in trees:
        total += leaves.take(route_rows(nodes, columns, split_field))
    return total
