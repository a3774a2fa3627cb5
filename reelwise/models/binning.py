"""Feature binning for histogram-based split finding in decision trees."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from reelwise.models.training import TrainingSet, training_row_selector
from reelwise.models.trees import NODE, NO_SPLIT, impute_columns
from reelwise.operators.blocks import Block

# A code holds either a numeric feature's bin index or this many bit-packed genre flags.
_FLAGS_PER_CODE = 6
CODE_VALUES = 2**_FLAGS_PER_CODE
_BITS_OF_CODE = (
    np.arange(CODE_VALUES)[:, None] >> np.arange(_FLAGS_PER_CODE) & 1
).astype(float)
# Enough precision to distinguish any two calendar years.
_SKETCH_BITS = 13


@dataclass(frozen=True)
class Bins:
    """A matrix view with one row per feature, backed by ``codes``: one row per numeric feature or flag group."""

    codes: np.ndarray
    code_of: np.ndarray
    masks: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        """The number of features and the number of training rows."""
        return len(self.masks), self.codes.shape[1]

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        return self.codes[self.code_of[features]] & self.masks[features, None]


@dataclass(frozen=True)
class Binning:
    """Upper bin ``edges`` for each numeric feature, and imputation values (``fills``) for all features."""

    fills: np.ndarray
    edges: list[np.ndarray]

    def encode(self, inputs: np.ndarray) -> Bins:
        """Impute missing values, bin the numeric features and bit-pack the flags."""
        columns = impute_columns(inputs, self.fills)
        numeric = list(map(np.searchsorted, self.edges, columns))
        flags = columns[len(self.edges) :]
        groups = (
            flags[start : start + _FLAGS_PER_CODE]
            for start in range(0, len(flags), _FLAGS_PER_CODE)
        )
        packed = [2 ** np.arange(len(group)) @ group for group in groups]
        group, bit = np.divmod(np.arange(len(flags)), _FLAGS_PER_CODE)
        return Bins(
            codes=np.array([*numeric, *packed], dtype=np.uint8),
            code_of=np.append(np.arange(len(numeric)), len(numeric) + group),
            masks=np.append(np.full(len(numeric), CODE_VALUES - 1), 1 << bit).astype(
                np.uint8
            ),
        )

    def splits(self) -> np.ndarray:
        """Return the candidate splits as tree nodes, starting with ``NO_SPLIT``."""
        numeric = [
            (feature, i, edge, 0.0)
            for feature, edges in enumerate(self.edges)
            for i, edge in enumerate(edges)
        ]
        flags = [
            (feature, 0, 0.5, 0.0)
            for feature in range(len(self.edges), len(self.fills))
        ]
        return np.array([NO_SPLIT, *numeric, *flags], dtype=NODE)

    def right_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Compute right-child sums per candidate split (last axis) from one histogram per code (first axis)."""
        n_numeric = len(self.edges)
        suffix_sums = histograms[:n_numeric, ..., ::-1].cumsum(axis=-1)[..., ::-1]
        numeric = [
            suffix_sums[feature, ..., 1 : len(edges) + 1]
            for feature, edges in enumerate(self.edges)
        ]
        no_split = np.zeros_like(histograms[0, ..., :1])
        flags = histograms[n_numeric:] @ _BITS_OF_CODE
        sums = np.concatenate([no_split, *numeric, *flags], axis=-1)
        return sums[..., : 1 + sum(map(len, self.edges)) + len(self.fills) - n_numeric]


@dataclass(frozen=True)
class QuantileSketch:
    """A quantile sketch that counts values rounded to a fixed relative precision, like DDSketch (Masson et al., 2019).

    Its size depends on the range of the values rather than their count, and merges are exact and order-independent.
    """

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> "QuantileSketch":
        """Build a sketch of a column. Values are first rounded to six decimals, so near-zero values count as 0."""
        mantissa, exponent = np.frexp(column.round(6))
        rounded = np.ldexp(np.rint(mantissa * 2**_SKETCH_BITS), exponent - _SKETCH_BITS)
        return cls(*np.unique(rounded, return_counts=True))

    def __add__(self, other: "QuantileSketch") -> "QuantileSketch":
        values, inverse = np.unique(
            np.append(self.values, other.values), return_inverse=True
        )
        return QuantileSketch(
            values,
            np.bincount(inverse, np.append(self.counts, other.counts), len(values)),
        )

    def edges(self, n_bins: int) -> np.ndarray:
        """Return up to ``n_bins - 1`` edges for roughly equal-frequency bins, each midway between adjacent values."""
        indices = np.unique(
            np.searchsorted(
                self.counts.cumsum(), np.arange(1, n_bins) * self.counts.sum() / n_bins
            )
        )
        lower = (
            np.unique(np.minimum(indices, len(self.values) - 2))
            if len(self.values) > 1
            else indices[:0]
        )
        return (self.values[lower] + self.values[lower + 1]) / 2


def fit_binnings(
    data: TrainingSet, held_out_folds: Iterable[int | None]
) -> dict[int | None, Binning]:
    """Fit a quantile binning on the training rows for each held-out fold, independent of block partitioning."""
    n_numeric = len(data.features.numeric)
    fills = {fold: data.moments[fold].scaler.mean for fold in held_out_folds}

    def sketch_block(block: Block) -> list[list[QuantileSketch]]:
        imputed = (
            impute_columns(block.inputs[training_row_selector(block, fold)], fill)
            for fold, fill in fills.items()
        )
        return [
            list(map(QuantileSketch.of, columns[:n_numeric])) for columns in imputed
        ]

    merged = zip(fills, data.blocks.total(sketch_block), strict=True)
    return {
        fold: Binning(fills[fold], [sketch.edges(CODE_VALUES) for sketch in sketches])
        for fold, sketches in merged
    }
