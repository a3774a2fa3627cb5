"""Training data cached for iterative fitting, and the trials that share each pass over it.

Every learner fits a list of trials together. A search over thirty combinations of settings and folds
therefore scans the data only as often as its slowest trial requires, rather than thirty times as often.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.defaults import SEED
from reelwise.models.scaling import Scaler
from reelwise.operators.blocks import Block, Blocks
from reelwise.operators.dataset import get_label_column
from reelwise.operators.features import FeatureSet
from reelwise.operators.skew import bucket, grouped_evenly
from reelwise.operators.splits import ROW_KEY
from reelwise.sources.workspace import MAX_CHEAP_WAVES, estimate_wave_count

# The block count depends only on the row count, so results are independent of cluster size.
BLOCK_ROWS = 25_000
_BLOCKS_PER_TASK = 10


@dataclass(frozen=True)
class Trial:
    """Configuration for one fit: hyperparameter overrides and an optional held-out fold."""

    settings: Mapping[str, object] = field(default_factory=dict)
    left_out: int | None = None


@dataclass(frozen=True)
class Moments:
    """Summary statistics of the training rows for one fit.

    ``products`` is the cross-product matrix of the centred features and label, with the label last.
    """

    n_rows: int
    label_mean: float
    scaler: Scaler
    products: np.ndarray


class TrainingSet:
    """Keyed feature rows, shuffled by a hash of the row key and cached. Use as a context manager.

    Each block is a random sample of about ``block_rows`` rows, with ``inputs``, ``labels``, ``folds`` and a ``seed``.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        task: str,
        fold: str | None = None,
        seed: int = SEED,
        block_rows: int = BLOCK_ROWS,
    ):
        self.spark = rows.sparkSession
        self.features = features
        self.seed = seed
        self.classifies = task == "classification"
        train_df = rows.select(
            F.xxhash64(*ROW_KEY, F.lit(seed)).alias("draw"),
            features.packed().alias("inputs"),
            F.col(get_label_column(task)).cast("double").alias("label"),
            (F.col(fold) if fold else F.lit(0)).alias("fold"),
        )
        self.fold_sizes = dict(sorted(train_df.groupBy("fold").count().collect()))
        n_rows = sum(self.fold_sizes.values())
        if n_rows == 0:
            raise ValueError("There are no train rows to learn from.")
        waves = _shuffle_into_blocks(
            train_df,
            math.ceil(n_rows / block_rows),
            estimate_wave_count(n_rows, MAX_CHEAP_WAVES),
        )
        self.blocks = Blocks.pack_in_waves(waves, partial(_rows_to_block, features))
        self.moments = _compute_moments(
            self.blocks, [None, *self.fold_sizes] if fold else [None]
        )

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.release()


def training_row_selector(block: Block, left_out: int | None) -> np.ndarray | slice:
    """Return a mask or slice that selects the block's rows outside the held-out fold."""
    return slice(None) if left_out is None else block.folds != left_out


def _shuffle_into_blocks(
    df: DataFrame, n_blocks: int, n_waves: int
) -> list[GroupedData]:
    """Bucket rows into blocks by their ``draw`` hash and split them into waves of consecutive blocks."""
    block_id = bucket(n_blocks, "draw")
    wave_size = math.ceil(n_blocks / n_waves)
    max_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, wave_size // _BLOCKS_PER_TASK
    )
    wave_dfs = (
        df.filter(block_id.between(start, start + wave_size - 1))
        for start in range(0, n_blocks, wave_size)
    )
    return [
        grouped_evenly(wave_df, block_id, wave_size, max_tasks=max_tasks)
        for wave_df in wave_dfs
    ]


def _rows_to_block(features: FeatureSet, rows: pa.Table) -> Block:
    rows = rows.sort_by("draw")
    return Block(
        inputs=features.matrix(rows["inputs"]),
        labels=rows["label"].to_numpy(),
        folds=rows["fold"].to_numpy().astype(np.int16),
        seed=rows["draw"][0].as_py() % 2**32,
    )


def _compute_moments(
    blocks: Blocks, folds: Sequence[int | None]
) -> dict[int | None, Moments]:
    """Compute training moments with each fold held out in turn (``None`` uses all rows).

    Uses two passes for a numerically stable variance: means first, then centred cross-products.
    """
    totals = blocks.total(
        lambda block: [
            _counts_and_sums(_training_matrix(block, fold)) for fold in folds
        ]
    )
    means = [sums / np.maximum(counts, 1) for counts, sums in totals]
    cross_products = blocks.total(
        partial(_centred_products, dict(zip(folds, means, strict=True)))
    )
    moments = {}
    for fold, (counts, _), mean, products in zip(
        folds, totals, means, cross_products, strict=True
    ):
        stddev = np.sqrt(np.diag(products) / np.maximum(counts, 1))
        moments[fold] = Moments(
            int(counts[-1]), float(mean[-1]), Scaler(mean[:-1], stddev[:-1]), products
        )
    return moments


def _training_matrix(block: Block, left_out: int | None) -> np.ndarray:
    return np.column_stack([block.inputs, block.labels])[
        training_row_selector(block, left_out)
    ]


def _counts_and_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (~np.isnan(values)).sum(axis=0), np.nansum(values, axis=0)


def _centred_products(
    means: Mapping[int | None, np.ndarray], block: Block
) -> list[np.ndarray]:
    centred = (
        np.nan_to_num(_training_matrix(block, left_out) - mean)
        for left_out, mean in means.items()
    )
    return [values.T @ values for values in centred]
