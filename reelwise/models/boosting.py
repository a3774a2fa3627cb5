"""Gradient-boosted trees (Friedman, 2001 and 2002) trained on histograms aggregated across blocks.

MLlib's boosting runs one job per tree level and model, and takes no Newton step in the leaves. Here all trials
share each pass over the data. A tree is only finalized using the exact residuals of all preceding trees.

To use fewer passes than tree levels, each pass also speculatively grows the next trees (drafts) from provisional
residuals. Once a draft is next in line, its deepest histograms are summed to get those of all ancestor nodes, so a
single pass either validates its splits or rolls it back to the first incorrect level. Speculation therefore affects
training cost but never the fitted model.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np

from reelwise.models.base import baseline_prediction, response
from reelwise.models.binning import CODE_VALUES, Binning, fit_binnings
from reelwise.models.training import TrainingSet, Trial, training_row_selector
from reelwise.models.trees import NODE, BoostedTrees, Tree, route_rows, summed_outputs
from reelwise.operators.blocks import Block

# Number of passes between updating and re-caching the blocks' margins (raw predictions).
_PASSES_PER_MARGIN_UPDATE = 15
_EMPTY_TREE = (np.empty(0, dtype=NODE), np.zeros(1))


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``rate`` is the learning rate and ``subsample`` the row fraction sampled per tree."""

    trees: int = 200
    depth: int = 3
    rate: float = 0.05
    subsample: float = 0.8
    min_split_rows: int = 2


def fit_boosted_trees(
    data: TrainingSet, trials: Sequence[Trial], drafts: int = 2
) -> list[BoostedTrees]:
    """Fit one model per trial using ``BoostingSettings``. Trials that differ only in tree count share their trees.

    Each pass grows ``drafts`` trees in total, and at least one per model. More drafts trade compute for fewer passes.
    """
    configs = [(BoostingSettings(**trial.settings), trial.left_out) for trial in trials]
    binnings = fit_binnings(data, (trial.left_out for trial in trials))
    fits = {}
    for settings, left_out in sorted(configs, key=lambda config: config[0].trees):
        base_margin = baseline_prediction(
            data.moments[left_out].label_mean, data.classifies
        )
        fits[replace(settings, trees=0), left_out] = _BoostingFit(
            settings, left_out, base_margin, binnings[left_out]
        )
    _grow_trees(data, list(fits.values()), binnings, drafts)

    def build_model(settings: BoostingSettings, left_out: int | None) -> BoostedTrees:
        fit = fits[replace(settings, trees=0), left_out]
        trees = fit.trees[: settings.trees]
        return BoostedTrees(
            data.features,
            binnings[left_out].fills,
            fit.constant,
            trees,
            data.classifies,
        )

    return [build_model(*config) for config in configs]


class _BoostingFit:
    """Training state for one model: the finalized ``trees`` and partially grown ``drafts`` of the next ones."""

    def __init__(
        self,
        settings: BoostingSettings,
        left_out: int | None,
        base_margin: float,
        binning: Binning,
    ):
        self.settings = settings
        self.left_out = left_out
        self.constant = base_margin
        self.trees: list[Tree] = []
        self.drafts: list[Tree] = []
        self._binning = binning
        self._splits = binning.splits()

    @property
    def done(self) -> bool:
        """Whether all trees are finalized."""
        return len(self.trees) >= self.settings.trees

    def plan(self, drafts: int) -> None:
        """Prepare up to ``drafts`` drafts for the next pass, capped by the tree depth and the remaining tree count."""
        n_drafts = min(
            drafts, self.settings.depth, self.settings.trees - len(self.trees)
        )
        self.drafts = (self.drafts + [_EMPTY_TREE] * n_drafts)[:n_drafts]

    def learn(self, histograms: Sequence[np.ndarray]) -> None:
        """Update each draft from its histograms. Only the first has exact histograms, so only it can be finalized."""
        self.drafts = [
            self._revised(nodes, hist)
            for (nodes, _), hist in zip(self.drafts, histograms, strict=True)
        ]
        _, leaves = self.drafts[0]
        if len(leaves) == 2**self.settings.depth:
            self.trees.append(self.drafts.pop(0))

    def progress(self, n_applied: int) -> Block:
        """Return the state to send to tasks whose cached margins already include the first ``n_applied`` trees."""
        return Block(
            **vars(self.settings),
            left_out=self.left_out,
            new_trees=self.trees[n_applied:],
            number=len(self.trees),
            drafts=self.drafts,
        )

    def _revised(self, draft: np.ndarray, histograms: np.ndarray) -> Tree:
        """Keep the draft's levels whose splits are still optimal, grow one more level, and compute the leaf values."""
        n_codes, n_stats, width, _ = histograms.shape
        nodes = draft[:0]
        split_fields = ["feature", "bin"]
        while len(nodes) < width and np.array_equal(
            nodes[split_fields], draft[split_fields][: len(nodes)]
        ):
            merged = histograms.reshape(
                n_codes, n_stats, len(nodes) + 1, -1, CODE_VALUES
            ).sum(axis=3)
            level, (_, residual, hessian) = self._best_splits(merged)
            nodes = np.concatenate([nodes, level])
        return nodes, self.settings.rate * residual / np.where(
            hessian > 1e-9, hessian, np.inf
        )

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split by squared-error gain, and its children's count, residual and Hessian sums."""
        parent = histograms[0].sum(axis=-1, keepdims=True)
        right = self._binning.right_sums(histograms)
        left = parent - right
        gain = (
            _explained_sum_of_squares(left)
            + _explained_sum_of_squares(right)
            - _explained_sum_of_squares(parent)
        )
        gain[
            (left[0] == 0)
            | (right[0] == 0)
            | (parent[0] < self.settings.min_split_rows)
            | (gain < 1e-12)
        ] = 0
        # Compare gains in float32 so that tied splits stay tied regardless of summation order.
        node_ids = np.arange(len(gain))
        best = gain.astype(np.float32).argmax(axis=1)
        level = self._splits[best]
        level["gain"] = gain[node_ids, best]
        return level, np.stack(
            [left[:, node_ids, best], right[:, node_ids, best]], axis=-1
        ).reshape(3, -1)


def _explained_sum_of_squares(stats: np.ndarray) -> np.ndarray:
    n_rows, residual, _ = stats
    return residual**2 / np.maximum(n_rows, 1)


def _grow_trees(
    data: TrainingSet,
    fits: list[_BoostingFit],
    binnings: Mapping[int | None, Binning],
    drafts: int,
) -> None:
    blocks = data.blocks.map(
        partial(_encode_block, binnings, [(fit.left_out, fit.constant) for fit in fits])
    )
    n_applied = [0] * len(fits)

    def get_progress() -> dict[int, Block]:
        return {
            i: fit.progress(n_applied[i]) for i, fit in enumerate(fits) if not fit.done
        }

    try:
        for pass_number in count(1):
            active_fits = [fit for fit in fits if not fit.done]
            if not active_fits:
                return
            for fit in active_fits:
                fit.plan(max(1, drafts // len(active_fits)))
            if pass_number % _PASSES_PER_MARGIN_UPDATE == 0:
                blocks = blocks.map(partial(_update_margins, get_progress())).replacing(
                    blocks
                )
                n_applied = [len(fit.trees) for fit in fits]
            for fit, histograms in zip(
                active_fits,
                blocks.total(
                    partial(_compute_histograms, get_progress(), data.classifies)
                ),
                strict=True,
            ):
                fit.learn(histograms)
    finally:
        blocks.release()


def _encode_block(
    binnings: Mapping[int | None, Binning], starts: Sequence[tuple], block: Block
) -> Block:
    """Build the binned training features and labels for each held-out fold, and initialize each model's margins."""
    fold_data = {}
    for left_out, binning in binnings.items():
        rows = training_row_selector(block, left_out)
        fold_data[left_out] = (
            binning.encode(block.inputs[rows]),
            block.labels[rows].astype(np.float32),
        )
    margins = [
        np.full_like(fold_data[left_out][-1], base_margin)
        for left_out, base_margin in starts
    ]
    return Block(scopes=fold_data, margins=margins, seed=block.seed)


def _update_margins(growing: Mapping[int, Block], block: Block) -> Block:
    margins = {
        i: (
            block.margins[i]
            + summed_outputs(fit.new_trees, block.scopes[fit.left_out][0], "bin")
        ).astype(np.float32)
        for i, fit in growing.items()
    }
    return Block(scopes=block.scopes, margins=margins, seed=block.seed)


def _compute_histograms(
    growing: Mapping[int, Block], classifies: bool, block: Block
) -> list[list[np.ndarray]]:
    """Compute count, residual and Hessian histograms per active model and draft, indexed by (code, stat, node, bin)."""
    margins = _update_margins(growing, block).margins
    return [
        list(_draft_histograms(fit, classifies, block, margins[i].astype(float)))
        for i, fit in growing.items()
    ]


def _draft_histograms(
    fit: Block, classifies: bool, block: Block, margin: np.ndarray
) -> Iterator[np.ndarray]:
    bins, labels = block.scopes[fit.left_out]
    for draft_index, (nodes, _) in enumerate(fit.drafts):
        if draft_index:
            margin += summed_outputs([fit.drafts[draft_index - 1]], bins, "bin")
        predicted = response(margin, classifies)
        upper_nodes = nodes[: 2 ** (fit.depth - 1) - 1]
        width = len(upper_nodes) + 1
        node_ids = route_rows(upper_nodes, bins, "bin").astype(np.intp)
        if fit.subsample < 1:
            out_of_bag = (
                np.random.default_rng([block.seed, fit.number + draft_index]).random(
                    len(node_ids)
                )
                >= fit.subsample
            )
            node_ids = np.maximum(node_ids, width * out_of_bag)
        hessian = predicted * (1 - predicted) if classifies else 1.0
        # Leaf values are provisional until the last level, so the mean Hessian is a sufficient approximation.
        if classifies and 2 * width < 2**fit.depth:
            hessian = hessian.sum() / max(len(node_ids), 1)
        yield _node_histograms(bins.codes, node_ids, width, labels - predicted, hessian)


def _node_histograms(
    codes: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    residual: np.ndarray,
    hessian: np.ndarray | float,
) -> np.ndarray:
    """Build per-node histograms, excluding rows whose node id is the sentinel value ``width``."""
    size = width * CODE_VALUES
    node_offsets = node_ids * CODE_VALUES
    histograms = np.empty((len(codes), 3, size))
    for hist, column in zip(histograms, codes, strict=True):
        flat_indices = node_offsets + column
        hist[0] = np.bincount(flat_indices, None, size)[:size]
        hist[1] = np.bincount(flat_indices, residual, size)[:size]
        hist[2] = (
            hist[0] * hessian
            if np.isscalar(hessian)
            else np.bincount(flat_indices, hessian, size)[:size]
        )
    return histograms.reshape(len(codes), 3, width, CODE_VALUES)
