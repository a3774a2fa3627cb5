"""A small ReLU network, trained with local Adam updates and parameter averaging (McDonald et al., 2010).

In every epoch, each block runs mini-batch updates from the shared weights, and the results are averaged,
weighted by row count. The same pass evaluates the shared weights on a validation split (10% by default).
MLlib's multilayer perceptron is not used because it lacks ReLU, Adam, regularization, early stopping and regression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np

from reelwise.models.base import Model, baseline_prediction, response, summed_loss
from reelwise.models.scaling import Scaler
from reelwise.models.training import TrainingSet, Trial, training_row_selector
from reelwise.operators.blocks import Block

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8
_ROWS_IN_CACHE = 512

Layers = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters.

    Training stops early after ``patience`` epochs that improve validation accuracy or R2 by less than ``min_gain``.
    """

    layers: Sequence[int] = (64, 32)
    l2: float = 1e-4
    rate: float = 1e-3
    max_epochs: int = 300
    batch_rows: int = 200
    held_out_share: float = 0.1
    patience: int = 10
    min_gain: float = 1e-4


@dataclass(frozen=True)
class Network(Model):
    """Multilayer perceptron stored as per-layer weights and biases. The last layer has a single linear output."""

    scaler: Scaler
    layers: Layers
    classifies: bool
    epochs: int

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            self.scaler.apply(inputs), max(1, len(inputs) // _ROWS_IN_CACHE)
        )
        return response(
            np.concatenate(
                [_forward(self.layers, chunk)[-1][:, 0] for chunk in chunks]
            ),
            self.classifies,
        )

    def ceiling(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        low = self.scaler.apply(low)
        high = self.scaler.apply(high)
        for weights, bias in self.layers:
            centre = (high + low) / 2 @ weights + bias
            radius = (high - low) / 2 @ np.abs(weights)
            low = np.maximum(centre - radius, 0)
            high = np.maximum(centre + radius, 0)
        return response((centre + radius)[:, 0], self.classifies)


def fit_networks(data: TrainingSet, trials: Sequence[Trial]) -> list[Network]:
    """Train one network per trial using ``NetworkSettings``, keeping the weights with the lowest validation loss."""
    fits = [_NetworkFit(data, trial) for trial in trials]
    blocks = data.blocks.map(
        partial(_standardize_block, {fit.left_out: fit.scaler for fit in fits})
    )
    try:
        for epoch in count():
            active_fits = [fit for fit in fits if not fit.done]
            if not active_fits:
                return [fit.best for fit in fits]
            starts = [(fit.settings, fit.left_out, fit.state) for fit in active_fits]
            for fit, result in zip(
                active_fits,
                blocks.total(partial(_train_epoch, starts, data.classifies, epoch)),
                strict=True,
            ):
                fit.finish_epoch(epoch, *result)
    finally:
        blocks.release()


class _NetworkFit:
    """Training state for one network. The rows of ``state`` are the flattened parameters and Adam's two moments."""

    def __init__(self, data: TrainingSet, trial: Trial):
        moments = data.moments[trial.left_out]
        self.settings = NetworkSettings(**trial.settings)
        self.left_out = trial.left_out
        self.scaler = moments.scaler
        self._widths = (len(data.features.names), *self.settings.layers, 1)
        self.state = np.zeros(
            (
                3,
                sum(
                    (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self._widths)
                ),
            )
        )
        layers = _as_layers(self.state[0], self._widths)
        rng = np.random.default_rng(data.seed)
        for weights, _ in layers:
            weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(
                6 / sum(weights.shape)
            )
        layers[-1][1][:] = baseline_prediction(moments.label_mean, data.classifies)

        self._network = partial(
            Network, data.features, self.scaler, classifies=data.classifies
        )
        self.best = self._network(layers, epochs=0)
        self.done = False
        label_variance = moments.products[-1, -1] / max(moments.n_rows, 1)
        self._min_gain = self.settings.min_gain * (
            1.0 if data.classifies else label_variance
        )
        self._best_loss = np.inf
        self._best_error = np.inf
        self._last_gain = 0

    def finish_epoch(
        self,
        epoch: int,
        val_stats: Sequence[float],
        state_sum: np.ndarray,
        n_train: int,
    ) -> None:
        """Evaluate the epoch's starting weights, then update the state to the weighted average across blocks."""
        n_val, loss, error = val_stats
        if error < self._best_error - self._min_gain * n_val:
            self._last_gain = epoch
        self._best_error = min(error, self._best_error)
        if loss < self._best_loss:
            self._best_loss, self.best = loss, self._network(
                _as_layers(self.state[0], self._widths), epochs=epoch
            )
        stop_early = epoch - self._last_gain >= self.settings.patience
        self.done = stop_early or epoch >= self.settings.max_epochs or n_train == 0
        self.state = state_sum / max(n_train, 1)


def _standardize_block(scalers: Mapping[int | None, Scaler], block: Block) -> Block:
    """Return a block of standardized training inputs and labels as float32, keyed by held-out fold."""
    arrays_by_fold = {}
    for left_out, scaler in scalers.items():
        rows = training_row_selector(block, left_out)
        arrays_by_fold[left_out] = (
            scaler.apply(block.inputs[rows]).astype(np.float32),
            block.labels[rows].astype(np.float32),
        )
    return Block(scopes=arrays_by_fold, seed=block.seed)


def _train_epoch(
    starts: Sequence[tuple], classifies: bool, epoch: int, block: Block
) -> list[tuple]:
    """Train each network on this block for one epoch and return its partial aggregates for ``finish_epoch``."""
    results = []
    for settings, left_out, state in starts:
        inputs, labels = block.scopes[left_out]
        widths = (inputs.shape[1], *settings.layers, 1)
        # Rows within a block are already shuffled, so the first rows are an unbiased validation sample.
        n_val = math.ceil(settings.held_out_share * len(labels))
        margin = _forward(_as_layers(state[0], widths), inputs[:n_val])[-1][:, 0]
        loss = summed_loss(margin, labels[:n_val], classifies)
        error = np.count_nonzero((margin > 0) != labels[:n_val]) if classifies else loss

        indices = n_val + np.random.default_rng([block.seed, epoch]).permutation(
            len(labels) - n_val
        )
        batches = [
            indices[i : i + settings.batch_rows]
            for i in range(0, len(indices), settings.batch_rows)
        ]
        state = state.copy()
        for step, batch in enumerate(batches, start=epoch * len(batches) + 1):
            gradient = batch_gradient(
                state[0],
                widths,
                inputs.take(batch, 0),
                labels[batch],
                settings.l2,
                classifies,
            )
            _adam_step(state, gradient, settings.rate, step)
        results.append(((n_val, loss, error), state * len(indices), len(indices)))
    return results


def _as_layers(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Split a flat parameter vector into per-layer weight and bias views."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(widths):
        layer = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer[:-1], layer[-1]))
        offset += layer.size
    return layers


def _forward(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, followed by the raw output."""
    activations = [inputs]
    for depth, (weights, bias) in enumerate(layers, start=1):
        output = activations[-1] @ weights
        output += bias
        activations.append(
            output if depth == len(layers) else np.maximum(output, 0, out=output)
        )
    return activations


def batch_gradient(
    parameters: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    l2: float,
    classifies: bool,
) -> np.ndarray:
    """Compute the gradient of the batch objective, divided by the batch size.

    The objective is the summed log loss or half squared error, plus half the L2 penalty.
    """
    # Round weights that have decayed to almost 0, because multiplying denormal numbers is very slow.
    layers = _as_layers(parameters.round(12).astype(inputs.dtype), widths)
    gradient = np.empty_like(parameters)
    *activations, output = _forward(layers, inputs)
    error = response(output, classifies) - labels[:, None]
    for depth, (weight_grad, bias_grad) in reversed(
        list(enumerate(_as_layers(gradient, widths)))
    ):
        weights = layers[depth][0]
        weight_grad[:] = activations[depth].T @ error + l2 * weights
        bias_grad[:] = error.sum(axis=0)
        if depth:
            error = np.dot(error, weights.T)
            error *= activations[depth] > 0
    return gradient / len(labels)


def _adam_step(state: np.ndarray, gradient: np.ndarray, lr: float, step: int) -> None:
    parameters, exp_avg, exp_avg_sq = state
    exp_avg += (1 - _BETA1) * (gradient - exp_avg)
    exp_avg_sq += (1 - _BETA2) * (gradient * gradient - exp_avg_sq)
    parameters -= (
        lr
        * (1 - _BETA2**step) ** 0.5
        / (1 - _BETA1**step)
        * exp_avg
        / (np.sqrt(exp_avg_sq) + _EPSILON)
    )
