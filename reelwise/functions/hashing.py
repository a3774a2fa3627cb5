"""Deterministic pseudorandom values from NumPy key arrays, for executor-side code."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def uniform_rows(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate ``width`` uniform values between 0 and 1 per id, determined only by the id and the seed."""
    states = mix64(mix64(ids.view(np.uint64)) + np.uint64(seed % 2**64))
    return (
        mix64(states[:, None] + np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        / 2.0**64
    )
