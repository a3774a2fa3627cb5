"""Wu-Manber (1994) multi-pattern matching over words instead of characters."""

import numpy as np
import pyarrow.compute as pc

from reelwise.llm.tasks import concat_ranges
from reelwise.llm.words import Words, sequence_hashes

_BLOCK_WORDS = 2
# Shifts are safe from any position, so the scan is vectorized over evenly spaced cursors that advance together.
_WORDS_PER_CURSOR = 128
_MAX_TABLE_BITS = 24


class WuManber:
    """Shift and hash tables for patterns of ``length`` words that begin at word indices ``starts`` in ``source``."""

    def __init__(
        self, source: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.source = source
        self.starts = starts
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = min(len(starts).bit_length() + 6, _MAX_TABLE_BITS)
        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self.shifts[self._slots(hashes, starts + offset)] = max_shift - 1 - offset
        keys = self._keys(hashes, starts)
        self.patterns = np.argsort(keys)
        self.keys = keys[self.patterns]

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern index of every match. Matches never span texts."""
        starts = self._unshifted(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._keys(hashes, starts)
        first_hit = np.searchsorted(self.keys, keys)
        hit_counts = np.searchsorted(self.keys, keys, side="right") - first_hit
        starts = np.repeat(starts, hit_counts)
        patterns = self.patterns[concat_ranges(first_hit, hit_counts)]
        for offset in range(self.length):
            equal = pc.equal(
                words.spelled(starts + offset),
                self.source.spelled(self.starts[patterns] + offset),
            )
            is_match = equal.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def _unshifted(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate start positions: those with a zero shift, whose last block may be a pattern suffix."""
        n_positions = len(hashes) - self.length + 1
        cursors = np.arange(0, n_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(hashes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sequence_hashes(hashes, starts, self.block) >> np.uint64(64 - self.bits)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys: the last block's bucket in the high bits, then a prefix hash to order bucket collisions."""
        prefix_length = self.length - self.block
        bucket = self._slots(hashes, starts + prefix_length) << np.uint64(
            64 - self.bits
        )
        return bucket | sequence_hashes(hashes, starts, prefix_length) >> np.uint64(
            self.bits
        )
