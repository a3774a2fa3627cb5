"""Vectorized shingling, SuperMinHash signatures (Ertl, 2017) and LSH band keys for batches of texts."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelwise.functions.hashing import GOLDEN_GAMMA, mix64
from reelwise.llm.tasks import counts_to_offsets, concat_ranges, segment_sums
from reelwise.llm.words import Words, byte_class, sequence_hashes

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_UNSET = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, as concatenated 64-bit ``hashes`` with per-text ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` consecutive words, lowercasing A-Z. A shorter text forms a single shingle."""
        words = Words.split(texts, _WORD_BYTES)
        padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], width - 1), 0)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        hashes = sequence_hashes(
            padded,
            concat_ranges(counts_to_offsets(words.counts + width - 1)[:-1], counts),
            width,
        )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), np.int64)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[offsets[:-1][counts > 0]] = 1
        return cls(hashes[is_new > 0], segment_sums(is_new, counts))

    @classmethod
    def joined(cls, parts: list["ShingleSets"]) -> "ShingleSets":
        """Concatenate batches of shingle sets, preserving order."""
        return cls(
            np.concatenate([part.hashes for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        spans = pairwise(counts_to_offsets(self.sizes).tolist())
        return [
            hashlib.blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in spans
        ]


def compute_signatures(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Return ``n_slots`` values per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle seeded by its hash, and assigns ``j`` plus a random
    fraction to its j-th slot. Each slot keeps its minimum, so a set stops early once all its slots are filled: later
    ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets.sizes), n_slots), _UNSET)
    rng_states = sets.hashes
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = rank + (
            (random_bits & _LOW_HALF) * np.uint64(n_slots - rank) >> _HALF
        ).view(np.int64)
        if rank == 0:
            slots = swap_indices
        else:
            if rank == 1:
                # Allocate permutations only for elements of sets that are still active, so very large sets need none.
                row_offsets = np.arange(len(rng_states)) * n_slots
                permutations = np.tile(
                    np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)),
                    len(rng_states),
                )
                permutations[row_offsets + slots] = 0
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slots,
            np.uint64(rank) << _HALF | random_bits >> _HALF,
        )
        is_active = (signatures.max(axis=1) == _UNSET)[set_ids]
        if not is_active.any():
            break
        rng_states = rng_states[is_active]
        set_ids = set_ids[is_active]
        slots = slots[is_active]
        if rank:
            row_offsets = row_offsets[is_active]
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash every ``rows_per_band`` slots of each signature into an LSH key, salted with the band index."""
    keys = sequence_hashes(
        signatures.ravel(), np.arange(0, signatures.size, rows_per_band), rows_per_band
    )
    n_bands = signatures.shape[1] // rows_per_band
    return (
        keys.reshape(-1, n_bands) + np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)
