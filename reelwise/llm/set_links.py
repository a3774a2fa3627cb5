"""Verify exact Jaccard similarity within a bounded group of sets and cluster the matches with union-find."""

import numpy as np

from reelwise.llm.superminhash import ShingleSets
from reelwise.llm.tasks import counts_to_offsets, concat_ranges, segment_sums


class UnionFind:
    """Disjoint sets over the integers ``0..size-1``, each rooted at its smallest member."""

    def __init__(self, size: int):
        self.parents = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member, applying path compression."""
        roots = self.parents[members]
        while ((parents := self.parents[roots]) != roots).any():
            self.parents[roots] = self.parents[parents]
            roots = self.parents[parents]
        self.parents[members] = roots
        return roots

    def union(self, members: np.ndarray) -> None:
        """Merge the sets containing ``members``."""
        roots = self.find(members)
        self.parents[roots] = roots.min()


def linked_labels(
    labels: np.ndarray, sets: ShingleSets, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels connected to a smaller label, and the minimum label of each one's connected component.

    Sets sharing a label are already connected. Others are linked if ``100 * intersection >= threshold_pct * union``.
    A pair is skipped if it is already connected or cannot reach the threshold: a match must contain one of the
    set's rarest shingles (prefix filtering), and the overlap cannot exceed either set's total of shared shingles.
    """
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    components = UnionFind(len(unique_labels))
    shingles, n_shared, postings, posting_offsets = _index_shared_shingles(sets)
    offsets = counts_to_offsets(n_shared)
    frequencies = np.diff(posting_offsets)
    prefix_lengths = n_shared + (-threshold_pct * sets.sizes) // 100 + 1
    in_set = np.zeros(len(frequencies), np.int32)
    for set_id in np.flatnonzero((prefix_lengths > 0) & (n_shared > 0)):
        set_shingles = shingles[offsets[set_id] : offsets[set_id + 1]]
        prefix = set_shingles[: prefix_lengths[set_id]]
        hit_counts = np.bincount(
            postings[concat_ranges(posting_offsets[prefix], frequencies[prefix])]
        )
        others = np.flatnonzero(hit_counts[set_id:]) + set_id
        roots = components.find(nodes[others])
        min_overlap = -(
            -threshold_pct
            * (sets.sizes[set_id] + sets.sizes[others])
            // (100 + threshold_pct)
        )
        is_candidate = (roots != roots[0]) & (
            np.minimum(n_shared[set_id], n_shared[others]) >= min_overlap
        )
        if is_candidate.any():
            others = others[is_candidate]
            min_overlap = min_overlap[is_candidate]
            in_set[set_shingles] = 1
            overlap = segment_sums(
                in_set[shingles[concat_ranges(offsets[others], n_shared[others])]],
                n_shared[others],
            )
            in_set[set_shingles] = 0
            components.union(nodes[np.append(others[overlap >= min_overlap], set_id)])
    min_labels = unique_labels[components.find(np.arange(len(unique_labels)))]
    return (
        unique_labels[min_labels != unique_labels],
        min_labels[min_labels != unique_labels],
    )


def _index_shared_shingles(
    sets: ShingleSets,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index of the shingles that occur in multiple sets, assigning ids by ascending frequency.

    Returns each set's sorted shingle ids, their count per set, each shingle's posting list, and the lists' offsets.
    """
    order = np.argsort(sets.hashes)
    sorted_hashes = sets.hashes[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    )
    frequencies = np.diff(starts, append=len(sorted_hashes))
    shared = np.flatnonzero(frequencies > 1)
    shared = shared[np.argsort(frequencies[shared])]
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    postings = set_ids[order[concat_ranges(starts[shared], frequencies[shared])]]
    packed_pairs = np.sort(
        postings << 32 | np.repeat(np.arange(len(shared)), frequencies[shared])
    )
    n_shared = np.bincount(postings, minlength=len(sets.sizes))
    return (
        packed_pairs & 0xFFFFFFFF,
        n_shared,
        postings,
        counts_to_offsets(frequencies[shared]),
    )
