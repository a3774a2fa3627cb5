"""BPE merges within pre-tokens: repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""

import heapq

import numpy as np

_NO_TOKEN = np.iinfo(np.int32).max


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token as token ids. A heap of candidate pairs keeps this near-linear in the pre-token's length."""
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if start and (rank := get_rank(piece[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, start, end))
        if end < size and (rank := get_rank(piece[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, end, next_end))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class PairTable:
    """Lookup table from token pairs to merged tokens, for vectorized merging of short pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._tokens = np.array(
            [*sorted(pairs), (np.iinfo(np.int64).max, _NO_TOKEN)]
        ).T.copy()
        self._bytes = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._byte_pairs = self._joined(self._bytes[:, None], self._bytes).astype(
            np.int32
        )

    def merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return an array shaped like ``data`` with each pre-token's ids at its start offset, and -1 elsewhere.

        Pre-tokens with the same token count are batched into a matrix. Each row applies its lowest-ranked merge and
        moves to the next narrower matrix, or is written to the output if no merge remains.
        """
        merged = np.full(len(data), -1, np.int32)
        max_len = lengths.max(initial=0)
        offsets, ids, pair_ranks = (
            starts[:0],
            np.zeros((0, max_len), np.int32),
            np.zeros((0, max_len), np.int32),
        )
        for width in range(max_len, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            raw = data[new_offsets[:, None] + columns]
            offsets, ids = np.append(offsets, new_offsets), np.vstack(
                [ids, self._bytes[raw]]
            )
            pair_ranks = np.vstack(
                [pair_ranks, self._byte_pairs[raw, np.roll(raw, -1, axis=1)]]
            )
            pair_ranks[:, -1] = _NO_TOKEN
            best = pair_ranks.argmin(axis=1)
            token = pair_ranks[np.arange(len(best)), best]
            done = token == _NO_TOKEN
            merged[offsets[done, None] + columns] = ids[done]
            keep_mask = ~done[:, None] & (columns != best[:, None] + 1)
            offsets, best, token = offsets[~done], best[~done], token[~done]
            ids, pair_ranks = (
                matrix[keep_mask].reshape(len(offsets), width - 1)
                for matrix in (ids, pair_ranks)
            )
            rows = np.arange(len(offsets))
            ids[rows, best] = token
            # At either end of a row these write to the last column, which the next iteration resets.
            pair_ranks[rows, best] = self._joined(
                token, ids[rows, np.minimum(best + 1, width - 2)]
            )
            pair_ranks[rows, best - 1] = self._joined(ids[rows, best - 1], token)
        return merged

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._tokens[indices], _NO_TOKEN)
