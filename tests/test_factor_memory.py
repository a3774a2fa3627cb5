"""Tests for the peak memory usage of a single block update during factorization."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa

from reelwise.operators.sparse_matrix import (
    _build_block,
    _fit_block,
    _messages,
    _with_vectors,
    weighted_sums,
)


def build_single_block(ids: np.ndarray, other_ids: np.ndarray):
    zeros = np.zeros(len(ids), np.int32)
    cells = {
        "id": ids,
        "other": other_ids,
        "mean_rating": zeros + 2.0,
        "own": zeros == 0,
        "for_peer": zeros > 0,
    }
    return _build_block(pa.table({"block": zeros, "peer": zeros, **cells}))


def test_block_update_keeps_one_copy_of_incoming_vectors():
    rng = np.random.default_rng(0)
    movie_ids = rng.permutation(300_000)
    vectors = rng.random((len(movie_ids), 20), np.float32)
    sender = _with_vectors(build_single_block(movie_ids, movie_ids // 10), vectors)
    receiver = build_single_block(movie_ids // 10, movie_ids)
    payloads = [
        pickle.dumps(message) for _, message in _messages(weighted_sums, 1, sender)
    ]
    tracemalloc.start()
    try:
        fitted = _fit_block(
            weighted_sums,
            lambda _, sums: sums,
            None,
            0,
            receiver,
            map(pickle.loads, payloads),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        fitted.vectors, 2 * vectors.reshape(-1, 10, 20).sum(axis=1), rtol=1e-5
    )
    assert peak_bytes < 1.75 * vectors.nbytes
