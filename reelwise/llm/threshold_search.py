"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Queries and candidates are hash-partitioned into blocks. For each pair of blocks, a task sorts the candidates by every
dimension and scans these lists until their upper bound falls below a query's k-th score. Queries share scans in
batches, and each stops at its own bound. The per-block results are then merged. Scans terminate early in low
dimensions or when vector norms vary, and late on isotropic unit vectors.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.skew import bucket, explode_range, grouped_evenly

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_INT64_MAX = np.iinfo(np.int64).max
_NO_SCORE = -_INT64_MAX - 1
_DEPTH_GROWTH = 3
_QUERIES_PER_SCAN = 64


def quantize(vector: Column | str, scale: int = 1_024) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to int64, or null if any component is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block: int = 16_384,
    candidate_block: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches are excluded, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded, and scores are clamped to 64 bits. The block
    sizes set the expected rows per task and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_query_blocks = max(math.ceil(queries.select("vec_id").count() / query_block), 1)
    n_candidate_blocks = max(
        math.ceil(candidates.select("vec_id").count() / candidate_block), 1
    )
    tiled_queries = _clean_vectors(queries).select(
        "*",
        F.lit(True).alias("asks"),
        bucket(n_query_blocks, "vec_id"),
        explode_range(F.lit(n_candidate_blocks)),
    )
    tiled_candidates = _clean_vectors(candidates).select(
        "*",
        F.lit(False),
        explode_range(F.lit(n_query_blocks)),
        bucket(n_candidate_blocks, "vec_id"),
    )
    combined = tiled_queries.union(tiled_candidates).toDF(
        "vec_id", "vector", "asks", "query_block", "candidate_block"
    )
    tile_id = F.col("query_block").cast("bigint") * n_candidate_blocks + F.col(
        "candidate_block"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = grouped_evenly(combined, tile_id, n_query_blocks * n_candidate_blocks)
    tile_results = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_k_per_group(tile_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    vectors = _exact_matrix(tile["vector"])
    index = SortedLists(ids[~is_query], vectors[~is_query])
    query_batches = np.array_split(
        np.flatnonzero(is_query), math.ceil(is_query.sum() / _QUERIES_PER_SCAN)
    )
    return pa.concat_tables(
        index.best(ids[batch], vectors[batch], k)[0] for batch in query_batches
    ).combine_chunks()


def _exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows of doubles if that keeps every inner product exact, or else of Python integers."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    doubles = matrix.astype(np.float64)
    return (
        doubles
        if np.square(doubles).sum(axis=1).max() < 2**52
        else matrix.astype(object)
    )


class SortedLists:
    """A block of candidates ordered by id, with one sorted index list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.ascending = np.argsort(np.ascontiguousarray(self.vectors.T), axis=1)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[pa.Table, np.ndarray]:
        """Return each query's top ``k`` rows in order, excluding self-matches, and the number of rows it scored.

        Each list is scanned in growing steps from one or both ends, depending on the signs of the active queries.
        A row seen in any list is scored in full. The inner product of a query with the last components read is an
        upper bound for unseen rows. The scan continues on equality, since an unseen row could win the tie by id.
        """
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        seen = np.zeros(len(self.ids), np.bool_)
        n_scored = np.zeros(len(queries), np.int64)
        active = np.arange(len(queries))
        dimensions = np.arange(queries.shape[1])
        depth = 0
        while len(active) and not seen.all():
            scan_range, batch = (
                slice(depth, depth := max(_DEPTH_GROWTH * depth, k)),
                queries[active],
            )
            low = self.ascending[:, scan_range]
            high = self.ascending[:, ::-1][:, scan_range]
            prev_seen = seen.copy()
            seen[low[(batch < 0).any(axis=0)]] = seen[
                high[(batch >= 0).any(axis=0)]
            ] = True
            if len(new_rows := np.flatnonzero(seen != prev_seen)):
                new_scores = _inner_products(batch, self.vectors[new_rows].T)
                new_scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
                rows[active], scores[active] = _merge_top_k(
                    rows[active], scores[active], new_rows, new_scores
                )
                n_scored[active] += len(new_rows)
            last_read = np.concatenate(
                [
                    self.vectors[low[:, -1], dimensions],
                    self.vectors[high[:, -1], dimensions],
                ]
            )
            thresholds = _inner_products(
                np.hstack([np.minimum(batch, 0), np.maximum(batch, 0)]), last_read
            )
            active = active[scores[active, -1] <= thresholds]
        hits = np.nonzero(scores != _NO_SCORE)
        return (
            pa.table(
                [query_ids[hits[0]], self.ids[rows[hits]], scores[hits]],
                schema=_RESULT_SCHEMA,
            ),
            n_scored,
        )


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_idx: np.ndarray, new_scores: np.ndarray
) -> list[np.ndarray]:
    """Merge ``new_scores`` for the ascending row indices ``new_idx`` into each query's top ``rows`` and ``scores``."""
    k = rows.shape[1]
    cols = _top_k_indices(new_scores, min(k, len(new_idx)))
    rows, scores = np.hstack([rows, new_idx[cols]]), np.hstack(
        [scores, np.take_along_axis(new_scores, cols, 1)]
    )
    order = np.lexsort((rows, ~scores))[:, :k]
    return [np.take_along_axis(values, order, 1) for values in (rows, scores)]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k)[:, -k, None]
    selected = scores >= kth_score
    tied_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    above = scores[tied_rows] > kth_score[tied_rows]
    tied = scores[tied_rows] == kth_score[tied_rows]
    selected[tied_rows] = above | tied & (
        tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
    )
    return np.flatnonzero(selected).reshape(-1, k) % scores.shape[1]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.clip(left @ right, -_INT64_MAX, _INT64_MAX).astype(np.int64)
