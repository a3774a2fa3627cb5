"""Find each user's nearest neighbours by the cosine similarity of their rating vectors.

Comparing all raters of a popular movie pairwise takes quadratic time, so the search uses the threshold
algorithm (Fagin, Lotem and Naor, 2001). It scans only the highest-weight entries of a long rater list and
computes an upper bound on the contribution of the unscanned entries. Candidates within that bound are
rescored exactly. Users whose top k could still include an entirely unscanned rater are searched again at a
greater depth, so the result is exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.defaults import NEIGHBOURS, TIE_DIGITS
from reelwise.functions.scores import ranking_order, total
from reelwise.operators.corating import TILE_WORK, Tile, map_tiles
from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.reshaping import union_all
from reelwise.operators.skew import (
    bucket,
    skewed_many_to_many_join,
    lazy_hot_keys,
    lookup,
    lookup_all,
)
from reelwise.session import run_concurrently
from reelwise.sources.workspace import (
    store,
    store_in_waves,
    temporary_tables,
    estimate_wave_count,
)

POPULAR_RATERS = 1_024
_DEPTH_GROWTH = 8
# Approximate overhead of searching truncated lists, in multiplications per cell.
_CUTTING_COST = 500
# Number of weight bins. Truncating rater lists at a bin boundary needs only a histogram instead of a sort.
_WEIGHT_LEVELS = 4_096
# Two similarities closer than this may tie after rounding.
_TIE_MARGIN = 2 * 10.0**-TIE_DIGITS
# Guarantees for approximate results: minimum recall and minimum fraction of the exact result's total similarity.
_MIN_RECALL = 0.8
_MIN_SIMILARITY_SHARE = 0.95


def unit_vectors(cells: DataFrame) -> DataFrame:
    """Return the cells with ``weight`` (the rating, L2-normalized per user) and the movie's ``n_raters``."""
    norm = F.sqrt(F.sum(F.col("mean_rating") ** 2)).alias("length")
    norms, rater_counts = run_concurrently(
        cells.sparkSession,
        lambda: store(
            cells.groupBy("user_id").agg(norm, F.count("*").alias("n_movies")),
            "lengths",
        ),
        lambda: store(
            cells.groupBy("movie_id").agg(F.count("*").alias("n_raters")), "raters"
        ),
    )
    hot_keys = lazy_hot_keys(norms, ["user_id"], "n_movies") | lazy_hot_keys(
        rater_counts, ["movie_id"], "n_raters"
    )
    weight = (F.col("mean_rating") / F.col("length")).alias("weight")
    num_waves = estimate_wave_count(cells.count())

    def normalize_wave(wave: int) -> DataFrame:
        in_wave = bucket(num_waves, "movie_id") == wave
        lookups = [(norms, ["user_id"]), (rater_counts.filter(in_wave), ["movie_id"])]
        joined_df = lookup_all(cells.filter(in_wave), lookups, hot=hot_keys)
        return joined_df.select(
            "user_id", "movie_id", "mean_rating", weight, "n_raters"
        )

    return store_in_waves(normalize_wave, num_waves, "unit-vectors")


def nearest_neighbours(
    cells: DataFrame,
    k: int = NEIGHBOURS,
    depth: int = POPULAR_RATERS,
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Return up to ``k`` neighbours per user, as rows of ``rank``, ``neighbour_id`` and ``similarity``.

    ``depth`` (the initial number of raters scanned per movie) and ``tile_work`` affect only performance.
    """
    return _exact_search(unit_vectors(cells), None, k, depth, tile_work)


def materialize_neighbours(cells: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Materialize the result of ``nearest_neighbours`` and drop the intermediate tables."""
    with temporary_tables() as keep:
        return keep(store(nearest_neighbours(cells, k), "neighbours"))


def approximate_neighbours(
    cells: DataFrame, k: int = NEIGHBOURS, depth: int = 128, oversampling: int = 3
) -> DataFrame:
    """Approximate ``nearest_neighbours`` with at least 80% recall and 95% of the total similarity for every user.

    The first pass, linear in the number of cells, rescores each user's top ``oversampling * k`` candidates by lower
    bound and as many by upper bound. A user's result is accepted only if the bounds prove both guarantees. All other
    users fall back to exact search at increasing depths, which is superlinear when most ratings go to a few
    movies. All returned similarities are exact.
    """
    vectors = unit_vectors(cells)
    index = _CutLists.build(vectors, depth, k)
    candidates = index.candidates(
        index.entries,
        partial(_select_candidates, oversampling * k),
        TILE_WORK,
        bound=_max_unselected_bound,
    )
    neighbours = store(index.complete(candidates, k), "neighbours")
    bounds = _unscanned_upper_bounds(index.entries).unionByName(
        candidates.select("user_id", "bound")
    )
    unresolved_users = store(
        _find_users_without_guarantee(bounds, neighbours, k), "open-users"
    )
    if unresolved_users.isEmpty():
        return neighbours
    exact_neighbours = _exact_search(
        vectors, unresolved_users, k, depth * _DEPTH_GROWTH, TILE_WORK
    )
    return union_all(
        [neighbours.join(unresolved_users, "user_id", "left_anti"), exact_neighbours]
    )


def _exact_search(
    vectors: DataFrame,
    unresolved_users: DataFrame | None,
    k: int,
    depth: int,
    tile_work: int,
) -> DataFrame:
    """Find the exact neighbours of ``unresolved_users``, or of all users if it is ``None``."""
    results = []

    def filter_unresolved(df: DataFrame) -> DataFrame:
        return (
            df
            if unresolved_users is None
            else lookup(df, unresolved_users, ["user_id"], "left_semi")
        )

    while _should_truncate_lists(vectors, filter_unresolved(vectors), depth):
        index = _CutLists.build(vectors, depth, k)
        asks = filter_unresolved(index.entries)
        neighbours = store(
            index.search(asks, partial(_prune_by_upper_bound, k), k, tile_work),
            "neighbours",
        )
        unresolved_users = store(
            _find_unresolved_users(asks, neighbours, k), "open-users"
        )
        results.append(neighbours.join(unresolved_users, "user_id", "left_anti"))
        if unresolved_users.isEmpty():
            return union_all(results)
        depth *= _DEPTH_GROWTH
    return union_all(
        [
            *results,
            _search_full_lists(filter_unresolved(vectors), vectors, k, tile_work),
        ]
    )


def _should_truncate_lists(vectors: DataFrame, asks: DataFrame, depth: int) -> bool:
    saved_products = (
        asks.filter(F.col("n_raters") > depth)
        .agg(total(F.col("n_raters") - depth))
        .first()[0]
    )
    return saved_products > 0 and saved_products > _CUTTING_COST * vectors.count()


def _search_full_lists(
    asks: DataFrame, vectors: DataFrame, k: int, tile_work: int
) -> DataFrame:
    columns = ["user_id", "movie_id", "weight", "n_raters"]
    return _rank_neighbours(
        _generate_candidate_pairs(
            asks.select(*columns),
            vectors.select(*columns),
            partial(_top_k_indices, k),
            tile_work,
        ),
        k,
    )


@dataclass(frozen=True)
class _CutLists:
    """Truncated inverted index of unit vectors. Only a popular movie's highest-weight raters are marked ``read``.

    Each entry also has the movie's ``unread_weight`` (the maximum rater weight below the cutoff) and the user's
    ``popular_length`` and ``unread_length`` (the L2 norms of the popular and unscanned parts of their vector).
    """

    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, depth: int, k: int) -> "_CutLists":
        """Build the index, truncating the rater lists of movies with more than ``depth`` raters."""
        popular_df = vectors.filter(F.col("n_raters") > depth).drop("n_raters")
        popular_df = store(
            lookup(
                popular_df.drop("mean_rating"),
                _popular_movie_candidates(popular_df, k),
                ["user_id"],
            ),
            "popular-cells",
        )
        weight_bin = F.floor(F.col("weight") * _WEIGHT_LEVELS)
        histogram = (
            popular_df.groupBy("movie_id", weight_bin.alias("level"))
            .agg(
                F.count("contender").alias("size"),
                F.max(F.when(F.col("contender"), F.col("weight"))).alias("top"),
            )
            .withColumn(
                "down_to_here",
                F.sum("size").over(
                    Window.partitionBy("movie_id").orderBy(F.desc("level"))
                ),
            )
        )
        within_depth = F.col("down_to_here") - F.col("size") < depth
        cutoffs = histogram.groupBy("movie_id").agg(
            F.min(F.when(within_depth, F.col("level"))).alias("lowest_level"),
            F.sum(F.when(within_depth, F.col("size"))).alias("n_raters"),
            F.coalesce(F.max(F.when(~within_depth, F.col("top"))), F.lit(0.0)).alias(
                "unread_weight"
            ),
        )
        is_scanned = F.col("contender").isNotNull() & (
            weight_bin >= F.col("lowest_level")
        )
        truncated_lists = lookup(
            popular_df, store(cutoffs, "cuts"), ["movie_id"]
        ).withColumns({"read": is_scanned, "popular": F.lit(True)})
        norms = truncated_lists.groupBy("user_id").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("popular_length"),
            F.sqrt(F.sum(F.when(~F.col("read"), F.col("weight") ** 2))).alias(
                "unread_length"
            ),
        )
        full_lists = vectors.filter(F.col("n_raters") <= depth).drop("mean_rating")
        full_lists = full_lists.withColumns(
            {"read": F.lit(True), "popular": F.lit(False), "unread_weight": F.lit(0.0)}
        )
        entries = lookup(
            full_lists.unionByName(truncated_lists.select(*full_lists.columns)),
            store(norms, "lengths"),
            ["user_id"],
        )
        return cls(
            store(entries.fillna(0.0, ["popular_length", "unread_length"]), "cut-lists")
        )

    def search(self, asks: DataFrame, select_fn, k: int, tile_work: int) -> DataFrame:
        """Select candidates for the query vectors in ``asks``, rescore them and return each user's top ``k``."""
        return self.complete(self.candidates(asks, select_fn, tile_work), k)

    def candidates(
        self, asks: DataFrame, select_fn, tile_work: int, **metric_fns
    ) -> DataFrame:
        """Return the pairs selected by ``select_fn``, with their partial similarity over the scanned entries."""
        common_cols = ["user_id", "movie_id", "weight", "n_raters"]
        raters = self.entries.filter("read").select(*common_cols, "unread_length")
        pairs = _generate_candidate_pairs(
            asks.select(*common_cols, "popular_length"),
            raters,
            select_fn,
            tile_work,
            **metric_fns,
        )
        return store(pairs, "candidates")

    def complete(self, candidates: DataFrame, k: int) -> DataFrame:
        """Rescore the candidates to include their unscanned entries and return each user's top ``k``."""
        unscanned_df = self.entries.filter(~F.col("read")).select(
            F.col("user_id").alias("neighbour_id"),
            "movie_id",
            F.col("weight").alias("unread"),
        )
        residuals = (
            skewed_many_to_many_join(candidates, unscanned_df, "neighbour_id")
            .join(self.entries.filter("popular"), ["user_id", "movie_id"])
            .select(
                "user_id",
                "neighbour_id",
                (F.col("weight") * F.col("unread")).alias("similarity"),
            )
        )
        terms = candidates.select(*residuals.columns).unionByName(residuals)
        return _rank_neighbours(
            terms.groupBy("user_id", "neighbour_id").agg(
                F.sum("similarity").alias("similarity")
            ),
            k,
        )


def _popular_movie_candidates(popular: DataFrame, k: int) -> DataFrame:
    """Return the users who could be another user's neighbour based on popular movies alone.

    Users with identical ratings of all popular movies differ on those movies only in scale, so every query user
    ranks them the same way: by descending weight, then ascending id. Only the top ``k + 1`` are kept, plus any
    close enough to tie after rounding. Rater lists therefore grow with the number of distinct rating profiles
    rather than the number of users, and large groups of identical accounts are never compared pairwise.
    """

    def fingerprint(value_col: str) -> Column:
        return F.struct(
            F.bit_xor(F.xxhash64("movie_id", value_col)),
            F.bit_xor(F.xxhash64(value_col, "movie_id")),
        )

    profiles = popular.groupBy("user_id").agg(
        fingerprint("mean_rating").alias("taste"),
        fingerprint("weight").alias("weights"),
        F.max("weight").alias("scale"),
        F.min("weight").alias("lightest"),
    )
    profiles = store(
        top_k_per_group(profiles, ["weights"], ["user_id"], k + 1).drop("rank"),
        "profiles",
    )
    top_profiles = top_k_per_group(
        profiles, ["taste"], [F.desc("scale"), "user_id"], k + 1
    )
    thresholds = top_profiles.filter(F.col("rank") == k + 1).select(
        "taste", F.col("scale").alias("bar")
    )
    # The similarity gap is at least the scale gap multiplied by the query user's weight.
    min_gap = (F.col("bar") - F.col("scale")) * profiles.agg(F.min("lightest")).scalar()
    candidates = lookup(profiles, store(thresholds, "bars"), ["taste"]).filter(
        F.coalesce(min_gap, F.lit(0.0)) <= _TIE_MARGIN
    )
    return candidates.select("user_id", F.lit(True).alias("contender"))


def _unscanned_upper_bounds(asks: DataFrame) -> DataFrame:
    """Return each user's upper ``bound`` on similarity to raters who overlap only in unscanned entries, if any."""
    bound = F.least(
        F.sum(F.col("weight") * F.col("unread_weight")), F.max("popular_length")
    )
    return (
        asks.filter(F.col("unread_weight") > 0)
        .groupBy("user_id")
        .agg(bound.alias("bound"))
    )


def _find_unresolved_users(asks: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Find users whose k-th neighbour could be displaced by a rater who overlaps only in unscanned entries."""
    kth_neighbours = neighbours.filter(F.col("rank") == k).select(
        "user_id", "similarity"
    )
    is_unresolved = F.col("bound") + _TIE_MARGIN >= F.coalesce("similarity", F.lit(0.0))
    return (
        _unscanned_upper_bounds(asks)
        .join(kth_neighbours, "user_id", "left")
        .filter(is_unresolved)
        .select("user_id")
    )


def _find_users_without_guarantee(
    bounds: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Find users who could miss the recall or similarity guarantee, given ``bounds`` on all raters not rescored.

    A neighbour that exceeds all of a user's bounds is in the exact top ``k``. Each remaining position contributes
    at most the highest bound.
    """
    max_bounds = (
        bounds.filter(F.col("bound") > 0)
        .groupBy("user_id")
        .agg((F.max("bound") + _TIE_MARGIN).alias("bound"))
    )
    confirmed = F.when(F.col("similarity") > F.col("bound"), F.col("similarity"))
    max_total = F.coalesce(F.sum(confirmed), F.lit(0.0)) + (
        k - F.count(confirmed)
    ) * F.max("bound")
    is_guaranteed = (F.count(confirmed) / k >= _MIN_RECALL) & (
        F.sum("similarity") >= _MIN_SIMILARITY_SHARE * max_total
    )
    users = (
        max_bounds.join(neighbours, "user_id", "left")
        .groupBy("user_id")
        .agg(is_guaranteed.alias("proven"))
    )
    return users.filter(~F.col("proven")).select("user_id")


def _generate_candidate_pairs(
    asks: DataFrame, raters: DataFrame, select_fn, tile_work: int, **metric_fns
) -> DataFrame:
    """Compute each user's dot products in each tile and return the pairs selected by ``select_fn``.

    Each of ``metric_fns`` computes a scalar from a user's dot products and the selection, which is added as a column.
    """

    def process_tile(tile: Tile) -> pa.Table:
        user_ids, rater_indices, similarities = [], [], []
        metrics = {name: [] for name in metric_fns}
        for user_id, query_indices in tile.users():
            matches, dot_products = tile.products(user_id, query_indices)
            selected = select_fn(tile, query_indices[0], matches, dot_products)
            user_ids.append(np.full(len(selected), user_id))
            rater_indices.append(matches[selected])
            similarities.append(dot_products[selected])
            for name, metric_fn in metric_fns.items():
                metrics[name].append(
                    np.full(
                        len(selected),
                        metric_fn(
                            tile, query_indices[0], matches, dot_products, selected
                        ),
                    )
                )
        neighbour_ids = tile.raters["user_id"][np.concatenate(rater_indices)]
        value_arrays = map(np.concatenate, [similarities, *metrics.values()])
        return pa.table(
            [np.concatenate(user_ids), neighbour_ids, *value_arrays], list(schema)
        )

    schema = {"user_id": "bigint", "neighbour_id": "bigint"} | dict.fromkeys(
        ["similarity", *metric_fns], "double"
    )
    return map_tiles(
        asks,
        raters,
        process_tile,
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
        tile_work,
    )


def _top_k_indices(
    k: int, tile: Tile, ask: int, met: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``k`` largest dot products in ``sums``, breaking ties by lower user id."""
    if len(sums) <= k:
        return np.arange(len(sums))
    candidates = np.flatnonzero(sums >= np.partition(sums, -k)[-k] - _TIE_MARGIN)
    return candidates[
        np.lexsort(
            (
                tile.raters["user_id"][met[candidates]],
                -sums[candidates].round(TIE_DIGITS),
            )
        )[:k]
    ]


def _residual_upper_bound(tile: Tile, ask: int, met: np.ndarray) -> np.ndarray:
    """Return the Cauchy-Schwarz upper bound on what unscanned entries can add to each dot product."""
    return tile.asks["popular_length"][ask] * tile.raters["unread_length"][met]


def _select_candidates(
    count: int, tile: Tile, ask: int, met: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the indices that are in the top ``count`` by either the lower or the upper similarity bound."""
    bounds = (sums, sums + _residual_upper_bound(tile, ask, met))
    return np.union1d(
        *(_top_k_indices(count, tile, ask, met, bound) for bound in bounds)
    )


def _max_unselected_bound(
    tile: Tile, ask: int, met: np.ndarray, sums: np.ndarray, chosen: np.ndarray
) -> float:
    """Return the highest upper bound among unselected candidates. Those with no residual are already outranked."""
    residuals = _residual_upper_bound(tile, ask, met)
    residuals[chosen] = 0.0
    return (sums + residuals)[residuals > 0].max(initial=0.0)


def _prune_by_upper_bound(
    k: int, tile: Tile, ask: int, met: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the indices of the current top ``k`` and of any candidate whose upper bound could reach them."""
    top_indices = _top_k_indices(k, tile, ask, met, sums)
    if len(sums) <= k:
        return top_indices
    residuals = _residual_upper_bound(tile, ask, met)
    keep_mask = (residuals > 0) & (
        sums + residuals >= sums[top_indices].min() - _TIE_MARGIN
    )
    keep_mask[top_indices] = True
    return np.flatnonzero(keep_mask)


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k_per_group(
        candidates, ["user_id"], ranking_order("similarity", "neighbour_id"), k
    )
    return ranked_df.select("user_id", "rank", "neighbour_id", "similarity")
