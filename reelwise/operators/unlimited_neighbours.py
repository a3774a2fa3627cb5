"""Neighbour scores for requested user-movie pairs, using all similar users rather than only the top k.

A score sums over paths from the user through a co-rated movie to a rater of the target movie. Most paths are
aggregated in tiles. Paths involving the most rated movies (hot movies, passed as ``blockbusters``) grow
quadratically, so they are pre-aggregated per movie pair instead, and their raters are counted with bitmasks.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.corating import TILE_WORK, Tile, map_tiles
from reelwise.operators.neighbours import POPULAR_RATERS, unit_vectors
from reelwise.operators.reshaping import union_all
from reelwise.operators.skew import lookup
from reelwise.operators.splits import PAIR_KEY
from reelwise.sources.workspace import store

# Users are counted per subset of the hot movies, so there are at most 65,536 counters.
_MAX_HOT_MOVIES = 16
_SUM_COLUMNS = ("n_raters", "weight", "weighted_rating")


def unlimited_neighbour_scores(
    pairs: DataFrame,
    cells: DataFrame,
    popular_raters: int = POPULAR_RATERS,
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Return ``n_raters`` and ``user_sim_score`` for each pair whose movie was rated by a similar user.

    Movies with more than ``popular_raters`` raters may be treated as hot. This threshold and ``tile_work``
    affect only performance.
    """
    vectors = unit_vectors(cells)
    rater_counts = vectors.select("movie_id", "n_raters").distinct()
    popular_movies = rater_counts.filter(F.col("n_raters") > popular_raters).orderBy(
        F.desc("n_raters"), "movie_id"
    )
    blockbusters = [row.movie_id for row in popular_movies.take(_MAX_HOT_MOVIES)]
    targets = store(
        lookup(
            pairs.select(*PAIR_KEY).dropna().distinct(),
            rater_counts,
            ["movie_id"],
            "inner",
        ),
        "wanted-pairs",
    )

    partial_sums = []
    if blockbusters:
        masks = store(_build_user_bitmasks(vectors, blockbusters, "mask"), "masks")
        partial_sums = [
            _sums_by_movie_pairs(targets, vectors, blockbusters),
            _count_raters_by_bitmask(targets, masks, blockbusters),
        ]
        vectors = store(lookup(vectors, masks, ["user_id"]), "unit-vectors")
    else:
        vectors = vectors.withColumn("mask", F.lit(0))
    partial_sums.append(_sums_in_tiles(targets, vectors, blockbusters, tile_work))

    totals = (
        union_all(partial_sums)
        .groupBy(*PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    score = (F.col("weighted_rating") / F.col("weight")).alias("user_sim_score")
    return totals.filter(F.col("n_raters") > 0).select(
        *PAIR_KEY, F.col("n_raters").cast("bigint"), score
    )


def _hot_movie_bit(blockbusters: Sequence[int]) -> Column:
    """Return the movie's bit in the hot-movie bitmask, or 0 if the movie is not hot."""
    bits = (
        F.when(F.col("movie_id") == movie_id, 1 << bit_index)
        for bit_index, movie_id in enumerate(blockbusters)
    )
    return F.coalesce(*bits, F.lit(0))


def _build_user_bitmasks(
    pairs: DataFrame, blockbusters: Sequence[int], output_col: str
) -> DataFrame:
    return pairs.groupBy("user_id").agg(
        F.bit_or(_hot_movie_bit(blockbusters)).alias(output_col)
    )


def _sums_by_movie_pairs(
    targets: DataFrame, vectors: DataFrame, blockbusters: Sequence[int]
) -> DataFrame:
    """Sum weights and weighted ratings over all paths whose co-rated movie or target movie is hot."""
    corated = vectors.select("user_id", F.col("movie_id").alias("via"), "weight")
    is_hot_corated = F.col("via").isin(blockbusters)
    is_hot_target = F.col("movie_id").isin(blockbusters)

    def build_paths(endpoints: DataFrame) -> DataFrame:
        hot_corated_paths = _join_bounded_by_user(
            endpoints, corated.filter(is_hot_corated)
        )
        return hot_corated_paths.unionByName(
            _join_bounded_by_user(
                corated.filter(~is_hot_corated), endpoints.filter(is_hot_target)
            )
        )

    weight = F.col("weight")
    rating = F.col("mean_rating")
    movie_pair_sums = (
        build_paths(vectors.select(*PAIR_KEY, "mean_rating"))
        .groupBy("via", "movie_id")
        .agg(F.sum(weight).alias("link"), F.sum(weight * rating).alias("rated_link"))
    )
    sums = (
        lookup(
            store(build_paths(targets.select(*PAIR_KEY)), "paths"),
            store(movie_pair_sums, "links"),
            ["via", "movie_id"],
            "inner",
        )
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.sum(weight * F.col(name)).alias(name)
                for name in ("link", "rated_link", "weight")
            )
        )
        .join(vectors.select(*PAIR_KEY, "mean_rating"), PAIR_KEY, "left")
    )
    # A user who rated the target movie is included in its movie-pair sums, but is not their own neighbour.
    self_weight = F.when(rating.isNotNull(), weight).otherwise(0.0)
    return sums.select(
        *PAIR_KEY,
        F.lit(0.0).alias("n_raters"),
        (F.col("link") - self_weight).alias("weight"),
        (F.col("rated_link") - self_weight * F.coalesce(rating, F.lit(0.0))).alias(
            "weighted_rating"
        ),
    )


def _join_bounded_by_user(df: DataFrame, bounded_df: DataFrame) -> DataFrame:
    """Inner join on ``user_id`` to ``bounded_df``, which has at most one row per user and hot movie."""
    user_arrays = bounded_df.groupBy("user_id").agg(
        F.collect_list(F.struct(*bounded_df.drop("user_id").columns)).alias("few")
    )
    return lookup(df, store(user_arrays, "few"), ["user_id"], "inner").select(
        *df.columns, F.inline("few")
    )


def _count_raters_by_bitmask(
    targets: DataFrame, masks: DataFrame, blockbusters: Sequence[int]
) -> DataFrame:
    """For each hot target movie, count the other raters who co-rated at least one hot movie with the user."""
    subset_counts = np.zeros(2 ** len(blockbusters))
    for mask, n_users in masks.groupBy("mask").count().collect():
        subset_counts[mask] = n_users
    # Sum over subsets: a cumulative sum along each bit turns exact-mask counts into totals over all submasks.
    for bit_index in range(len(blockbusters)):
        subset_counts = (
            subset_counts.reshape(-1, 2, 2**bit_index).cumsum(axis=1).ravel()
        )

    def count_disjoint_raters(user_masks: pa.Array, bits: pa.Array) -> pa.Array:
        complement_masks = (len(subset_counts) - 1) & ~user_masks.to_numpy()
        return pa.array(
            subset_counts[complement_masks]
            - subset_counts[complement_masks & ~bits.to_numpy()]
        )

    bit = _hot_movie_bit(blockbusters)
    is_rater = (F.col("mask").bitwiseAND(bit) != 0).cast("int")
    n_coraters = (
        F.col("n_raters")
        - F.arrow_udf(count_disjoint_raters, "double")("mask", bit)
        - is_rater
    )
    rater_counts = lookup(targets.filter(bit != 0), masks, ["user_id"], "inner").select(
        *PAIR_KEY, n_coraters.alias("n_raters")
    )
    return rater_counts.withColumns(
        {"weight": F.lit(0.0), "weighted_rating": F.lit(0.0)}
    )


def _sums_in_tiles(
    targets: DataFrame, vectors: DataFrame, blockbusters: Sequence[int], tile_work: int
) -> DataFrame:
    """The weights along paths that touch no blockbuster, and all raters that the masks alone do not count."""
    is_not_hot = _hot_movie_bit(blockbusters) == 0
    query_users = _build_user_bitmasks(targets, blockbusters, "wanted_mask").join(
        vectors.select("user_id", "mask").distinct(), "user_id"
    )
    # Add target movies to the user's vector with weight 0 to fetch their raters without affecting similarity.
    queries = (
        vectors.drop("mean_rating", "mask")
        .unionByName(targets.withColumn("weight", F.lit(0.0)))
        .filter(is_not_hot)
    )
    queries = lookup(queries, store(query_users, "askers"), ["user_id"], "inner")
    schema = "user_id bigint, movie_id bigint, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    return map_tiles(
        queries,
        vectors.filter(is_not_hot),
        partial(_tile_sums, blockbusters),
        schema,
        tile_work,
    )


def _tile_sums(blockbusters: Sequence[int], tile: Tile) -> pa.Table:
    is_target = tile.asks["weight"] == 0
    bits = 1 << np.arange(len(blockbusters))
    similarity = np.zeros(len(tile.rater_ids))
    user_ids, movie_ids, sums = [], [], []
    for user_id, query_indices in tile.users():
        target_indices = query_indices[is_target[query_indices]]
        mask = tile.asks["mask"][query_indices[0]]
        corater_indices, dot_products = tile.products(
            user_id, query_indices[~is_target[query_indices]]
        )

        rating_indices = tile.list_entries(target_indices)
        similarity[tile.rater_of[corater_indices]] = dot_products
        weights = similarity[tile.rater_of[rating_indices]]
        similarity[tile.rater_of[corater_indices]] = 0
        is_similar = (weights > 0) | (
            tile.raters["mask"][rating_indices] & mask != 0
        ) & (tile.raters["user_id"][rating_indices] != user_id)
        terms = np.stack(
            [is_similar, weights, weights * tile.raters["mean_rating"][rating_indices]]
        )
        movie_ids.append(tile.asks["movie_id"][target_indices])
        sums.append(
            np.add.reduceat(
                terms,
                np.cumsum(tile.list_length[target_indices])
                - tile.list_length[target_indices],
                axis=1,
            )
        )

        hot_target_indices = np.flatnonzero(
            bits & tile.asks["wanted_mask"][query_indices[0]]
        )
        corater_masks = tile.raters["mask"][corater_indices]
        disjoint_rater_counts = np.count_nonzero(
            corater_masks[corater_masks & mask == 0] & bits[hot_target_indices, None],
            axis=1,
        )
        movie_ids.append(np.array(blockbusters, dtype=np.int64)[hot_target_indices])
        sums.append(np.outer([1.0, 0.0, 0.0], disjoint_rater_counts))
        user_ids.append(np.full(len(target_indices) + len(hot_target_indices), user_id))
    table = pa.table(
        [np.concatenate(user_ids), np.concatenate(movie_ids), *np.hstack(sums)],
        [*PAIR_KEY, *_SUM_COLUMNS],
    )
    return table.filter(table["n_raters"].to_numpy() > 0)
