"""Exact top-k movie search per user that avoids scoring the full user-movie cross join.

Similar users are grouped into cohorts, each summarized by the bounding box of its vectors. The first pass
scores a few seed movies, chosen at the box center, to give each user a floor: a lower bound on their k-th
best score. The second pass scores only movies whose upper bound over the box reaches the cohort's minimum
floor. Both passes score bounded-size tiles inside tasks and emit at most ``k`` rows per user and tile.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.defaults import TIE_DIGITS
from reelwise.functions.arrow import to_matrix
from reelwise.operators.ordering import top_k_per_user, top_k_per_group
from reelwise.operators.skew import (
    bucket,
    explode_range,
    grouped_evenly,
    lazy_hot_keys,
    lookup,
    force_repartition,
)
from reelwise.sources.workspace import store

# Absorbs floating-point differences between a score, its upper bound and the same score computed elsewhere.
_SCORE_TOLERANCE = 1e-8
_PAIRS_PER_BATCH = 65_536
_LOW_FLOOR_FRACTIONS = (0.03, 0.25)
_MIN_USERS_TO_SPLIT = 8


class PairScorer(Protocol):
    """Scores users against movies, both given as rows of a matrix."""

    def scores(self, users: np.ndarray, movies: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per user and one column per movie."""

    def ceilings(
        self, low: np.ndarray, high: np.ndarray, movies: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each movie's score for user vectors between ``low`` and ``high``."""

    def limits(self, movies: np.ndarray) -> np.ndarray:
        """Return an upper bound on each movie's score for any user, used to order movies and stop early."""


@dataclass(frozen=True)
class Tiling:
    """Seed shortlist size and the number of users and movies per tile. These affect only performance."""

    seeds: int = 128
    users: int = 2_048
    movies: int = 2_048


@dataclass(frozen=True)
class _BoundingBox:
    cohort: int
    floor: float
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class CatalogSearch:
    """Top-``k`` search per user over materialized ``movie_id`` and ``vector`` rows, skipping ``excluded`` pairs."""

    movies: DataFrame
    excluded: DataFrame
    scorer: PairScorer
    k: int
    tiling: Tiling = Tiling()

    def floors(self, users: DataFrame) -> DataFrame:
        """Run the first pass: add ``floor`` to materialized ``user_id``, ``vector`` and integer ``cohort`` rows.

        An optional ``bar`` column holds a target score for which only the rank is needed. The floor is then at
        least that score, and users with ``k`` movies found above it are dropped, as it is outside their top k.
        """
        target_score = (
            F.col("bar") if "bar" in users.columns else F.lit(None).cast("double")
        )
        users = users.withColumn("floor", F.coalesce(target_score, F.lit(-math.inf)))
        n_seeds = max(self.tiling.seeds, self.k)
        boxes = _cohort_bounding_boxes(users)
        candidates = self._picks(
            partial(_select_seed_movies, self.scorer, n_seeds), boxes
        )
        ranked = self._lists(
            users,
            boxes,
            top_k_per_group(
                candidates, ["cohort"], [F.desc("promise"), "movie_id"], n_seeds
            ),
        )

        kth_scores = ranked.filter(F.col("rank") == self.k).select("user_id", "score")
        remaining_users = users.join(kth_scores, "user_id", "left").filter(
            F.coalesce(F.col("score") <= target_score + _SCORE_TOLERANCE, F.lit(True))
        )
        return store(
            remaining_users.withColumn("floor", F.greatest("floor", "score")).drop(
                "score"
            ),
            "floors",
        )

    def best(self, floors: DataFrame) -> DataFrame:
        """Run the second pass: return top ``user_id``, ``rank``, ``movie_id``, ``score`` rows that reach the floor."""
        users = _split_by_floor(floors)
        boxes = _cohort_bounding_boxes(users)
        return self._lists(
            users,
            boxes,
            self._picks(partial(_prune_by_upper_bound, self.scorer), boxes),
        )

    def _picks(self, select_fn: Callable, boxes: DataFrame) -> DataFrame:
        """Select candidates for each box with ``select_fn``, pairing every block of boxes with every catalogue page."""
        n_blocks, n_pages = (
            1 + df.count() // self.tiling.movies for df in (boxes, self.movies)
        )
        box_rows = boxes.select(
            "*",
            bucket(n_blocks, "cohort").alias("block"),
            explode_range(F.lit(n_pages)).alias("page"),
        )
        movie_rows = self.movies.select(
            "movie_id",
            "vector",
            explode_range(F.lit(n_blocks)).alias("block"),
            bucket(n_pages, "movie_id").alias("page"),
        )
        rows = box_rows.unionByName(movie_rows, allowMissingColumns=True)
        scorer = self.scorer
        tiles = grouped_evenly(
            rows,
            F.col("block").cast("bigint") * n_pages + F.col("page"),
            n_blocks * n_pages,
        )
        schema = "cohort bigint, movie_id bigint, promise double"
        return tiles.applyInArrow(
            lambda tile: _select_tile_candidates(scorer, select_fn, tile), schema
        )

    def _lists(
        self, users: DataFrame, boxes: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        scorer = self.scorer
        k = self.k
        shortlist = store(candidates.select("cohort", "movie_id"), "shortlist")
        tile_results = _tiles(
            users, boxes, shortlist, self.movies, self.excluded, self.tiling
        ).applyInArrow(
            lambda tile: _top_k_in_tile(scorer, k, tile),
            "user_id bigint, movie_id bigint, score double",
        )
        return top_k_per_user(tile_results, k)


def _split_by_floor(users: DataFrame) -> DataFrame:
    """Move the users with the lowest floors into separate cohorts, so that more movies are pruned for the rest."""
    floor_quantiles = F.percentile_approx("floor", list(_LOW_FLOOR_FRACTIONS), 1_000)
    split_points = F.when(
        F.count("*") >= _MIN_USERS_TO_SPLIT, floor_quantiles
    ).otherwise(F.array())
    boundaries = users.groupBy("cohort").agg(split_points.alias("borders"))
    # Materialize the boundaries: approximate percentiles are nondeterministic, and every use must see the same cohorts.
    with_boundaries = lookup(users, store(boundaries, "borders"), ["cohort"])
    tier = F.size(
        F.filter(
            F.array_append("borders", -math.inf),
            lambda boundary: F.col("floor") > boundary,
        )
    )
    return with_boundaries.withColumn(
        "cohort", F.col("cohort") * (len(_LOW_FLOOR_FRACTIONS) + 2) + tier
    ).drop("borders")


def _cohort_bounding_boxes(users: DataFrame) -> DataFrame:
    """Return each cohort's ``n_users``, minimum ``floor``, and bounding box corners ``low`` and ``high``."""
    dim_bounds = F.struct("pos", F.min("col").alias("low"), F.max("col").alias("high"))
    boxes = (
        users.select("cohort", "floor", F.posexplode("vector"))
        .groupBy("cohort", "pos")
        .agg(
            F.count("*").alias("n_users"),
            F.min("floor").alias("floor"),
            dim_bounds.alias("side"),
        )
        .groupBy("cohort", "n_users", "floor")
        .agg(F.sort_array(F.collect_list("side")).alias("sides"))
        .select("cohort", "n_users", "floor", "sides.low", "sides.high")
    )
    return store(boxes, "boxes")


def _select_tile_candidates(
    scorer: PairScorer, select_fn: Callable, tile: pa.Table
) -> pa.Table:
    boxes, movies = (
        tile.filter(tile[key].is_valid()) for key in ("cohort", "movie_id")
    )
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(boxes) and len(movies):
        ids, vectors, upper_bounds = _sort_by_upper_bound(scorer, movies)
        corners = to_matrix(boxes["low"]), to_matrix(boxes["high"])
        for box in map(
            _BoundingBox,
            boxes["cohort"].to_numpy(),
            boxes["floor"].to_numpy(),
            *corners,
        ):
            if n_eligible := _count_reaching_floor(upper_bounds, box.floor):
                selected_idx, scores = select_fn(box, vectors[:n_eligible])
                candidates.append(
                    (
                        np.full(len(selected_idx), box.cohort),
                        ids[selected_idx],
                        scores[selected_idx],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*candidates, strict=True))),
        ["cohort", "movie_id", "promise"],
    )


def _sort_by_upper_bound(
    scorer: PairScorer, movies: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = to_matrix(movies["vector"])
    upper_bounds = scorer.limits(vectors)
    order = np.argsort(-upper_bounds)
    return movies["movie_id"].to_numpy()[order], vectors[order], upper_bounds[order]


def _count_reaching_floor(upper_bounds: np.ndarray, floor: float) -> int:
    """Count the upper bounds at or above the floor. They must be sorted in descending order."""
    return len(upper_bounds) - np.searchsorted(
        upper_bounds[::-1], floor - _SCORE_TOLERANCE
    )


def _select_seed_movies(
    scorer: PairScorer, seeds: int, box: _BoundingBox, movies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    center_scores = scorer.scores((box.low + box.high)[None] / 2, movies)[0]
    return np.argsort(-center_scores)[:seeds], center_scores


def _prune_by_upper_bound(
    scorer: PairScorer, box: _BoundingBox, movies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    upper_bounds = scorer.ceilings(box.low, box.high, movies)
    return np.flatnonzero(upper_bounds >= box.floor - _SCORE_TOLERANCE), upper_bounds


def _tiles(
    users: DataFrame,
    boxes: DataFrame,
    shortlist: DataFrame,
    movies: DataFrame,
    excluded: DataFrame,
    tiling: Tiling,
) -> GroupedData:
    """Group each block of a cohort's users with each page of its shortlist and their excluded user-movie pairs."""
    page_counts = shortlist.groupBy("cohort").agg(
        F.ceil(F.count("*") / tiling.movies).alias("pages")
    )
    block_counts = boxes.select(
        "cohort", F.ceil(F.col("n_users") / tiling.users).alias("blocks")
    )
    layout = store(page_counts.join(block_counts, "cohort"), "layout")
    user_hot_keys = lazy_hot_keys(layout, ["cohort"], "blocks")
    movie_hot_keys = lazy_hot_keys(layout, ["cohort"], "pages")
    n_blocks = F.col("blocks")
    n_pages = F.col("pages")
    block = bucket(n_blocks, "user_id").alias("block")
    page = bucket(n_pages, "movie_id").alias("page")
    all_blocks = explode_range(n_blocks).alias("block")
    all_pages = explode_range(n_pages).alias("page")

    candidates = force_repartition(
        lookup(shortlist, movies, ["movie_id"]), "cohort", "movie_id"
    )
    exclusions = lookup(
        excluded.select("user_id", "movie_id"),
        users.select("user_id", "cohort"),
        ["user_id"],
        "inner",
    )
    exclusions = lookup(exclusions, shortlist, ["cohort", "movie_id"], "left_semi")
    users, exclusions = (
        lookup(df, layout, ["cohort"], "inner", user_hot_keys)
        for df in (users, exclusions)
    )
    candidates = lookup(candidates, layout, ["cohort"], "inner", movie_hot_keys)
    user_rows = users.select("cohort", block, all_pages, "user_id", "vector", "floor")
    movie_rows = candidates.select("cohort", all_blocks, page, "movie_id", "vector")
    exclusion_rows = exclusions.select("cohort", block, page, "user_id", "movie_id")

    rows = user_rows.unionByName(movie_rows, allowMissingColumns=True).unionByName(
        exclusion_rows, allowMissingColumns=True
    )
    return force_repartition(rows, "cohort", "block", "page").groupBy(
        "cohort", "block", "page"
    )


def _top_k_in_tile(scorer: PairScorer, k: int, tile: pa.Table) -> pa.Table:
    has_user = tile["user_id"].is_valid()
    has_movie = tile["movie_id"].is_valid()
    users = tile.filter(pc.invert(has_movie)).sort_by("floor")
    movies = tile.filter(pc.invert(has_user))
    exclusions = tile.filter(pc.and_(has_user, has_movie))
    user_ids = users["user_id"].to_numpy()
    if len(users) == 0 or len(movies) == 0:
        return pa.table(
            {"user_id": user_ids[:0], "movie_id": user_ids[:0], "score": np.empty(0)}
        )

    user_vectors = to_matrix(users["vector"])
    floors = users["floor"].to_numpy()
    movie_ids, movie_vectors, upper_bounds = _sort_by_upper_bound(scorer, movies)
    is_excluded = np.zeros((len(users), len(movies)), dtype=bool)
    excluded_user_idx = pc.index_in(exclusions["user_id"], users["user_id"]).to_numpy()
    is_excluded[
        excluded_user_idx,
        pc.index_in(exclusions["movie_id"], pa.array(movie_ids)).to_numpy(),
    ] = True
    batch_size = max(1, _PAIRS_PER_BATCH // len(movies))
    results = []
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(users), batch_size)
    ):
        n_eligible = max(_count_reaching_floor(upper_bounds, floors[batch.start]), 1)
        scores = scorer.scores(user_vectors[batch], movie_vectors[:n_eligible])
        user_idx, movie_idx = _top_k_per_row(
            scores, is_excluded[batch, :n_eligible], floors[batch], movie_ids, k
        )
        columns = {
            "user_id": user_ids[batch][user_idx],
            "movie_id": movie_ids[movie_idx],
            "score": scores[user_idx, movie_idx],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results).combine_chunks()


def _top_k_per_row(
    scores: np.ndarray,
    is_excluded: np.ndarray,
    floors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` non-excluded scores that reach its floor. Ties go to the lower id."""
    is_candidate = (scores >= floors[:, None] - _SCORE_TOLERANCE) & ~is_excluded
    # For rows with many candidates, raise the threshold to the row's k-th best score to keep the sort small.
    needs_pruning = np.count_nonzero(is_candidate, axis=1) > 2 * k
    if needs_pruning.any():
        masked_scores = np.where(
            is_candidate[needs_pruning], scores[needs_pruning], -np.inf
        )
        is_candidate[needs_pruning] = (
            masked_scores
            >= np.partition(masked_scores, -k, axis=1)[:, [-k]] - _SCORE_TOLERANCE
        )
    row, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    order = np.lexsort((ids[column], -scores[row, column].round(TIE_DIGITS), row))
    top_idx = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return row[top_idx], column[top_idx]
