"""Predict a user's rating of a movie as the similarity-weighted mean of their neighbours' ratings (votes)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.reshaping import union_all
from reelwise.operators.skew import (
    HotKeys,
    bucket,
    explode_range,
    fits_broadcast,
    lookup,
    force_repartition,
)
from reelwise.operators.splits import PAIR_KEY
from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import store, store_in_waves, temporary_tables

_FILTER_WORDS = 8
# Target number of ratings per shuffled bundle, and of neighbours whose votes are aggregated in one task.
_BUNDLE_RATINGS = 1_024
_NEIGHBOURS_PER_TASK = 40_000
_USERS_PER_COPY = 1_024


def all_neighbour_scores(neighbours: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``n_neighbours`` and ``user_sim_score`` for each user and every movie that a neighbour has rated.

    Ratings are shuffled as arrays (bundles) and only exploded in the task that aggregates them. If the ratings of a
    user's most active neighbour span several bundles, they are only shuffled to that user for movies that another
    neighbour has also rated.
    """
    ratings = _as_neighbours(cells)
    bundle_counts = ratings.groupBy("neighbour_id").agg(
        F.ceil(F.count("*") / _BUNDLE_RATINGS).alias("bundles")
    )
    active_users = store(bundle_counts.filter(F.col("bundles") > 1), "active-users")
    num_bundles = F.coalesce("bundles", F.lit(1))
    bundle_id = bucket(num_bundles, "movie_id").alias("bundle")
    rating_list = F.collect_list(F.struct("movie_id", "mean_rating"))
    bundles = (
        lookup(ratings, active_users, ["neighbour_id"])
        .groupBy("neighbour_id", bundle_id)
        .agg(rating_list.alias("ratings"))
    )
    bundles, neighbours = store(bundles, "bundles"), store(
        lookup(neighbours, active_users, ["neighbour_id"]), "neighbours"
    )

    def explode_votes(neighbour_subset: DataFrame) -> DataFrame:
        user_bundles = neighbour_subset.withColumn("bundle", explode_range(num_bundles))
        num_partitions = max(
            get_shuffle_partitions(cells.sparkSession),
            user_bundles.count() // _NEIGHBOURS_PER_TASK,
        )
        joined_df = lookup(
            user_bundles, bundles, ["neighbour_id", "bundle"], "inner"
        ).repartition(num_partitions, "user_id")
        return joined_df.select("user_id", "similarity", F.inline("ratings"))

    active_neighbours = neighbours.dropna(subset="bundles")
    if active_neighbours.isEmpty():
        return _weighted_mean(explode_votes(neighbours))
    most_active = active_neighbours.groupBy("user_id").agg(
        F.max(F.struct("bundles", "neighbour_id", "similarity")).alias("top")
    )
    most_active = store(most_active.select("user_id", "top.*"), "largest-neighbours")
    other_neighbours = neighbours.join(most_active, "user_id", "left_semi").join(
        most_active, ["user_id", "neighbour_id"], "left_anti"
    )
    other_votes = store(explode_votes(other_neighbours), "votes")
    voted_pairs = store(
        lookup(
            other_votes.select(*PAIR_KEY).distinct(), most_active, ["user_id"], "inner"
        ),
        "voted-pairs",
    )
    active_ratings = lookup(ratings, active_users, ["neighbour_id"], "left_semi")
    most_active_votes = lookup(
        voted_pairs, active_ratings, ["neighbour_id", "movie_id"], "inner"
    ).select(*other_votes.columns)

    excluded_movies = voted_pairs.groupBy("user_id", bundle_id).agg(
        F.collect_list("movie_id").alias("taken")
    )
    user_bundles = most_active.withColumn("bundle", explode_range(num_bundles)).join(
        excluded_movies, ["user_id", "bundle"], "left"
    )
    vote_dfs = other_votes.unionByName(most_active_votes), explode_votes(
        neighbours.join(most_active, "user_id", "left_anti")
    )
    return union_all(
        [
            _single_neighbour_scores(user_bundles, most_active, bundles),
            *map(_weighted_mean, vote_dfs),
        ]
    )


def _single_neighbour_scores(
    user_bundles: DataFrame, most_active: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Score each requested bundle's movies that are not in ``taken``. Many users share each salted bundle copy."""
    salt_counts = most_active.groupBy("neighbour_id").agg(
        F.ceil(F.count("*") / _USERS_PER_COPY).alias("copies")
    )
    salt_counts = store(salt_counts, "reach")
    join_keys = ["neighbour_id", "bundle", "copy"]
    user_bundles = lookup(
        user_bundles, salt_counts, ["neighbour_id"], "inner"
    ).withColumn("copy", bucket(F.col("copies"), "user_id"))
    salted_bundles = lookup(bundles, salt_counts, ["neighbour_id"], "inner").withColumn(
        "copy", explode_range(F.col("copies"))
    )
    votes = (
        force_repartition(user_bundles, *join_keys)
        .join(salted_bundles, join_keys)
        .select("user_id", "similarity", "taken", F.inline("ratings"))
    )
    single_votes = votes.filter(
        F.col("taken").isNull() | ~F.array_contains("taken", F.col("movie_id"))
    )
    score = F.col("similarity") * F.col("mean_rating") / F.col("similarity")
    return single_votes.select(
        *PAIR_KEY, F.lit(1).alias("n_neighbours"), score.alias("user_sim_score")
    )


def pair_neighbour_scores(
    pairs: DataFrame,
    neighbours: DataFrame,
    cells: DataFrame,
    hot: HotKeys | None = None,
    num_waves: int = 1,
) -> DataFrame:
    """Compute ``all_neighbour_scores`` for the given pairs only, using one lookup per pair and neighbour.

    Pairs are joined to neighbours in ``num_waves`` waves by user, then to ratings in as many waves by movie.
    """
    ratings = _as_neighbours(cells)
    distinct_pairs = pairs.select(*PAIR_KEY).distinct()

    def score_candidates(
        candidates: DataFrame, neighbour_ratings: DataFrame
    ) -> DataFrame:
        return _weighted_mean(
            lookup(candidates, neighbour_ratings, ["neighbour_id", "movie_id"], "inner")
        )

    def score_wave(candidates: DataFrame, wave: int) -> DataFrame:
        in_wave = bucket(num_waves, "movie_id") == wave
        return score_candidates(candidates.filter(in_wave), ratings.filter(in_wave))

    if fits_broadcast(ratings):
        return score_candidates(
            _explode_neighbours(distinct_pairs, neighbours, hot), ratings
        )
    if num_waves == 1:
        return score_candidates(
            _candidate_votes(distinct_pairs, neighbours, ratings, hot, num_waves),
            ratings,
        )
    with temporary_tables() as keep:
        candidates = _candidate_votes(
            distinct_pairs, neighbours, ratings, hot, num_waves
        )
        return keep(
            store_in_waves(partial(score_wave, candidates), num_waves, "pair-scores")
        )


def _candidate_votes(
    pairs: DataFrame,
    neighbours: DataFrame,
    ratings: DataFrame,
    hot: HotKeys | None,
    num_waves: int,
) -> DataFrame:
    """Join each pair to the neighbours who may have rated its movie. A small per-user Bloom filter prunes most."""
    word_idx = bucket(_FILTER_WORDS, "movie_id")
    bit_mask = F.expr("shiftleft(1L, hash(movie_id) & 63)")
    words = (
        F.bit_or(F.when(word_idx == i, bit_mask).otherwise(0))
        for i in range(_FILTER_WORDS)
    )
    bloom_filters = ratings.groupBy("neighbour_id").agg(F.array(*words).alias("rated"))

    def find_wave_candidates(wave: int) -> DataFrame:
        in_wave = bucket(num_waves, "user_id") == wave
        neighbour_filters = store(
            lookup(neighbours.filter(in_wave), bloom_filters, ["neighbour_id"]),
            "neighbour-filters",
        )
        candidates = _explode_neighbours(pairs.filter(in_wave), neighbour_filters, hot)
        return candidates.filter(
            F.get("rated", word_idx).bitwiseAND(bit_mask) != 0
        ).drop("rated")

    with temporary_tables() as keep:
        if num_waves > 1:
            bloom_filters = store(bloom_filters, "rating-filters")
        return keep(store_in_waves(find_wave_candidates, num_waves, "possible-votes"))


def _explode_neighbours(
    pairs: DataFrame, neighbours: DataFrame, hot: HotKeys | None
) -> DataFrame:
    neighbour_struct = F.struct(*neighbours.drop("user_id", "rank").columns)
    neighbour_lists = neighbours.groupBy("user_id").agg(
        F.collect_list(neighbour_struct).alias("nearest")
    )
    return lookup(pairs, neighbour_lists, ["user_id"], "inner", hot).select(
        *PAIR_KEY, F.inline("nearest")
    )


def _as_neighbours(cells: DataFrame) -> DataFrame:
    return cells.select(
        F.col("user_id").alias("neighbour_id"), "movie_id", "mean_rating"
    )


def _weighted_mean(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*PAIR_KEY).agg(
        F.count("*").cast("int").alias("n_neighbours"),
        (F.sum(F.col("similarity") * F.col("mean_rating")) / F.sum("similarity")).alias(
            "user_sim_score"
        ),
    )
