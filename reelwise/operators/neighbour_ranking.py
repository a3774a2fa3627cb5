"""Rank movies by neighbour score while avoiding join fan-out from heavy (very active) neighbours.

A shared account that has rated much of the catalogue would produce a score for each of those movies for every
user it is a neighbour of. When no other neighbour has rated a movie, the score is just that account's rating
and is the same for all these users. They are therefore ranked as a group, using shared scores with per-user
overrides.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.neighbour_scores import (
    all_neighbour_scores,
    pair_neighbour_scores,
)
from reelwise.operators.ordering import top_k_per_user
from reelwise.operators.reshaping import union_all
from reelwise.operators.shared_ranking import top_k_unseen, rank_targets
from reelwise.operators.skew import bucket, lookup
from reelwise.operators.splits import PAIR_KEY
from reelwise.sources.workspace import (
    store,
    store_in_waves,
    temporary_tables,
    estimate_wave_count,
)

# A neighbour is heavy if it alone would contribute more than this many votes per cell of the rating matrix.
_GIANT_VOTES_PER_CELL = 10
# Limit on heavy neighbours when each needs a separate search. The rest are treated as regular neighbours.
_MAX_SEPARATE_GIANTS = 8


@dataclass(frozen=True)
class VoteGroup:
    """A group of users with optional ``shared`` neighbour scores and per-user overrides in ``own``.

    If ``shared`` is set, the ``group`` column of ``users`` and ``shared`` holds the heavy neighbour's id.
    """

    users: DataFrame
    own: DataFrame
    shared: DataFrame | None = None

    def with_shared_scores(self, movies: DataFrame, default: float | None) -> DataFrame:
        """Add each movie's ``score`` for users without an override. Assumes at most one heavy neighbour."""
        if self.shared is None:
            return movies.withColumn("score", F.lit(default).cast("double"))
        scored_df = movies.join(self.shared.drop("group"), "movie_id", "left")
        return scored_df.withColumn("score", F.coalesce("score", F.lit(default)))


def vote_groups(
    users: DataFrame, neighbours: DataFrame, cells: DataFrame, separate: bool = False
) -> list[VoteGroup]:
    """Split users into those with heavy neighbours, who share the scores of their heaviest one, and the rest.

    By default, all heavy neighbours go in one ``VoteGroup``. With ``separate``, the heaviest few each get their own.
    """
    score = F.col("user_sim_score").alias("score")
    groups = []
    neighbours = neighbours.join(users, "user_id", "left_semi")
    ratings = cells.select(
        F.col("user_id").alias("group"), "movie_id", F.col("mean_rating").alias("score")
    )
    for heavy_df in _group_heavy_neighbours(neighbours, cells, separate):
        candidate_groups = lookup(
            neighbours.withColumnRenamed("neighbour_id", "group"),
            heavy_df,
            ["group"],
            "inner",
        )
        heaviest = F.max(F.struct("votes", "group"))["group"].alias("group")
        user_groups = store(
            candidate_groups.groupBy("user_id").agg(heaviest), "near-giant"
        )
        group_neighbours = neighbours.join(user_groups, "user_id")
        other_neighbours = group_neighbours.filter(
            F.col("neighbour_id") != F.col("group")
        ).drop("group")
        override_pairs = store(
            all_neighbour_scores(other_neighbours, cells).select(*PAIR_KEY),
            "voted-pairs",
        )
        overrides = pair_neighbour_scores(
            override_pairs, group_neighbours.drop("group"), cells
        ).select(*PAIR_KEY, score)
        groups.append(
            VoteGroup(
                users.join(user_groups, "user_id"),
                overrides,
                lookup(ratings, heavy_df, ["group"], "left_semi"),
            )
        )
        users, neighbours = (
            df.join(user_groups, "user_id", "left_anti") for df in (users, neighbours)
        )
    return [
        *groups,
        VoteGroup(
            users, all_neighbour_scores(neighbours, cells).select(*PAIR_KEY, score)
        ),
    ]


def _group_heavy_neighbours(
    neighbours: DataFrame, cells: DataFrame, separate: bool
) -> list[DataFrame]:
    """Return one DataFrame of heavy neighbours per vote group, with their id in ``group`` and fan-out in ``votes``."""
    movie_counts = cells.groupBy(F.col("user_id").alias("group")).agg(
        F.count("*").cast("double").alias("n_movies")
    )
    neighbour_stats = (
        neighbours.groupBy(F.col("neighbour_id").alias("group"))
        .count()
        .join(movie_counts, "group")
    )
    vote_counts = neighbour_stats.select(
        "group", (F.col("count") * F.col("n_movies")).alias("votes")
    )
    heavy_df = store(
        vote_counts.filter(F.col("votes") > _GIANT_VOTES_PER_CELL * cells.count()),
        "giants",
    )
    if not separate:
        return [] if heavy_df.isEmpty() else [heavy_df]
    heaviest = heavy_df.orderBy(F.desc("votes"), "group").take(_MAX_SEPARATE_GIANTS)
    return [heavy_df.filter(F.col("group") == row.group) for row in heaviest]


def recommend_by_neighbours(
    neighbours: DataFrame, cells: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen catalogue movies by neighbour score, excluding movies with no score."""
    num_waves = estimate_wave_count(cells.count())

    def recommend_for_wave(listed: DataFrame, wave: int) -> DataFrame:
        in_wave = bucket(num_waves, "user_id") == wave
        return _top_k_unseen(
            neighbours.filter(in_wave), cells.filter(in_wave), listed, k
        )

    with temporary_tables() as keep:
        listed = store(
            lookup(cells, catalog.select("movie_id"), ["movie_id"], "left_semi"),
            "listed-cells",
        )
        return keep(
            store_in_waves(partial(recommend_for_wave, listed), num_waves, "lists")
        )


def _top_k_unseen(
    neighbours: DataFrame, cells: DataFrame, listed: DataFrame, k: int
) -> DataFrame:
    """Recommend for a subset of users, given their ``cells`` and all users' catalogue ratings in ``listed``."""
    candidates = []
    for group in vote_groups(
        neighbours.filter(F.col("rank") == 1).select("user_id"), neighbours, listed
    ):
        candidates.append(group.own.join(cells, PAIR_KEY, "left_anti"))
        if group.shared is not None:
            seen = lookup(cells, group.users, ["user_id"], "left_semi")
            excluded_pairs = store(
                seen.select(*PAIR_KEY).union(group.own.select(*PAIR_KEY)).distinct(),
                "taken-pairs",
            )
            excluded_with_group = lookup(
                excluded_pairs, group.users, ["user_id"], "inner"
            )
            candidates.append(
                top_k_unseen(group.shared, excluded_with_group, k, by=["group"]).drop(
                    "rank"
                )
            )
    return top_k_per_user(union_all(candidates), k)


def positions_by_neighbours(
    targets: DataFrame,
    neighbours: DataFrame,
    cells: DataFrame,
    catalog: DataFrame,
    default: float | None,
) -> DataFrame:
    """Run ``rank_targets`` on neighbour scores, using ``default`` for movies that no neighbour has rated."""
    default_scores = catalog.withColumn("score", F.lit(default).cast("double"))
    num_waves = estimate_wave_count(cells.count())

    def rank_wave_targets(wave: int) -> DataFrame:
        in_wave = bucket(num_waves, "user_id") == wave
        return union_all(
            rank_targets(
                group.users,
                default_scores,
                cells.filter(in_wave),
                store(group.own, "votes"),
                group.shared,
            )
            for group in vote_groups(targets.filter(in_wave), neighbours, cells)
        )

    return store_in_waves(rank_wave_targets, num_waves, "positions")
