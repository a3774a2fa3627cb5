"""Full-catalogue ranking for movie scores that are shared by all users, apart from explicit overrides.

The catalogue is sorted once for all users, so the work per user scales with the number of movies they have seen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scores import ranking_order, round_score
from reelwise.operators.ordering import (
    with_running_totals,
    top_k_per_group,
    with_position,
)
from reelwise.operators.skew import replicate_rows, lookup, lookup_all
from reelwise.operators.splits import PAIR_KEY
from reelwise.sources.workspace import store


def top_k_unseen(
    scores: DataFrame, seen: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` unseen movies in ``scores`` for each user in ``seen``, with ``rank`` and ``score``.

    For a user who has seen ``n`` movies, only the first ``k + n`` positions are candidates. This narrows to
    ``k + m`` if only ``m`` seen movies fall in that range. If scores differ between groups of users, ``by``
    lists the grouping columns, which must be present in both DataFrames.
    """
    ranked = store(
        with_position(
            scores.select(*by, "movie_id", "score"), ranking_order("score"), by
        ),
        "catalog-order",
    )
    bounds = seen.groupBy("user_id", *by).agg((k + F.count("*")).alias("horizon"))
    seen_ranks = lookup_all(
        seen.select(*PAIR_KEY, *by),
        [(ranked, [*by, "movie_id"]), (bounds.drop(*by), ["user_id"])],
    )
    top_seen = store(
        seen_ranks.filter(F.col("position") <= F.col("horizon")).select(
            "user_id", "position"
        ),
        "seen-early",
    )
    skip_counts = bounds.join(top_seen.groupBy("user_id").count(), "user_id", "left")
    limits = skip_counts.select(
        "user_id", *by, (k + F.coalesce("count", F.lit(0))).alias("reach")
    )
    candidates = replicate_rows(limits, "reach", "index").select(
        "user_id", *by, (F.col("index") + 1).alias("position")
    )
    top_k = top_k_per_group(
        candidates.join(top_seen, ["user_id", "position"], "left_anti"),
        ["user_id"],
        ["position"],
        k,
    )
    return lookup(top_k, ranked, [*by, "position"], "inner").select(
        "user_id", "rank", "movie_id", "score"
    )


def rank_targets(
    targets: DataFrame,
    scores: DataFrame,
    seen: DataFrame,
    user_scores: DataFrame | None = None,
    group_scores: DataFrame | None = None,
) -> DataFrame:
    """Return the ``position`` of each user's target among their unseen movies in ``scores``.

    ``group_scores`` overrides a movie's ``score`` for all targets in a ``group``, and ``user_scores`` overrides
    both for a user-movie pair. The position comes from counting the movies that outrank the target by shared score,
    then correcting for the user's seen movies and overrides. Users whose target is already seen or missing from
    ``scores`` are omitted.
    """
    shared = scores.select("movie_id", round_score("score").alias("shared"))
    by = [] if group_scores is None else ["group"]
    targets = targets.select(*PAIR_KEY, *by).join(seen, PAIR_KEY, "left_anti")
    overrides = seen.select(*PAIR_KEY, F.lit(None).cast("double").alias("own"))
    if user_scores is not None:
        unseen = user_scores.join(seen, PAIR_KEY, "left_anti").select(
            *PAIR_KEY, round_score("score").alias("own")
        )
        overrides = overrides.unionByName(unseen)

    def apply_group_scores(pairs: DataFrame) -> DataFrame:
        if group_scores is None:
            return pairs
        effective_score = F.coalesce(round_score("score"), "shared")
        return lookup(pairs, group_scores, ["group", "movie_id"]).withColumn(
            "shared", effective_score
        )

    scored = apply_group_scores(lookup(targets, shared, ["movie_id"], "inner")).join(
        overrides.dropna(), PAIR_KEY, "left"
    )
    ranks = scored.select(
        *PAIR_KEY,
        *by,
        F.coalesce("own", "shared").alias("goal"),
        F.lit(0).alias("ahead")
    )
    ranks = _count_ahead(
        ranks,
        shared.select(
            "movie_id", F.col("shared").alias("goal"), F.lit(1).alias("step")
        ),
        [],
    )
    if group_scores is not None:
        # A group override moves a movie in that group's ranking: -1 at its shared score, +1 at its group score.
        deltas = F.stack(
            F.lit(2), "shared", F.lit(-1), round_score("score"), F.lit(1)
        ).alias("goal", "step")
        group_deltas = lookup(group_scores, shared, ["movie_id"], "inner").select(
            "group", "movie_id", deltas
        )
        ranks = _count_ahead(store(ranks, "goals"), group_deltas, by)
    ranks = store(ranks.withColumnRenamed("movie_id", "target"), "goals")

    def count_outranking(score_col: str) -> Column:
        cutoff = F.col("goal")
        return F.count_if(
            (F.col(score_col) > cutoff)
            | (F.col(score_col) == cutoff) & (F.col("movie_id") < F.col("target"))
        )

    corrections = (
        apply_group_scores(
            lookup_all(
                overrides, [(ranks, ["user_id"]), (shared, ["movie_id"])], "inner"
            )
        )
        .groupBy("user_id")
        .agg((count_outranking("own") - count_outranking("shared")).alias("correction"))
    )
    position = 1 + F.col("ahead") + F.coalesce("correction", F.lit(0))
    return ranks.join(corrections, "user_id", "left").select(
        "user_id", position.alias("position")
    )


def _count_ahead(
    targets: DataFrame, entries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Increment each target's ``ahead`` by the ``step`` of every entry in its group that outranks it."""
    # A target sorts just before entries with the same score and movie, so only higher-ranked movies are counted.
    order = [F.desc("goal"), "movie_id", F.asc_nulls_last("user_id")]
    combined = targets.withColumn("step", F.lit(0)).unionByName(
        entries, allowMissingColumns=True
    )
    totals = with_running_totals(combined, by, order, {"passed": F.col("step")}).dropna(
        subset="user_id"
    )
    return totals.withColumn("ahead", F.col("ahead") + F.col("passed")).select(
        *targets.columns
    )
