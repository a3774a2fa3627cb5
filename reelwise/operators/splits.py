"""Train/test splits and cross-validation folds for ratings.

Assignments depend only on row values and a seed, never on row order or partitioning, so splits are
deterministic across task retries and rewrites of the input.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.defaults import FOLDS, MIN_RATINGS_PER_USER, SEED
from reelwise.functions.ratings import is_usable, recency_key
from reelwise.functions.scores import total
from reelwise.operators.ordering import with_running_totals, with_position
from reelwise.operators.skew import replicate_rows, lazy_hot_keys, lookup
from reelwise.sources.workspace import store, temporary_tables

PAIR_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
# Unique key of a numbered rating. Also sorts ratings by user, then from oldest to newest.
ROW_KEY = ("user_id", "ts", "movie_id", "rating", "copy")
TEST_FRACTION = Fraction(1, 5)

_HASH_BUCKET_BITS = 12


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return split_df.filter(F.col("split") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows held out for model evaluation."""
    return split_df.filter(F.col("split") == "test")


def number_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the usable ratings with a zero-based ``copy`` index that distinguishes duplicate rows."""
    counts = (
        ratings.filter(is_usable())
        .groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    return store(replicate_rows(counts, "copies", "copy"), "ratings")


def leave_last_out(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS_PER_USER
) -> DataFrame:
    """Return numbered ratings with ``split`` set to ``test`` for each user's latest rating and ``train`` otherwise.

    Users with fewer than ``min_ratings`` usable rows are dropped. The latest row is found with an aggregate
    rather than a window, so very active users are pre-aggregated within each partition.
    """
    df = number_duplicate_ratings(ratings)
    user_stats = df.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.max(recency_key("copy")).alias("latest")
    )
    latest = store(user_stats.filter(F.col("n_ratings") >= min_ratings), "latest")
    joined = lookup(
        df,
        latest,
        ["user_id"],
        "inner",
        lazy_hot_keys(latest, ["user_id"], "n_ratings"),
    )
    return joined.select(
        _split_label(recency_key("copy") == F.col("latest")).alias("split"),
        *RATING_COLUMNS,
        "copy"
    )


def random_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Set ``split`` on numbered ratings, sampling exactly ``test_fraction`` of the rows (rounded up) as ``test``."""
    return _sample_test_rows(
        df, F.lit(0), lambda sizes: {0: math.ceil(sizes[0] * test_fraction)}, seed
    )


def stratified_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split like ``random_split``, preserving the overall proportion of ``liked`` in the test set."""

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, int]:
        n_rows = sum(sizes.values())
        n_test = math.ceil(n_rows * test_fraction)
        n_liked = math.floor(
            Fraction(n_test * sizes.get(1, 0), n_rows) + Fraction(1, 2)
        )
        return {0: n_test - n_liked, 1: n_liked}

    return _sample_test_rows(df, F.col("liked"), compute_quotas, seed)


def _sample_test_rows(
    df: DataFrame, stratum: Column, quota_fn: Callable[[Mapping], Mapping], seed: int
) -> DataFrame:
    """Label the rows with the lowest hashes in each stratum as ``test``, up to that stratum's quota.

    A fixed-size histogram of the hashes determines the label of every row outside the cutoff bucket, where the
    quota is reached. Only that bucket is sorted.
    """
    row_hash = F.xxhash64(F.lit(seed), *ROW_KEY)
    hashed = df.withColumns(
        {
            "stratum": stratum,
            "draw": row_hash,
            "bucket": F.shiftright(row_hash, 64 - _HASH_BUCKET_BITS),
        }
    )
    histograms: dict[int, dict[int, int]] = {}
    for stratum_id, bucket_id, size in sorted(
        hashed.groupBy("stratum", "bucket").count().collect()
    ):
        histograms.setdefault(stratum_id, {})[bucket_id] = size
    if not histograms:
        return df.withColumn("split", F.lit("train"))

    quotas = quota_fn(
        {
            stratum_id: sum(histogram.values())
            for stratum_id, histogram in histograms.items()
        }
    )
    cutoff, cutoff_quota = F.lit(None), F.lit(None)
    for stratum_id, histogram in histograms.items():
        bucket_id, n_needed = _find_cutoff_bucket(histogram, quotas[stratum_id])
        cutoff = F.when(F.col("stratum") == stratum_id, bucket_id).otherwise(cutoff)
        cutoff_quota = F.when(F.col("stratum") == stratum_id, n_needed).otherwise(
            cutoff_quota
        )

    non_cutoff_df = hashed.filter(F.col("bucket") != cutoff).withColumn(
        "split", _split_label(F.col("bucket") < cutoff)
    )
    cutoff_df = with_position(
        hashed.filter(F.col("bucket") == cutoff), ["draw", *ROW_KEY], ["stratum"]
    )
    cutoff_df = cutoff_df.withColumn(
        "split", _split_label(F.col("position") <= cutoff_quota)
    ).drop("position")
    return non_cutoff_df.unionByName(cutoff_df).drop("stratum", "draw", "bucket")


def _find_cutoff_bucket(histogram: Mapping[int, int], quota: int) -> tuple[int, int]:
    """Return the first bucket at which the quota is reached, and the number of rows needed from it."""
    for bucket_id, size in histogram.items():
        if quota <= size:
            return bucket_id, quota
        quota -= size
    raise ValueError("The test share must not exceed 1.")


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def with_folds(df: DataFrame, folds: int = FOLDS, seed: int | None = None) -> DataFrame:
    """Assign numbered ratings to contiguous folds of nearly equal size, with larger folds first.

    ``fold`` is assigned across all rows, and ``stratified_fold`` within each ``liked`` class. Rows are ordered by
    user and time, so most users appear in only one fold, or randomly if a seed is given.

    Rows are counted per segment of that order (a user or a hash bucket). Only segments that contain a fold
    boundary are sorted. The remaining rows are not shuffled, so ``df`` should be cheap to rescan.
    """
    order = (
        list(ROW_KEY) if seed is None else [F.xxhash64(*ROW_KEY, F.lit(seed)), *ROW_KEY]
    )
    segment_key = (
        F.col("user_id")
        if seed is None
        else F.shiftright(order[0], 64 - _HASH_BUCKET_BITS)
    )
    segmented = df.withColumn("stretch", segment_key)
    segment = F.col("stretch")
    cum_rows = F.col("place")
    cum_likes = F.col("likes")

    def get_fold_ends(size: int) -> list[int]:
        return [
            fold * (size // folds) + min(fold, size % folds) for fold in range(1, folds)
        ]

    def get_fold(position: Column, size: int) -> Column:
        return sum(
            ((position > end).cast("int") for end in get_fold_ends(size)), F.lit(0)
        )

    def has_fold_boundary(
        cum_count: Column, segment_count: Column, size: int
    ) -> Column:
        return get_fold(cum_count - segment_count + 1, size) < get_fold(
            cum_count + 1, size
        )

    with temporary_tables():
        segment_rows = F.col("n_rows")
        segment_likes = F.col("n_liked")
        sizes = segmented.groupBy("stretch").agg(
            F.count("*").alias("n_rows"), total("liked").alias("n_liked")
        )
        sizes = store(sizes, "stretches")
        n_rows, n_liked = sizes.agg(total(segment_rows), total(segment_likes)).first()
        running_totals = with_running_totals(
            sizes, [], ["stretch"], {"place": segment_rows, "likes": segment_likes}
        )
        boundary_segments = running_totals.filter(
            has_fold_boundary(cum_rows, segment_rows, n_rows)
            | has_fold_boundary(cum_likes, segment_likes, n_liked)
            | has_fold_boundary(
                cum_rows - cum_likes, segment_rows - segment_likes, n_rows - n_liked
            )
        ).collect()

    # No fold ends between two boundary segments, so each row there can be treated as the first after the earlier one.
    boundary_id, row_offset, like_offset = F.lit(-1), F.lit(0), F.lit(0)
    for i, seg in enumerate(sorted(boundary_segments, key=lambda row: row.place)):
        is_inside = segment.eqNullSafe(seg.stretch)
        is_after = segment.isNotNull() if seg.stretch is None else segment > seg.stretch
        boundary_id = F.when(is_inside, i).otherwise(boundary_id)
        row_offset = (
            F.when(is_inside, seg.place - seg.n_rows)
            .when(is_after, seg.place)
            .otherwise(row_offset)
        )
        like_offset = (
            F.when(is_inside, seg.likes - seg.n_liked)
            .when(is_after, seg.likes)
            .otherwise(like_offset)
        )

    def assign_folds(counted: DataFrame) -> DataFrame:
        indexed = counted.withColumns(
            {"place": row_offset + cum_rows, "likes": like_offset + cum_likes}
        )
        unliked_fold = get_fold(cum_rows - cum_likes, n_rows - n_liked)
        class_fold = F.when(
            F.col("liked") == 1, get_fold(cum_likes, n_liked)
        ).otherwise(unliked_fold)
        return indexed.select(
            *df.columns,
            get_fold(cum_rows, n_rows).alias("fold"),
            class_fold.alias("stratified_fold")
        )

    increments = {
        "place": F.lit(1).cast("bigint"),
        "likes": F.col("liked").cast("bigint"),
    }
    segmented = segmented.withColumn("border", boundary_id)
    with temporary_tables() as keep:
        boundary_df = with_running_totals(
            segmented.filter(F.col("border") >= 0), ["border"], order, increments
        )
        boundary_df = keep(store(assign_folds(boundary_df), "fold-borders"))
    return assign_folds(
        segmented.filter(F.col("border") < 0).withColumns(increments)
    ).unionByName(boundary_df)
