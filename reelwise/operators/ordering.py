"""Compute ranks, row numbers and running totals without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.scores import ranking_order
from reelwise.operators.skew import lookup
from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import store

Order = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col("rank") <= k)


def top_k_per_user(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` pairs by score, as ``user_id``, ``rank``, ``movie_id`` and ``score``."""
    return top_k_per_group(scored_df, ["user_id"], ranking_order("score"), k).select(
        "user_id", "rank", "movie_id", "score"
    )


def top(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows with their ``rank``. Each partition emits at most ``k`` rows."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned, and each partition is summed independently and offset by the total of the preceding
    ones. The partitions are materialized because Spark resamples the range boundaries on every evaluation.
    ``keys`` must not be null, and ``order`` should be unique within each group.
    """
    partitioned_df = store(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    # This window has only one row per range partition, so Spark's single-partition warning is harmless here.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_{name}_before"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balanced_df = partitioned_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    local_totals = balanced_df.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    return (
        lookup(local_totals, store(offsets, "offsets"), [*keys, "_slice"], "inner")
        .withColumns(
            {name: F.col(f"_{name}_before") + F.col(name) for name in measures}
        )
        .drop("_slice", *(f"_{name}_before" for name in measures))
    )


def with_position(rows: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number as ``position``, per group if ``keys`` are given."""
    return with_running_totals(rows, keys, order, {"position": F.lit(1)}).drop(
        "position_total"
    )


def exact_quantiles(
    value_counts: DataFrame,
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute a single row of linearly interpolated quantiles from distinct values and their counts."""
    cumulative_df = with_running_totals(
        value_counts, [], [value_col], {"reached": F.col(count_col)}
    )

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("reached_total") - 1)
        lower = F.min(F.when(F.col("reached") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("reached") > F.ceil(position), F.col(value_col)))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position - F.floor(position))
        )

    return cumulative_df.agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
