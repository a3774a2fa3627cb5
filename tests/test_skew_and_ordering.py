"""Tests that join and ordering operators give exact results and balanced partitions on skewed data."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelwise.operators.ordering import (
    exact_quantiles,
    with_running_totals,
    top_k_per_group,
)
from reelwise.operators.skew import (
    replicate_rows,
    skewed_many_to_many_join,
    fits_broadcast,
    lookup,
)
from reelwise.session import create_small_df
from tests.support import assert_same_rows, without_broadcasts


def make_skewed_df(session, hot_key):
    """Return a DataFrame in which half the rows are exact duplicates with key `hot_key`."""
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    return session.range(0, 16_000, 1, 64).select(key.alias("key"))


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def uncoalesced_spark(spark):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_fits_broadcast_respects_threshold(spark, shuffling_spark):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(shuffling_spark.range(100))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    skewed_df = make_skewed_df(shuffling_spark, 6).union(
        shuffling_spark.range(3).select(F.lit(None))
    )
    lookup_df = shuffling_spark.range(0, 16_000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        lookup(skewed_df, lookup_df, ["key"], how).toArrow(),
        skewed_df.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.parametrize("hot_key", [6, None])
def test_lookup_distributes_hot_key_across_partitions(uncoalesced_spark, hot_key):
    skewed_df = make_skewed_df(uncoalesced_spark, hot_key)
    lookup_df = uncoalesced_spark.range(100).toDF("key")
    assert max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_fraction(lookup(skewed_df, lookup_df, ["key"])) < 0.25


def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(
    uncoalesced_spark,
):
    join_key = F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        uncoalesced_spark.range(300).select(join_key, F.col("id").alias(name))
        for name in ("left", "right")
    )
    joined_df = skewed_many_to_many_join(left_df, right_df, "key", bundle_rows=16)
    assert_same_rows(joined_df.toArrow(), left_df.join(right_df, "key").toArrow())
    assert max_partition_fraction(joined_df) < 0.3


def test_replicate_rows_indexes_each_copy_and_balances_partitions(uncoalesced_spark):
    counts = {"none": 0, "one": 1, "piece": 10, "just_over": 11, "long": 1_995}
    replicated_df = replicate_rows(
        create_small_df(uncoalesced_spark, counts.items(), "name string, n bigint"),
        "n",
        "i",
        piece_rows=10,
    )
    assert sorted(map(tuple, replicated_df.collect())) == sorted(
        (name, i) for name, n in counts.items() for i in range(n)
    )
    assert max_partition_fraction(replicated_df) < 0.25


def test_running_totals_match_window_sums(uncoalesced_spark):
    columns = {"key": F.least(F.col("id") % 9, F.lit(2)), "x": F.hash("id") % 7}
    df = uncoalesced_spark.range(5_000).withColumns(columns)
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "s": F.sum("x").over(window.orderBy(F.desc("id"))),
            "s_total": F.sum("x").over(window),
        }
    )
    actual_df = with_running_totals(df, ["key"], [F.desc("id")], {"s": F.col("x")})
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark, capsys):
    top_k_per_group(make_skewed_df(spark, 6), ["key"], ["key"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_exact_quantiles_interpolate(spark):
    value_counts = [(-1.5, 3), (0.5, 1), (2.0, 4), (7.0, 2)]
    probabilities = {f"q{i}": i / 8 for i in range(9)}
    actual = exact_quantiles(
        create_small_df(spark, value_counts, "x double, n bigint"),
        "x",
        "n",
        probabilities,
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(
            np.repeat(*zip(*value_counts, strict=True)), list(probabilities.values())
        )
    )
