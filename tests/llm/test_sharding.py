"""Tests for sharding: exact shard sizes, row preservation and the underlying sampling distributions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.llm.hypergeometric import communication_matrix, hypergeometric
from reelwise.llm.sharding import shuffle_into_shards, write_shards
from reelwise.session import create_small_df
from tests.llm.support import (
    documents,
    sort_rows,
    uses_python_workers,
    collect_sorted_tuples,
)


def sample_hypergeometric(spark, num_samples, *params):
    param_cols = (F.lit(value).cast("bigint") for value in params)
    return (
        spark.range(num_samples)
        .select(hypergeometric(*param_cols, F.col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def assert_exact_shards(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_small_population_samples_match_exact_distribution(spark):
    observed = Counter(sample_hypergeometric(spark, 20_000, 6, 4, 7))
    expected = {
        k: 20_000 * math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7)
        for k in range(3, 7)
    }
    assert observed.keys() == expected.keys()
    assert sum((observed[k] - expected[k]) ** 2 / expected[k] for k in expected) < 16


def test_large_population_samples_have_expected_mean_and_variance(spark):
    sample = sample_hypergeometric(spark, 1_000, 10**6, 10**12 - 10**6, 10**9)
    assert sample.mean() == pytest.approx(1_000, abs=4)
    assert sample.var() == pytest.approx(999, rel=0.15)


def test_communication_matrix_preserves_marginals_and_passes_chi_square(spark):
    sources = [0, *[300] * 20, 1_200]
    targets = [288] * 25
    marginals = create_small_df(
        spark, [(sources, targets)], "sources array<bigint>, targets array<bigint>"
    )
    matrix = np.zeros((22, 25))
    for source, target, count in communication_matrix(marginals, 25, seed=1).collect():
        matrix[source, target] += count
    assert (
        matrix.sum(axis=1).tolist() == sources
        and matrix.sum(axis=0).tolist() == targets
    )
    expected = np.outer(sources[1:], targets) / sum(sources)
    assert ((matrix[1:] - expected) ** 2 / expected).sum() == pytest.approx(
        20 * 24, abs=4 * math.sqrt(2 * 20 * 24)
    )


def test_shuffle_is_uniform_and_independent_of_partitioning(spark):
    docs = spark.range(5_003).toDF("doc_id")
    sharded = shuffle_into_shards(docs, 3)
    assignments = sorted(collect_sorted_tuples(sharded))
    assert not uses_python_workers(sharded)
    assert [row[0] for row in assignments] == list(range(5_003))
    assert_exact_shards([row[1:] for row in assignments], 3)
    assert np.abs(np.corrcoef(np.array(assignments).T) - np.eye(3)).max() < 0.05
    assert (
        sorted(collect_sorted_tuples(shuffle_into_shards(docs.repartition(5), 3)))
        == assignments
    )
    reseeded = sorted(collect_sorted_tuples(shuffle_into_shards(docs, 3, seed=7)))
    assert np.mean(
        [a[1] == b[1] for a, b in zip(assignments, reseeded)]
    ) == pytest.approx(1 / 3, abs=0.03)


def test_handles_edge_case_rows_and_hot_key(shuffling_spark):
    rows = (
        [(7, "same")] * 600
        + [(None, str(i)) for i in range(300)]
        + [(1, None), (2, ""), (3, "é" * 500_000)]
    )
    extra_cols = {
        "shard": F.lit("old"),
        "row": F.lit(1),
        "source": F.create_map(F.lit("a"), F.lit(2)),
    }
    sharded = shuffle_into_shards(
        documents(shuffling_spark, rows).withColumns(extra_cols), 16
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded) == sort_rows(rows)
    assert_exact_shards([(row.shard, row.slot) for row in sharded], 16)
    assert all(row.row == 1 and row.source == {"a": 2} for row in sharded)
    assert all(
        22 <= count <= 52
        for count in Counter(row.shard for row in sharded if row.doc_id == 7).values()
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    write_shards(
        shuffle_into_shards(documents(spark, [(1, "a"), (2, "b")]), 5),
        str(tmp_path / "shards"),
    )
    assignments = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    )
    assert len(assignments) == 2
    assert_exact_shards(assignments, 5)
    assert shuffle_into_shards(documents(spark, []), 5).count() == 0
