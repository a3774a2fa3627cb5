"""Tests for top-k search with the threshold algorithm, checked against brute-force scoring."""

import numpy as np
from pyspark.sql import functions as F

from reelwise.llm.threshold_search import SortedLists, quantize, top_inner_products
from reelwise.session import create_small_df
from tests.llm.support import sort_rows, collect_sorted_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


def test_matches_brute_force_with_ties_across_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (400, 4)).tolist()))
    vectors = create_small_df(spark, rows, SCHEMA)
    top_k = top_inner_products(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        k=7,
        query_block=15,
        candidate_block=90,
    )
    assert collect_sorted_tuples(top_k) == brute_force_top_k(rows[::10], rows, 7)


def test_scan_stops_early_with_exact_results():
    vectors = (
        np.random.default_rng(2).integers(-1_000, 1_000, (20_000, 3)).astype(float)
    )
    index = SortedLists(np.arange(len(vectors)), vectors)
    for query in vectors[:20]:
        top_k, [num_scored] = index.best(np.array([-1]), query[None], 5)
        ids = top_k["vec_id"].to_pylist()
        assert ids == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        assert top_k["score"].to_pylist() == (vectors[ids] @ query).tolist()
        assert num_scored < len(vectors) * 0.8


def test_batched_queries_stop_at_per_query_thresholds():
    rng = np.random.default_rng(3)
    ids = rng.permutation(5_000)
    vectors = np.rint(100 * rng.normal(size=(5_000, 6)))
    top_k, num_scored = SortedLists(ids, vectors).best(ids[:40], vectors[:40], 5)
    rows = list(zip(ids.tolist(), vectors.astype(int).tolist(), strict=True))
    expected = sort_rows(
        (query_id, *result)
        for query_id, _, *result in brute_force_top_k(rows[:40], rows, 5)
    )
    assert sort_rows(tuple(row.values()) for row in top_k.to_pylist()) == expected
    assert num_scored.min() < num_scored.max() < len(vectors)


def test_ties_prefer_smaller_id_even_if_not_yet_scanned():
    for ids in (np.arange(100), np.arange(100)[::-1]):
        top_k, _ = SortedLists(ids, np.ones((100, 2))).best(
            np.array([1]), np.ones((1, 2)), 3
        )
        assert top_k["vec_id"].to_pylist() == [0, 2, 3]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, 1]),
        (2, [2]),
        (3, []),
        (4, [0, 0, 5]),
        (5, [2**30 + 1, 2**30 + 3]),
        (6, [2**30 + 5, 7]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [1]),
        (None, [9, 9]),
        (7, None),
        (8, [1, None]),
    ]
    vectors = create_small_df(spark, rows, SCHEMA).withColumns(
        {"score": F.lit(1), "asks": F.lit(None)}
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors, vectors)
    ) == brute_force_top_k(valid_rows, valid_rows, 10)
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_overflowing_scores_are_clamped_to_int64_max(spark):
    vectors = create_small_df(spark, [(1, [2**62]), (2, [2**62])], SCHEMA)
    assert (
        collect_sorted_tuples(top_inner_products(vectors, vectors), "score")
        == [(2**63 - 1,)] * 2
    )


def test_quantize(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1e30],),
    ]
    quantized = create_small_df(spark, rows, "x array<float>").select(quantize("x"))
    assert [row[0] for row in quantized.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]
