"""Tests that cross-validation folds are assigned without sorting or copying the full dataset."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import ordering, splits
from reelwise.session import create_small_df
from reelwise.sources.workspace import store

SCHEMA = (
    "user_id bigint, ts bigint, movie_id bigint, rating double, copy bigint, liked int"
)


def assert_contiguous_folds(folds_df, n_folds: int, seed: int | None) -> None:
    def get_expected_folds(n_rows: int) -> list[int]:
        return [
            fold
            for fold, indices in enumerate(np.array_split(range(n_rows), n_folds))
            for _ in indices
        ]

    hash_keys = [] if seed is None else [F.xxhash64(*splits.ROW_KEY, F.lit(seed))]
    pdf = folds_df.orderBy(
        *hash_keys, *splits.ROW_KEY, "fold", "stratified_fold"
    ).toPandas()
    assert pdf.fold.tolist() == get_expected_folds(len(pdf))
    for _, stratum in pdf.groupby("liked"):
        assert stratum.stratified_fold.tolist() == get_expected_folds(len(stratum))


@pytest.mark.parametrize("seed", [None, 7])
def test_sorts_only_rows_near_fold_boundaries(spark, monkeypatch, seed):
    rows = [
        (i % 50, i % 7, i, 3.0, 0, int(i % 50 > 30 or i % 3 == 0))
        for i in range(30_001)
    ]
    stored_counts = []
    monkeypatch.setattr(
        ordering,
        "store",
        lambda df, name: stored_counts.append(df.count()) or store(df, name),
    )
    folds_df = splits.with_folds(create_small_df(spark, rows, SCHEMA), seed=seed)
    assert folds_df.count() == len(rows) > 5 * max(stored_counts)
    assert_contiguous_folds(folds_df, 3, seed)


def test_fold_boundaries_handle_duplicate_rows_and_null_user_ids(spark):
    rows = (
        [(None, 1, 1, 5.0, 0, 1)] * 7
        + [(2, 1, 1, 2.0, 0, 0)] * 11
        + [(u, 1, 1, 4.0, 0, 1) for u in range(3, 8)]
    )
    folds_df = splits.with_folds(create_small_df(spark, rows, SCHEMA), folds=5)
    assert folds_df.count() == len(rows)
    assert_contiguous_folds(folds_df, 5, None)
