"""Tests for random splits and candidate sampling: exact sizes, uniformity, and independence from input layout."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelwise.plans import inputs_sql, splitting
from tests import odd_rows
from tests.support import assert_same_rows, run_sql, write_rows


@pytest.fixture(scope="module")
def reshuffled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reshuffled")
    for table_name in ("ratings", "movies"):
        rows = odd_rows.tables()[table_name]
        random.Random(9).shuffle(rows)
        for part in range(3):
            write_rows(
                data_dir / f"{table_name}.parquet/{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [splitting.random_split, splitting.stratified_split, splitting.sampled_candidates],
)
def test_sampling_depends_on_seed_not_input_layout(
    spark, shuffling_spark, odd_dir, reshuffled_dir, empty_dir, job
):
    sampled_df = job(spark, odd_dir)
    assert_same_rows(
        job(shuffling_spark, reshuffled_dir).toArrow(), sampled_df.toArrow()
    )
    assert not job(spark, odd_dir, seed=7).exceptAll(sampled_df).isEmpty()
    assert job(spark, empty_dir).isEmpty()


def test_random_split_preserves_valid_rows_and_distributes_duplicates(spark, odd_dir):
    split_table = splitting.random_split(spark, odd_dir).toArrow()
    assert_same_rows(
        split_table.drop_columns("split"),
        run_sql(f"FROM ratings WHERE {inputs_sql.VALID_RATING_PREDICATE}", odd_dir),
    )
    split_pdf = split_table.to_pandas()
    assert (split_pdf.split == "test").sum() == math.ceil(len(split_pdf) / 5)
    assert 10 <= (split_pdf[split_pdf.ts == 1_700_000_000].split == "test").sum() <= 40


def test_stratified_split_preserves_class_ratio_without_group_bias(spark, medium_dir):
    split_pdf = (
        splitting.stratified_split(spark, medium_dir)
        .toPandas()
        .assign(test=lambda pdf: pdf.split == "test")
    )
    n_test = math.ceil(len(split_pdf) / 5)
    assert split_pdf.test.sum() == n_test
    assert split_pdf[split_pdf.test].liked.sum() == math.floor(
        n_test * split_pdf.liked.mean() + 0.5
    )
    for column in ("user_id", "rating"):
        group_stats = (
            split_pdf.groupby(column).test.agg(["mean", "size"]).query("size >= 1000")
        )
        assert (
            len(group_stats)
            and (
                abs(group_stats["mean"] - 0.2) < 1.6 / np.sqrt(group_stats["size"])
            ).all()
        )
