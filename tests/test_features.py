"""Tests for feature leakage, training/serving consistency, the genre limit and scratch table cleanup."""

import pytest
from pyspark.sql import functions as F
from reelwise.models.registry import fit_models
from reelwise.operators import catalog
from reelwise.operators.dataset import Dataset
from reelwise.operators.features import FeatureTables
from reelwise.operators.splits import ROW_KEY
from reelwise.plans.inputs import load_dataset, load_requests
from reelwise.sources import filesystem
from reelwise.sources.tables import read_movies
from reelwise.sources.workspace import new_scratch_path, store
from tests.support import assert_same_rows


def test_held_out_ratings_do_not_leak_into_features(spark, odd_dir, odd_dataset):
    masked_rating = F.when(F.col("split") == "test", 0.5).otherwise(F.col("rating"))
    split_df = odd_dataset.rows.select("split", *ROW_KEY).withColumn(
        "rating", masked_rating
    )
    rebuilt = Dataset.from_split(
        split_df, read_movies(spark, odd_dir), neighbours=3, components=6
    )
    columns = ["split", "user_id", "movie_id", *odd_dataset.features.numeric]
    assert_same_rows(
        rebuilt.rows.select(*columns).toArrow(),
        odd_dataset.rows.select(*columns).toArrow(),
    )


def test_reloaded_and_filtered_tables_produce_same_features(
    spark, shuffling_spark, odd_dir, odd_dataset, tmp_path
):
    odd_dataset.tables.save(str(tmp_path / "tables"))
    pairs_df = store(
        load_requests(shuffling_spark, odd_dir).filter("request_id < 12"), "batch"
    )
    filtered_tables = FeatureTables.load(
        shuffling_spark, str(tmp_path / "tables")
    ).narrowed_to(pairs_df)
    assert filtered_tables.users.count() <= 12
    expected_df = odd_dataset.tables.describe(
        load_requests(spark, odd_dir).filter("request_id < 12")
    )
    assert_same_rows(
        filtered_tables.describe(pairs_df).select(*expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )


def test_genre_limit_raises_only_when_genre_flags_are_needed(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(catalog.MAX_GENRES_SETTING, "3")
    dataset = load_dataset(session, odd_dir)
    assert not dataset.rows.isEmpty()
    with pytest.raises(ValueError, match=catalog.MAX_GENRES_SETTING):
        fit_models(dataset.train, dataset.features, "regression", ["linear"])
    session.conf.set(catalog.MAX_GENRES_SETTING, "30")
    assert len(dataset.features.genres) > 3


def test_load_dataset_deletes_intermediate_tables(shuffling_spark, odd_dir):
    scratch_dir = new_scratch_path(shuffling_spark, "unused").rpartition("/")[0]
    existing = set(filesystem.list_names(shuffling_spark, scratch_dir))
    load_dataset(shuffling_spark, odd_dir)
    remaining = [
        name.rpartition("-")[0]
        for name in filesystem.list_names(shuffling_spark, scratch_dir)
        if name not in existing
    ]
    assert remaining == ["cells", "feature-rows", "movies", "neighbours", "users"]
