"""Tests that long-running jobs clean up shuffle files they no longer need."""

import time

from pyspark.sql import functions as F

from reelwise.sources.workspace import store, store_in_waves
from tests.support import shuffle_file_sizes


def wait_for_shuffle_cleanup(spark, baseline_files) -> bool:
    deadline = time.monotonic() + 30
    while (
        shuffle_file_sizes(spark).keys() - baseline_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    return not shuffle_file_sizes(spark).keys() - baseline_files


def test_store_cleans_up_shuffle_files_for_large_table(spark):
    baseline_files = set(shuffle_file_sizes(spark))
    stored_df = store(
        spark.range(1_500_000)
        .select(F.xxhash64("id").alias("key"))
        .repartition(4, "key"),
        "keys",
    )
    assert wait_for_shuffle_cleanup(spark, baseline_files)
    assert stored_df.count() == 1_500_000


def test_each_wave_cleans_up_shuffle_files_and_appends_rows(spark):
    baseline_files = set(shuffle_file_sizes(spark))

    def build_wave_df(wave: int):
        assert wait_for_shuffle_cleanup(spark, baseline_files)
        return store(spark.range(wave, 300, 3), "part").repartition(4, "id")

    assert sorted(
        row.id for row in store_in_waves(build_wave_df, 3, "ids").collect()
    ) == list(range(300))
