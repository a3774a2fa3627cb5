"""Tests that training rows are shuffled into blocks in sequential batches (waves)."""

import numpy as np

from reelwise.models.training import TrainingSet
from reelwise.sources import workspace
from tests.support import shuffle_file_sizes


def test_batching_builds_identical_blocks_and_cleans_up_shuffle_files(
    spark, odd_dataset, monkeypatch
):
    def build_training_set() -> TrainingSet:
        return TrainingSet(
            odd_dataset.train,
            odd_dataset.features,
            "regression",
            block_rows=n_rows // 7 + 1,
        )

    def fingerprint_block(block) -> tuple:
        return 1, hash((block.seed, *block.labels.tolist()))

    def count_new_shuffle_bytes(baseline_files) -> int:
        return sum(
            size
            for name, size in shuffle_file_sizes(spark).items()
            if name not in baseline_files
        )

    n_rows, baseline_files = odd_dataset.train.count(), shuffle_file_sizes(spark)
    with build_training_set() as unbatched:
        expected = unbatched.blocks.total(fingerprint_block)
        unbatched_bytes = count_new_shuffle_bytes(baseline_files)
    monkeypatch.setattr(workspace, "_WAVE_ROWS", n_rows // 3 + 1)
    baseline_files = shuffle_file_sizes(spark)
    with build_training_set() as batched:
        assert count_new_shuffle_bytes(baseline_files) < unbatched_bytes / 5
        assert batched.blocks.total(fingerprint_block) == expected
        np.testing.assert_allclose(
            batched.moments[None].products, unbatched.moments[None].products, atol=1e-7
        )
        batched.blocks.release()
        assert batched.blocks.total(fingerprint_block) == expected
