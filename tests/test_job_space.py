"""Tests that jobs retain only the intermediate tables needed by downstream steps."""

from pathlib import Path

import pytest
from reelwise.operators import blocks, features
from reelwise.operators.factorization import factorize
from reelwise.plans import streams
from reelwise.sources import filesystem, workspace
from reelwise.sources.workspace import new_scratch_path


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the scratch tables the test has created and not yet deleted."""
    scratch_dir = str(Path(new_scratch_path(spark, "any")).parent)
    existing = set(filesystem.list_names(spark, scratch_dir))
    return lambda: {
        name.rpartition("-")[0]
        for name in set(filesystem.list_names(spark, scratch_dir)) - existing
    }


def test_request_scoring_deletes_its_scratch_tables(
    spark, odd_dir, tmp_path, new_tables
):
    assert streams.stream_request_scoring(spark, odd_dir, str(tmp_path)).count() > 0
    assert new_tables() == set()


def test_dense_initial_vectors_are_shuffled_in_more_waves(odd_dataset, monkeypatch):
    cells_df = odd_dataset.tables.cells
    original_receive = blocks.Stations.receive
    wave_counts = []
    expected = factorize(cells_df, 3, max_iterations=1, blocks=2).fit_error
    monkeypatch.setattr(
        blocks.Stations,
        "receive",
        lambda *args: wave_counts.append(args[-1]) or original_receive(*args),
    )
    monkeypatch.setattr(workspace, "_WAVE_ROWS", cells_df.count() // 2)
    assert factorize(
        cells_df, 3, max_iterations=1, blocks=2
    ).fit_error == pytest.approx(expected)
    assert wave_counts == [*[2] * 8, 1, 1]
