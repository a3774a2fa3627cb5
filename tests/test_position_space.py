"""Tests that catalogue ranks of held-out movies are computed in waves (batches of users)."""

from reelwise.operators.neighbour_ranking import positions_by_neighbours
from tests.support import assert_same_rows
from tests.test_recommendation_space import track_users_per_wave


def test_target_positions_are_independent_of_wave_count(odd_dataset, monkeypatch):
    tables = odd_dataset.tables
    targets_df = odd_dataset.test.select("user_id", "movie_id")

    def compute_positions():
        return positions_by_neighbours(
            targets_df, tables.neighbours, tables.cells, tables.catalog, 3.0
        ).toArrow()

    expected = compute_positions()
    wave_sizes = track_users_per_wave(monkeypatch, tables.cells)
    assert_same_rows(compute_positions(), expected)
    assert max(wave_sizes) < sum(wave_sizes) == targets_df.count()
