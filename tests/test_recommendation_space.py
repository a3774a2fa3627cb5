"""Tests that neighbour-based recommendations are computed in waves (batches of users)."""

from reelwise.operators import neighbour_ranking
from reelwise.sources import workspace
from tests.support import assert_same_rows


def track_users_per_wave(monkeypatch, cells_df) -> list[int]:
    """Force ``cells_df`` to be processed in two waves and return a list that records each wave's user count."""
    original_vote_groups = neighbour_ranking.vote_groups
    wave_sizes = []

    def spy_vote_groups(users_df, *args):
        wave_sizes.append(users_df.count())
        return original_vote_groups(users_df, *args)

    monkeypatch.setattr(neighbour_ranking, "vote_groups", spy_vote_groups)
    monkeypatch.setattr(workspace, "_WAVE_ROWS", cells_df.count() // 2 + 1)
    return wave_sizes


def test_recommendations_are_independent_of_wave_count(odd_dataset, monkeypatch):
    tables = odd_dataset.tables

    def compute_recommendations():
        return neighbour_ranking.recommend_by_neighbours(
            tables.neighbours, tables.cells, tables.catalog, 5
        ).toArrow()

    expected = compute_recommendations()
    wave_sizes = track_users_per_wave(monkeypatch, tables.cells)
    assert_same_rows(compute_recommendations(), expected)
    assert (
        max(wave_sizes)
        < sum(wave_sizes)
        == tables.neighbours.filter("rank = 1").count()
    )
