"""Tests that requested pairs are joined to neighbours and their ratings in sequential batches (waves)."""

from reelwise.operators import neighbour_scores, skew
from reelwise.plans.inputs import load_requests
from reelwise.sources import workspace
from tests.support import assert_same_rows


def test_batched_scores_match_unbatched_scores(
    spark, odd_dir, odd_dataset, monkeypatch
):
    requests_df = load_requests(spark, odd_dir)
    tables = odd_dataset.tables
    neighbour_counts = []
    rating_counts = []
    expected = tables.describe(requests_df).toArrow()

    def spy_on_lookup(df, lookup_df, join_keys, *args):
        if join_keys == ["neighbour_id"]:
            neighbour_counts.append(df.count())
        if join_keys == ["neighbour_id", "movie_id"]:
            rating_counts.append(lookup_df.count())
        return skew.lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(neighbour_scores, "lookup", spy_on_lookup)
    monkeypatch.setattr(neighbour_scores, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(workspace, "_WAVE_ROWS", tables.cells.count() // 3 + 1)
    assert_same_rows(tables.describe(requests_df).toArrow(), expected)
    assert max(neighbour_counts) < sum(neighbour_counts) == tables.neighbours.count()
    assert max(rating_counts) < sum(rating_counts) == tables.cells.count()
