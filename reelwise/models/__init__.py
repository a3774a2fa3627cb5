"""Models that predict likes and star ratings, with data-parallel training."""
