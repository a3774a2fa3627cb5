"""Tests that large exports are compressed."""

from pathlib import Path

import pandas as pd

from reelwise.operators import dataset


def test_large_export_is_gzipped_and_matches_uncompressed_export(
    odd_dataset, tmp_path, monkeypatch
):
    def read_csv_parts(folder: Path, pattern: str) -> pd.DataFrame:
        return (
            pd.concat(map(pd.read_csv, folder.glob(pattern)))
            .set_index("row_id")
            .sort_index()
        )

    odd_dataset.export(f"{tmp_path}/plain", "regression")
    monkeypatch.setattr(dataset, "_MAX_PLAIN_ROWS", 10)
    odd_dataset.export(f"{tmp_path}/large", "regression")
    for name in ("train_features", "train_labels", "test_features", "test_labels"):
        assert read_csv_parts(tmp_path / "large" / name, "*.csv.gz").equals(
            read_csv_parts(tmp_path / "plain" / name, "*.csv")
        )
