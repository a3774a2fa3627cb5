"""Tests for input readers and fault-tolerant output writers."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelwise.session import session_settings, create_small_df
from reelwise.sources import outputs
from reelwise.sources.outputs import (
    AppendTable,
    KeyedTable,
    list_commits,
    publish,
    get_published_folder,
    publishing,
)
from reelwise.sources.tables import read_movies, read_ratings
from reelwise.sources.workspace import (
    discard,
    get_shared_folder,
    store,
    temporary_tables,
)
from tests import odd_rows

SCHEMA = "key bigint, value string"


def write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_csv_columns_are_read_by_position(spark, tmp_path):
    ratings = [(1, odd_rows.LARGE_ID, 3.5, 100), (2, 7, None, None)]
    write_csv(tmp_path / "ratings.csv", ["who", "what", "stars", "when"], ratings)
    write_csv(
        tmp_path / "movies.csv", ["movieId", "title", "genres"], odd_rows.movies()
    )
    assert list(map(tuple, read_ratings(spark, str(tmp_path)).collect())) == ratings
    expected_movies = [
        (movie_id, title or None, genres or None)
        for movie_id, title, genres in odd_rows.movies()
    ]
    assert (
        list(map(tuple, read_movies(spark, str(tmp_path)).collect())) == expected_movies
    )


def test_malformed_csv_and_missing_tables_fail(spark, tmp_path):
    write_csv(tmp_path / "ratings.csv", "abcd", [(1, "seven", 3.5, 100)])
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        read_ratings(spark, str(tmp_path)).collect()
    with pytest.raises(FileNotFoundError):
        read_movies(spark, str(tmp_path))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert get_table_folder(store(spark.range(3), "numbers")).is_relative_to(
                tmp_path
            )


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_only_stored_tables_can_be_discarded(spark, small_dir):
    retained_df = store(spark.range(3), "kept")
    with temporary_tables():
        temp_table_dir = get_table_folder(store(retained_df, "passing"))
    assert get_table_folder(retained_df).exists() and not temp_table_dir.exists()
    with pytest.raises(KeyError):
        discard(read_ratings(spark, small_dir))


def test_only_completed_runs_replace_published_output(spark, tmp_path):
    output_dir = str(tmp_path)

    def count_published_rows() -> int:
        return spark.read.parquet(
            f"{get_published_folder(spark, output_dir)}/numbers"
        ).count()

    publish(spark, output_dir, {"numbers": spark.range(1)})
    with pytest.raises(InterruptedError), publishing(spark, output_dir) as run_dir:
        spark.range(2).write.parquet(f"{run_dir}/numbers")
        raise InterruptedError
    assert count_published_rows() == 1
    publish(spark, output_dir, {"numbers": spark.range(3)})
    assert count_published_rows() == 3


def test_appends_skip_existing_labels_and_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(create_small_df(spark, [(1, "a")], SCHEMA), "first")
    table.append_new(create_small_df(spark, [(1, "again"), (2, "b")], SCHEMA), "key")
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_appends_are_compacted_into_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "_APPENDS_PER_SEGMENT", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (*range(7), 0):
        table.append(
            create_small_df(spark, [(batch_id, "a")], SCHEMA), f"batch{batch_id}"
        )
    with pytest.raises(InterruptedError), outputs.committing(
        spark, f"{tmp_path}/segments", "segment", "7"
    ) as path:
        table.read_last().write.parquet(path)
        raise InterruptedError
    pre_compaction_df = table.read()
    assert len({Path(file).parent for file in pre_compaction_df.inputFiles()}) == 3
    table.compact(min_appends=1)
    assert (
        sorted(table.read().collect())
        == sorted(pre_compaction_df.collect())
        == [(batch_id, "a") for batch_id in range(7)]
    )
    assert (table.last_label(), table.read_last().collect()) == ("batch6", [(6, "a")])


def test_upserts_keep_latest_row_across_snapshots_and_failures(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for step in range(12):
        changes = {step % 3: f"shared {step}", 10 + step: None}
        table.upsert(create_small_df(spark, changes.items(), SCHEMA))
        expected |= changes
    failing_df = spark.range(1).select(
        F.col("id").alias("key"), F.raise_error("stop").cast("string").alias("value")
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(failing_df)
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert [commit.kind for commit in list_commits(spark, str(tmp_path))].count(
        "snapshot"
    ) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "_MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.range(20_000).select(
            F.col("id").alias("key"), F.md5(F.col("id").cast("string")).alias("value")
        )
    )
    for step in range(6):
        table.upsert(
            create_small_df(spark, [(0, f"step {step}"), (step + 1, "step")], SCHEMA)
        )
    commit_kinds = [commit.kind for commit in list_commits(spark, str(tmp_path))]
    assert commit_kinds == [
        "snapshot",
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
    ]
    assert dict(table.read().filter("value like 'step%'").collect()) == dict.fromkeys(
        range(7), "step"
    ) | {0: "step 5"}
    assert table.read().count() == 20_000
