"""Atomic writes to plain Parquet and CSV folders, so outputs stay readable if a job is interrupted.

Every write goes to a new numbered folder and is committed by creating an empty marker file. An interrupted
write has no marker and is never read. Nothing is overwritten or deleted, so readers of an earlier version are
unaffected. The folder's owner may delete superseded data but must keep the markers. Each output supports only
one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.operators.skew import estimated_bytes
from reelwise.session import run_concurrently, run_concurrently_by_name, create_small_df
from reelwise.sources import filesystem
from reelwise.sources.workspace import new_scratch_path

_COMMIT_MARKERS_DIR = "_committed"
_SEGMENTS_DIR = "segments"
# Change sets are merged into one when they exceed this count, which bounds the cost of reading a keyed table.
_MAX_CHANGE_SETS = 8
# That merge rewrites the snapshot only if the changes have reached this fraction of its size.
_COMPACTION_RATIO = 0.25
# Number of appends, such as streaming micro-batches, that are compacted into one segment.
_APPENDS_PER_SEGMENT = 256


class Commit(NamedTuple):
    """A committed write. ``label`` identifies its input, so that a rerun can skip that input."""

    kind: str
    label: str
    path: str


def list_commits(
    spark: SparkSession,
    folder: str,
    last: int | None = None,
    kind: str = "*",
    skip: int = 0,
) -> list[Commit]:
    """List commits after the first ``skip``, oldest first, optionally limited to the ``last`` N or one ``kind``."""
    markers_dir = f"{folder}/{_COMMIT_MARKERS_DIR}"
    pattern = "*"
    n_commits = filesystem.count_entries(spark, markers_dir)
    versions = range(max(skip, n_commits - (last or n_commits)), n_commits)
    if not versions:
        return []
    if versions.start:
        pattern = "{" + ",".join(f"{version:010d}" for version in versions) + "}"
    names = filesystem.list_names(spark, markers_dir, f"{pattern}.{kind}.*")
    return [Commit(*name.split(".")[1:3], f"{folder}/{name}") for name in names]


@contextmanager
def committing(
    spark: SparkSession, folder: str, kind: str, label: str
) -> Iterator[str]:
    """Yield a new path to write to, and commit it if the block exits without an error."""
    version = filesystem.count_entries(spark, f"{folder}/{_COMMIT_MARKERS_DIR}")
    name = f"{version:010d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{name}"
    filesystem.touch(spark, f"{folder}/{_COMMIT_MARKERS_DIR}/{name}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path that is deleted when the application exits."""
    return output or new_scratch_path(spark, "output")


@contextmanager
def publishing(spark: SparkSession, output: str | None) -> Iterator[str]:
    """Yield a folder for a job's results. Once committed, they supersede the results of earlier runs."""
    with committing(
        spark, resolve_output_folder(spark, output), "run", "all"
    ) as folder:
        yield folder


def get_published_folder(spark: SparkSession, output: str) -> str:
    """Return the results folder of the latest committed run."""
    runs = list_commits(spark, output, last=1)
    if not runs:
        raise FileNotFoundError(f"{output} holds no complete run")
    return runs[-1].path


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table as Parquet under its name, and return the written tables."""
    run_concurrently(
        spark,
        *(partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()),
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def publish(
    spark: SparkSession, output: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish a set of tables as one run, and return the written tables."""
    with publishing(spark, output) as folder:
        return write_tables(spark, folder, tables)


def write_csv_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    compression: str = "none",
) -> None:
    """Write each table under its name as CSV files with headers, preserving whitespace."""
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Genre columns may differ only in case, which Spark otherwise rejects as duplicate names.
    csv_session = spark.newSession()
    csv_session.conf.set("spark.sql.caseSensitive", "true")

    def write_table(name: str) -> None:
        df, view = tables[name], f"csv_{uuid.uuid4().hex}"
        df.toDF(*(f"column{i}" for i in range(len(df.columns)))).createGlobalTempView(
            view
        )
        try:
            view_df = csv_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
            view_df.toDF(*df.columns).write.csv(
                f"{folder}/{name}", compression=compression, **options
            )
        finally:
            spark.catalog.dropGlobalTempView(view)

    run_concurrently_by_name(spark, write_table, tables)


class _Table:
    """A Parquet table built from commits. Labeled writes are idempotent: an already committed label is skipped."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next(
            (commit.label for commit in list_commits(self.spark, self.folder, last=1)),
            None,
        )

    def _read(self, *parts: Commit) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if label and filesystem.count_entries(
            self.spark, f"{self.folder}/{_COMMIT_MARKERS_DIR}", f"*.{label}.*"
        ):
            return
        with committing(self.spark, self.folder, kind, label or "rows") as path:
            rows.select(*self.columns).write.parquet(path)


class AppendTable(_Table):
    """An append-only table. Older appends are compacted into large segments; a row is rewritten at most once."""

    def read(self) -> DataFrame:
        """Read the current version of the table; later writes do not affect the result."""
        segments = list_commits(self.spark, f"{self.folder}/{_SEGMENTS_DIR}")
        return self._read(
            *segments,
            *list_commits(
                self.spark, self.folder, skip=_count_compacted_appends(segments)
            ),
        )

    def read_last(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self._read(*list_commits(self.spark, self.folder, last=1))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows atomically."""
        self._write(rows, "added", label)
        self.compact(_APPENDS_PER_SEGMENT)

    def compact(self, min_appends: int = 2) -> None:
        """Compact the appends since the latest segment into a new one, if there are at least ``min_appends``."""
        segments_dir = f"{self.folder}/{_SEGMENTS_DIR}"
        n_compacted = _count_compacted_appends(
            list_commits(self.spark, segments_dir, last=1)
        )
        if (
            filesystem.count_entries(self.spark, f"{self.folder}/{_COMMIT_MARKERS_DIR}")
            - n_compacted
            >= min_appends
        ):
            appends = list_commits(self.spark, self.folder, skip=n_compacted)
            with committing(
                self.spark, segments_dir, "segment", str(n_compacted + len(appends))
            ) as path:
                self._read(*appends).write.parquet(path)

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Append only the rows whose key is not in the table yet, so that loads are idempotent."""
        self.append(rows.join(self.read().select(key), key, "left_anti"))


def _count_compacted_appends(segments: Sequence[Commit]) -> int:
    """Return the cumulative number of compacted appends, which is stored as the last segment's label."""
    return int(segments[-1].label) if segments else 0


class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Upserts write only changed rows, which supersede older ones."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Read the current version of the table; later writes do not affect the result."""
        layers = self._layers()
        return self._merge(*layers) if layers else self._read()

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert the rows atomically. Keys must be unique within ``rows``."""
        layers = self._layers()
        rows = rows.select(*self.columns)
        if 0 < len(layers) <= _MAX_CHANGE_SETS:
            self._write(rows, "changes", label)
        elif layers and sum(
            map(estimated_bytes, layers[1:])
        ) < _COMPACTION_RATIO * estimated_bytes(layers[0]):
            self._write(self._merge(*layers[1:], rows), "merged", label)
        else:
            self._write(self._merge(*layers, rows), "snapshot", label)

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot, any changes merged since then, and each later change set."""
        commits = list_commits(self.spark, self.folder, last=1 + _MAX_CHANGE_SETS)
        commits = commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind != "changes"),
                default=0,
            ) :
        ]
        if commits and commits[0].kind == "merged":
            commits.insert(
                0, list_commits(self.spark, self.folder, kind="snapshot")[-1]
            )
        return [self._read(commit) for commit in commits]

    def _merge(self, snapshot: DataFrame, *changes: DataFrame) -> DataFrame:
        if not changes:
            return snapshot
        all_changes = reduce(
            DataFrame.unionByName,
            (df.withColumn("layer", F.lit(i)) for i, df in enumerate(changes)),
        )
        latest_changes = all_changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.columns), "layer").alias("row")
        )
        unchanged = snapshot.join(
            all_changes.select(*self.keys), self.keys, "left_anti"
        )
        return latest_changes.select("row.*").unionByName(unchanged)
