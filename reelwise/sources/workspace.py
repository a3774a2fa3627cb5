"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of long plans, and gives the optimizer
accurate size statistics. Each run uses its own scratch folder, which is deleted when the application exits.
"""

import math
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import get_shuffle_partitions
from reelwise.sources import filesystem

# Writing a table of at least this size leaves enough shuffle data to justify a garbage collection.
_LARGE_TABLE_BYTES = 8 << 20
# Delay before each GC pass. Two are needed because the plan of a just-finished query survives the first.
_GC_WAIT_SECONDS = (0.2, 0.8)
_COMPRESSION = "zstd"
# Large shuffles run in waves (sequential batches) of this many rows. At the maximum count, the waves grow instead.
_WAVE_ROWS, _MAX_WAVES = 1_000_000, 4
# Higher limit for waves whose repeated work is little more than a scan.
MAX_CHEAP_WAVES = 12

_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="reelwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside this run's scratch folder."""
    with _lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _run_folders:
            run_folder = f"{shared_folder}/reelwise-{uuid.uuid4().hex}"
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, run_folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[shared_folder] = run_folder
    return f"{_run_folders[shared_folder]}/{name}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in this run's scratch folder and return that table."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path, compression=_COMPRESSION)
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    if fs.getContentSummary(hadoop_path).getLength() >= _LARGE_TABLE_BYTES:
        free_shuffle_files(spark)
    return _read_stored_table(rows, path)


def estimate_wave_count(n_rows: int, max_waves: int = _MAX_WAVES) -> int:
    """Return the number of waves to use for shuffling ``n_rows`` rows, capped at ``max_waves``."""
    return min(max(1, math.ceil(n_rows / _WAVE_ROWS)), max_waves)


def store_in_waves(
    build_wave: Callable[[int], DataFrame], n_waves: int, name: str
) -> DataFrame:
    """Materialize all waves, indexed from 0, into one table. Intended for work that shuffles far more than it returns.

    The waves run sequentially, so only one wave's shuffle files and intermediate tables are on disk at a time.
    """
    if n_waves == 1:
        with temporary_tables() as keep:
            return keep(store(build_wave(0), name))
    path = None
    for wave in range(n_waves):
        with temporary_tables():
            wave_df = build_wave(wave)
            path = path or new_scratch_path(wave_df.sparkSession, name)
            wave_df.write.parquet(path, mode="append", compression=_COMPRESSION)
        free_shuffle_files(wave_df.sparkSession)
    return _read_stored_table(wave_df, path)


def store_bucketed(waves: Sequence[DataFrame], name: str, *keys: str) -> DataFrame:
    """Materialize all waves into one table bucketed by ``keys``, so that joins on those keys do not shuffle it.

    Bucketing metadata is only available through the catalog, so the table is registered there during the write.
    """
    spark = waves[0].sparkSession
    path = new_scratch_path(spark, name)
    table_name = f"reelwise_{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    # Qualify the path, because the catalog resolves relative paths against the warehouse directory.
    options = {
        "path": fs.makeQualified(hadoop_path).toString(),
        "compression": _COMPRESSION,
    }
    n_buckets = get_shuffle_partitions(spark)
    try:
        for wave_df in waves:
            wave_df.write.bucketBy(n_buckets, *keys).saveAsTable(
                table_name, "parquet", "append", **options
            )
            free_shuffle_files(spark)
        return _register_table(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def with_computed_columns(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed on read to a stored table. The result replaces ``table`` for cleanup."""
    return _register_table(table.withColumns(columns), _table_paths.pop(table))


def _read_stored_table(rows: DataFrame, path: str) -> DataFrame:
    return _register_table(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path
    )


def _register_table(table: DataFrame, path: str) -> DataFrame:
    _table_paths[table] = path
    _temporary_tables.get([]).append(table)
    return table


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM GC in the background. Spark keeps finished queries' shuffle files until their plans are collected."""
    collect_garbage = spark._jvm.System.gc

    def run_gc_unless_stopped() -> None:
        with suppress(Py4JError, ConnectionError):
            for seconds in _GC_WAIT_SECONDS:
                time.sleep(seconds)
                collect_garbage()

    threading.Thread(target=run_gc_unless_stopped, daemon=True).start()


def discard(table: DataFrame) -> None:
    """Delete the files of a table returned by ``store``. The table must no longer be in use."""
    fs, hadoop_path = filesystem.resolve_hadoop_path(
        table.sparkSession, _table_paths.pop(table)
    )
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables stored inside the block on exit, so that a job retains only the tables it still needs.

    Yields a ``keep`` function that takes a DataFrame, moves the stored tables it reads to the enclosing scope,
    and returns it unchanged. Tables that are read only in subqueries are not retained.
    """
    tables = []
    outer_tables = _temporary_tables.get([])

    def keep(result: DataFrame) -> DataFrame:
        paths = (
            [_table_paths[result]]
            if result in _table_paths
            else (f.rpartition("/")[0] for f in result.inputFiles())
        )
        folders = {path.rpartition("/")[2] for path in paths}
        for table in [
            table
            for table in tables
            if _table_paths.get(table, "").rpartition("/")[2] in folders
        ]:
            tables.remove(table)
            outer_tables.append(table)
        return result

    token = _temporary_tables.set(tables)
    try:
        yield keep
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            if table in _table_paths:
                discard(table)


def with_row_ids(table: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to a stored table, derived from file name and row index so it is stable across scans."""
    file_hash = F.hex(F.xxhash64("_metadata.file_name"))
    return table.withColumn(
        "row_id", F.concat_ws("-", file_hash, "_metadata.row_index")
    )
