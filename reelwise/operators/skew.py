"""Joins and row replication that keep partitions balanced under key skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import store

# Keys with more than this fraction of the rows are hot. Adaptive query execution handles milder skew.
_HOT_KEY_FRACTION = 0.005
# Use several salts per partition to even out hash collisions.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 2_048
# Maximum tasks per stage. Above this limit, each task processes several groups sequentially.
_MAX_TASKS = 200_000

LookupSpec = tuple[DataFrame, Sequence[str]]
# Maps each set of key columns to a function returning its hot key hashes (at most ``1 / _HOT_KEY_FRACTION``).
HotKeys = Mapping[tuple[str, ...], Callable[[], list[int]]]


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain table scan is the total file size."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def lazy_hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str) -> HotKeys:
    """Build ``HotKeys`` from per-key row counts. The hashes are collected on first use and cached."""

    @cache
    def collect_hashes() -> list[int]:
        threshold = counts.agg(F.sum(count_col) * _HOT_KEY_FRACTION).scalar()
        return [
            row[0]
            for row in counts.filter(F.col(count_col) > threshold)
            .select(F.xxhash64(*keys))
            .collect()
        ]

    return {tuple(keys): collect_hashes}


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique join keys, handling any key skew in ``df``."""
    return lookup_all(df, [(table, keys)], how, hot)


def lookup_all(
    df: DataFrame,
    specs: Sequence[LookupSpec],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``lookup`` for several tables, each joined on key columns of ``df``.

    Small tables are broadcast. The others use a salted join: rows with hot keys are spread over many salts, and
    the matching lookup row is replicated for each salt. Hot keys for join columns not already covered by ``hot``
    are detected in a single pass over ``df``.
    """
    can_broadcast = [fits_broadcast(table) for table, _ in specs]
    to_scan = {
        tuple(keys)
        for (_, keys), fits in zip(specs, can_broadcast, strict=True)
        if not fits
    } - set(hot or ())
    detected = _find_hot_keys(df, sorted(to_scan))
    for (table, keys), fits in zip(specs, can_broadcast, strict=True):
        if fits:
            df = df.join(F.broadcast(table), list(keys), how)
        else:
            hot_hashes = (
                detected[tuple(keys)] if tuple(keys) in detected else hot[tuple(keys)]()
            )
            df = _salted_join(df, table, keys, hot_hashes, how)
    return df


def _find_hot_keys(
    df: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    if not key_sets:
        return {}
    hashes = df.select(
        *(F.xxhash64(*keys).alias(f"key{i}") for i, keys in enumerate(key_sets))
    )
    return dict(
        zip(
            key_sets,
            hashes.freqItems(hashes.columns, _HOT_KEY_FRACTION).first(),
            strict=True,
        )
    )


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], hot: list[int], how: str
) -> DataFrame:
    n_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SALTS
    )
    is_hot = F.xxhash64(*keys).isin(hot)
    # Hashing the partition id spreads even exact duplicates, and keeps salts deterministic across task retries.
    int_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
    salt = F.pmod(F.hash(F.spark_partition_id(), *int_cols), F.lit(n_salts))
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = table.withColumn(
        "_salt", explode_range(F.when(is_hot, n_salts).otherwise(1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def skewed_many_to_many_join(
    df: DataFrame, table: DataFrame, key: str, bundle_rows: int = 1_024
) -> DataFrame:
    """Inner join on a key that may be heavily skewed on both sides.

    The rows of ``table`` must be distinct, and are collected into arrays of bounded size (bundles). Each row of
    ``df`` is then joined to every bundle for its key, which splits a hot key by both bundle and salt.
    """
    value_cols = [name for name in table.columns if name != key]
    large_keys = (
        table.groupBy(key)
        .agg(F.ceil(F.count("*") / bundle_rows).alias("_bundles"))
        .filter("_bundles > 1")
    )
    n_bundles = F.coalesce("_bundles", F.lit(1))
    bundles = (
        lookup(table, large_keys, [key])
        .groupBy(key, bucket(n_bundles, *value_cols).alias("_bundle"))
        .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
    )
    exploded = lookup(df, large_keys, [key]).withColumn(
        "_bundle", explode_range(n_bundles)
    )
    return lookup(
        exploded, store(bundles, "bundles"), [key, "_bundle"], "inner"
    ).select(*df.columns, F.inline("_rows"))


def bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket id from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, for data that is small but expensive to process per row."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def grouped_evenly(
    df: DataFrame,
    group_id: Column,
    n_groups: int,
    *keys: str,
    max_tasks: int = _MAX_TASKS,
) -> GroupedData:
    """Group by ``group_id`` modulo ``n_groups`` and by the keys, assigning groups to tasks round-robin.

    With a few large groups, the hash partitioning of a plain ``groupBy`` would give some tasks several and others none.
    """
    n_tasks = min(n_groups, max_tasks, _MAX_TASKS)
    assigned = df.withColumn("_group", group_id % n_groups).withColumn(
        "_task", (F.col("_group") % n_tasks).cast("int")
    )
    return assigned.repartitionById(n_tasks, "_task").groupBy("_task", "_group", *keys)


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, piece_rows: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    n_copies = F.col(count_col)
    small_df = df.filter(n_copies.between(1, piece_rows)).withColumn(
        index_col, explode_range(n_copies)
    )
    chunks = df.filter(n_copies > piece_rows).withColumn(
        "_piece", explode_range(F.ceil(n_copies / piece_rows))
    )
    start = F.col("_piece").cast("bigint") * piece_rows
    large_df = force_repartition(chunks, *chunks.columns).withColumn(
        index_col,
        F.explode(F.sequence(start, F.least(start + piece_rows, n_copies) - 1)),
    )
    return large_df.drop("_piece").unionByName(small_df).drop(count_col)
