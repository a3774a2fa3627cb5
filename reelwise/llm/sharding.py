"""Shuffle rows uniformly at random into shards of exact sizes, using only DataFrame operations.

A hypergeometric matrix determines how many rows each source partition sends to each target partition, a contiguous
range of one shard. Sources permute their rows and split them by those counts; targets permute the rows they receive.
Every permutation is then equally likely, without a global sort and without any task holding a whole shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.arrays import total
from reelwise.llm.hypergeometric import communication_matrix
from reelwise.operators.skew import bucket
from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import store, with_row_ids

# A source partition is skewed if it exceeds both this multiple of the mean partition size and this row count.
_CROWDED_SHARE, _CROWDED_ROWS = 2, 100


def shuffle_into_shards(
    df: DataFrame, shards: int, key: Sequence[str] = ("doc_id",), seed: int = 42
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's contiguous zero-based position in its shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. All rows are preserved,
    including duplicates and rows with nulls. ``key`` is only used for partitioning and need not be unique. The
    result depends on the rows, the seed and the number of shuffle partitions. It is independent of the input
    layout unless the key is heavily skewed.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    n_sources = get_shuffle_partitions(df.sparkSession)
    n_splits = math.ceil(n_sources / shards)
    n_targets = shards * n_splits
    bucketed, counts = _assign_sources(df, key, n_sources, seed)
    n_rows = counts.agg(F.sum("count")).first()[0] or 0

    def start_offset(target: Column) -> Column:
        return F.call_function("div", target.cast("bigint") * n_rows, F.lit(n_targets))

    sizes = F.transform(
        F.sequence(F.lit(0), F.lit(n_targets - 1)),
        lambda t: start_offset(t + 1) - start_offset(t),
    )
    marginals = (
        _counts_to_array(counts, n_sources)
        .withColumn("targets", sizes)
        .filter(total(F.col("sources")) > 0)
    )
    matrix = store(
        communication_matrix(marginals, n_targets, seed), "communication-matrix"
    )
    routed = _assign_targets(
        _permute_sources(bucketed, df, n_sources, seed), matrix, n_sources, n_targets
    )

    target = F.col("target")
    window = Window.partitionBy(target).orderBy(
        F.xxhash64(F.lit(seed), target, "source", "rank"), "source", "rank"
    )
    slot = (
        start_offset(target)
        - start_offset(target - target % n_splits)
        + F.row_number().over(window)
        - 1
    )
    shuffled = routed.repartitionById(n_targets, target).withColumn("slot", slot)
    row = (
        F.col("row")
        .withField("shard", F.floor(target / n_splits).cast("int"))
        .withField("slot", F.col("slot"))
    )
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _assign_sources(
    df: DataFrame, key: Sequence[str], n_sources: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``source`` partition, and the row ``count`` per source.

    The source is a hash of the key, so counting and routing stay consistent across task retries. Rows in sources
    skewed by a hot key are materialized and redistributed by their row id in that table.
    """

    def count_by_source(bucketed: DataFrame) -> DataFrame:
        return store(bucketed.groupBy("source").count().repartition(1), "source-counts")

    bucketed = df.select(
        F.struct("*").alias("row"), bucket(n_sources, F.lit(seed), *key).alias("source")
    )
    counts = count_by_source(bucketed)
    mean_size = counts.agg(F.sum("count") / n_sources).scalar()
    skewed = counts.filter(
        F.col("count") > F.greatest(_CROWDED_SHARE * mean_size, F.lit(_CROWDED_ROWS))
    ).collect()
    if not skewed:
        return bucketed, counts
    is_skewed = F.col("source").isin([row.source for row in skewed])
    materialized = with_row_ids(store(bucketed.filter(is_skewed), "crowded-rows"))
    bucketed = bucketed.filter(~is_skewed).union(
        materialized.select("row", bucket(n_sources, "row_id"))
    )
    return bucketed, count_by_source(bucketed)


def _counts_to_array(counts: DataFrame, n_sources: int) -> DataFrame:
    all_sources = counts.sparkSession.range(n_sources, numPartitions=1).select(
        F.col("id").cast("int").alias("source")
    )
    source_counts = F.collect_list(
        F.struct("source", F.coalesce("count", F.lit(0)).alias("count"))
    )
    return all_sources.join(counts, "source", "left").agg(
        F.sort_array(source_counts)["count"].alias("sources")
    )


def _permute_sources(
    bucketed: DataFrame, df: DataFrame, n_sources: int, seed: int
) -> DataFrame:
    """Add a random one-based ``rank`` per source. Rows are numbered first so that duplicates shuffle independently."""
    fields = [
        F.col("row")[name].cast("string") if "map<" in dtype else F.col("row")[name]
        for name, dtype in df.dtypes
    ]
    digest = F.xxhash64(*fields, *(field.isNull() for field in fields))
    window = Window.partitionBy("source")
    indexed = bucketed.repartitionById(n_sources, "source").withColumn(
        "n", F.row_number().over(window.orderBy(digest))
    )
    return indexed.withColumn(
        "rank",
        F.row_number().over(
            window.orderBy(F.xxhash64(F.lit(seed), "source", "n"), "n")
        ),
    )


def _assign_targets(
    ranked: DataFrame, matrix: DataFrame, n_sources: int, n_targets: int
) -> DataFrame:
    """Add the ``target`` partition by binary search for the rank in the cumulative sums of its source's matrix row."""
    last_rank = F.sum("n_rows").over(Window.partitionBy("source").orderBy("target"))
    routes = (
        matrix.repartitionById(n_sources, "source")
        .withColumn("last_rank", last_rank)
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("last_rank", "target"))).alias(
                "routes"
            )
        )
    )
    routed = ranked.join(routes.hint("shuffle_hash"), "source").withColumn(
        "route", F.lit(0)
    )
    route_index = F.col("route")
    for step in (1 << bit for bit in reversed(range(n_targets.bit_length()))):
        should_advance = F.get("routes", route_index + step - 1)["last_rank"] < F.col(
            "rank"
        )
        routed = routed.withColumn(
            "route", F.when(should_advance, route_index + step).otherwise(route_index)
        )
    return routed.select(
        "row", "source", "rank", F.col("routes")[route_index]["target"].alias("target")
    )
