"""Dot products between users with co-rated movies, without materializing a row per user pair.

Query users, whose ratings are passed as ``asks``, are hashed into blocks, and each block is joined with the
rater lists of its movies. One task then sums each user's products and emits only the rows the caller selects.
A block that is skewed by a very active user or a very popular movie is sharded into tiles by rater.

The replicated lists are many times the size of the matrix, so blocks are processed in sequential waves, with
only one wave's replicas on disk at a time. The lists themselves are stored once, bucketed, for all waves.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise.operators.skew import bucket, explode_range, grouped_evenly, lookup
from reelwise.sources.workspace import (
    store,
    store_bucketed,
    store_in_waves,
    temporary_tables,
    estimate_wave_count,
)

# Target number of multiplications per tile, which also bounds its number of rater list entries.
TILE_WORK = 12_000_000
# Rater lists are shuffled in chunks of about this many entries.
_CHUNK_ENTRIES = 2_048


class Tile:
    """The query users of one block and the raters of their movies, as dictionaries of flat arrays."""

    def __init__(self, table: pa.Table, record_dtype: np.dtype):
        records = np.frombuffer(b"".join(table["raters"].to_numpy()), record_dtype)
        self.asks = _flatten_lists(table["asks"])
        self.raters = {name: records[name] for name in record_dtype.names}
        encoded_ids = pa.array(self.raters["user_id"]).dictionary_encode()
        self.rater_ids = encoded_ids.dictionary.to_numpy()
        self.rater_of = encoded_ids.indices.to_numpy().astype(np.intp)

        lengths = (
            pc.binary_length(table["raters"]).to_numpy().astype(np.intp)
            // record_dtype.itemsize
        )
        parent_row_idx = np.repeat(
            np.arange(table.num_rows), pc.list_value_length(table["asks"]).to_numpy()
        )
        self.asks["movie_id"] = table["movie_id"].to_numpy()[parent_row_idx]
        self.list_length = lengths[parent_row_idx]
        self._list_end = np.cumsum(lengths)[parent_row_idx]
        self._slot = np.zeros(len(self.rater_ids), dtype=np.intp)

    def users(self) -> Iterator[tuple[int, np.ndarray]]:
        """Iterate over query users and their indices into ``asks``, sorted by movie so that sums are deterministic."""
        order = np.lexsort((self.asks["movie_id"], self.asks["user_id"]))
        user_ids, starts = np.unique(self.asks["user_id"][order], return_index=True)
        return zip(user_ids, np.split(order, starts[1:]), strict=True)

    def list_entries(self, asks: np.ndarray) -> np.ndarray:
        """Return the concatenated indices into ``raters`` of the rater lists for the given query rows."""
        lengths = self.list_length[asks]
        return np.repeat(
            self._list_end[asks] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())

    def products(self, user: int, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one index into ``raters`` and the dot product, if positive, for each co-rater of these query rows."""
        entries = self.list_entries(asks)
        rater_codes = self.rater_of[entries]
        terms = self.raters["weight"][entries] * np.repeat(
            self.asks["weight"][asks], self.list_length[asks]
        )
        # Accumulate each rater's terms at one representative index, which groups by rater without sorting.
        self._slot[rater_codes] = np.arange(len(rater_codes))
        sums = np.bincount(self._slot[rater_codes], terms, len(rater_codes))
        corater_idx = np.flatnonzero((sums > 0) & (self.rater_ids[rater_codes] != user))
        return entries[corater_idx], sums[corater_idx]


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    flat = pc.list_flatten(lists)
    return {
        field.name: pc.struct_field(flat, field.name).to_numpy() for field in flat.type
    }


def map_tiles(
    asks: DataFrame,
    raters: DataFrame,
    tile_fn: Callable[[Tile], pa.Table],
    schema: str,
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Apply ``tile_fn`` to every tile. All products for a given user pair are in the same tile.

    Both inputs have ``user_id``, ``movie_id``, ``weight`` and ``n_raters``, the movie's row count in
    ``raters``. Any other columns are passed through to the tile.
    """
    total_work = asks.agg(F.sum("n_raters")).first()[0] or 0
    parallelism = asks.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(1.5 * total_work / tile_work))
    n_waves = _waves(asks, raters, total_work, n_blocks, tile_work)
    blocks_per_wave = (
        math.ceil(n_blocks / n_waves / parallelism) * parallelism
        if n_waves > 1
        else n_blocks
    )
    asks = asks.withColumn("block", bucket(n_waves * blocks_per_wave, "user_id"))
    block_wave = F.floor(F.col("block") / blocks_per_wave)
    shard_counts = asks.groupBy("block").agg(
        _next_power_of_two(F.sum("n_raters") / tile_work).alias("shards")
    )
    skewed_blocks = store(shard_counts.filter(F.col("shards") > 1), "divided-blocks")
    skewed_waves = {
        wave for (wave,) in skewed_blocks.select(block_wave).distinct().collect()
    }

    # Chunks and shards use the same hash with power-of-two bucket counts, so a chunk rarely spans shards.
    n_chunks = _next_power_of_two(F.col("n_raters") / _CHUNK_ENTRIES)
    rater_lists = raters.groupBy(
        "movie_id", bucket(n_chunks, "user_id").alias("chunk")
    ).agg(_collect_structs(raters, "raters"))
    rater_schema = to_arrow_schema(rater_lists.schema["raters"].dataType.elementType)
    record_dtype = np.dtype(
        [(field.name, field.type.to_pandas_dtype()) for field in rater_schema]
    )
    serialized_raters = F.arrow_udf(
        lambda lists: _to_bytes(lists, record_dtype), "binary"
    )("raters")
    serialized_lists = rater_lists.withColumn("raters", serialized_raters)

    def get_shard(rater: Column) -> Column:
        return bucket(F.col("shards"), rater["user_id"])

    def process_wave(lists: DataFrame, wave: int) -> DataFrame:
        query_lists = (
            asks.filter(block_wave == wave)
            .groupBy("block", "movie_id", "n_raters")
            .agg(_collect_structs(asks, "asks"))
            .select("block", "movie_id", "asks", explode_range(n_chunks).alias("chunk"))
        )
        unsharded_queries = (
            lookup(query_lists, skewed_blocks, ["block"], "left_anti")
            if wave in skewed_waves
            else query_lists
        )
        # Each block requests a chunk at most once, so these joins have no hot keys.
        rows = (
            unsharded_queries.hint("shuffle_hash")
            .join(lists, ["movie_id", "chunk"])
            .withColumn("shard", F.lit(0))
        )
        if wave in skewed_waves:
            sharded_rows = (
                lookup(query_lists, skewed_blocks, ["block"], "inner")
                .join(rater_lists, ["movie_id", "chunk"])
                .withColumn(
                    "shard",
                    F.explode(F.array_distinct(F.transform("raters", get_shard))),
                )
                .withColumn(
                    "raters",
                    F.filter(
                        "raters", lambda rater: get_shard(rater) == F.col("shard")
                    ),
                )
            )
            rows = rows.unionByName(
                sharded_rows.withColumn("raters", serialized_raters).drop("shards")
            )
        tiles = grouped_evenly(
            rows.drop("chunk"),
            F.col("block") + F.col("shard"),
            blocks_per_wave,
            "shard",
        )
        return tiles.applyInArrow(
            lambda table: tile_fn(Tile(table, record_dtype)), schema
        )

    if n_waves == 1:
        return process_wave(serialized_lists, 0)
    with temporary_tables() as keep_table:
        n_parts = estimate_wave_count(raters.count())
        list_parts = [
            serialized_lists.filter(bucket(n_parts, "movie_id") == part)
            for part in range(n_parts)
        ]
        cached_lists = store_bucketed(
            list_parts, "rater-lists", "movie_id", "chunk"
        ).persist()
        try:
            # Materialize the cache first; only then can a join reuse its partitioning.
            cached_lists.count()
            return keep_table(
                store_in_waves(
                    partial(process_wave, cached_lists), n_waves, "tile-results"
                )
            )
        finally:
            cached_lists.unpersist()


def _waves(
    asks: DataFrame, raters: DataFrame, total_work: int, blocks: int, tile_work: int
) -> int:
    """Return the number of waves needed to shuffle the rater lists. Each block gets at most one copy of a list.

    A wave holds about as many entries as all lists combined or as one tile's capacity, whichever is larger.
    """
    n_entries = raters.count()
    wave_capacity = max(n_entries, tile_work)
    if min(total_work, blocks * n_entries) <= wave_capacity:
        return 1
    query_counts = asks.groupBy("movie_id", "n_raters").count()
    return math.ceil(
        query_counts.agg(
            F.sum(F.col("n_raters") * F.least("count", F.lit(blocks)))
        ).first()[0]
        / wave_capacity
    )


def _to_bytes(lists: pa.Array, record_dtype: np.dtype) -> pa.Array:
    """Serialize each list of records to a binary value, which Spark can copy without per-element overhead."""
    entries = _flatten_lists(lists)
    lengths = pc.list_value_length(lists).to_numpy()
    records = np.rec.fromarrays(
        [entries[name] for name in record_dtype.names], dtype=record_dtype
    )
    offsets = np.append(0, np.cumsum(lengths) * record_dtype.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def _next_power_of_two(value: Column) -> Column:
    return F.pow(2, F.ceil(F.log2(F.greatest(value, F.lit(1))))).cast("int")


def _collect_structs(rows: DataFrame, name: str) -> Column:
    fields = [
        column
        for column in rows.columns
        if column not in ("block", "movie_id", "n_raters")
    ]
    return F.collect_list(F.struct(*fields)).alias(name)
