"""Block-partitioned sparse user-by-movie matrix for fitting either side's factor vectors from the other's.

Users and movies are hashed into blocks, and the cells are partitioned once per side. In each fit step, every vector
is sent once to each block that needs it. For a hot id (one with too many cells for a single task), the cells are
instead co-located with the other side, which sends partial sums. Only small summaries are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.arrow import to_vectors
from reelwise.functions.hashing import uniform_rows
from reelwise.operators.blocks import Block, Blocks, Stations
from reelwise.operators.skew import bucket, grouped_evenly, lookup
from reelwise.session import run_concurrently_by_name
from reelwise.sources.workspace import store, estimate_wave_count

CELLS_PER_PARTITION = 250_000
OTHER_SIDE = {"user": "movie", "movie": "user"}

_MIN_BLOCK_CELLS = 8_000
_MAX_BLOCK_CELLS = 1_000_000
_IDS_AT_ONCE, _CELLS_AT_ONCE = 2_048, 131_072
_VECTORS_PER_MESSAGE = 512
# Up to this many blocks exchange Gram matrices directly, saving one job per step. Above it, use tree aggregation.
_MAX_SAMPLE_BLOCKS = 256
# A job keeps the messages of all its steps on disk, so above this cell count each step runs as a separate job.
_MAX_SAMPLE_CELLS = 500_000
# Such a step is split into at most this many waves of blocks, provided each wave has a block for every core.
_MAX_WAVES_PER_STEP = 4

# Maps a matrix with one row per id to another such matrix, or to an additive summary.
RowFunction = Callable[[np.ndarray], np.ndarray]
# Maps (other side's vector per cell, rating per cell, start offset per id) to one row of sums per id.
CellSums = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Maps (Gram matrix of all the other side's vectors, sums for a batch of ids) to the vectors for those ids.
Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps (sums for a batch of ids, their solved vectors) to an additive metric.
MetricFunction = Callable[[np.ndarray, np.ndarray], float]


def gram(rows: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix: the dot products of all pairs of columns."""
    return rows.T @ rows


def weighted_sums(
    vectors: np.ndarray, ratings: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the rating-weighted sum of the other side's vectors for each id."""
    return np.add.reduceat(vectors * ratings[:, None], starts)


class SparseMatrix:
    """A persisted, non-empty sparse matrix and the current vectors of each side. Use as a context manager.

    Ids with more than ``part_cells`` cells are aggregated through partial sums. ``blocks`` and ``part_cells``
    affect results only through the order of summation.
    """

    def __init__(
        self,
        cells: DataFrame,
        blocks: int | None = None,
        part_cells: int = CELLS_PER_PARTITION,
    ):
        self._spark = cells.sparkSession
        n_cells, flagged = _mark_hot_ids(cells, part_cells)
        n_cores = self._spark.sparkContext.defaultParallelism
        parallelism = min(n_cores, n_cells // _MIN_BLOCK_CELLS)
        self._blocks = blocks = blocks or max(
            parallelism, math.ceil(n_cells / _MAX_BLOCK_CELLS)
        )
        self._told = (
            blocks
            if blocks <= _MAX_SAMPLE_BLOCKS and n_cells <= _MAX_SAMPLE_CELLS
            else 0
        )
        self._waves = (
            1 if self._told else min(max(1, blocks // n_cores), _MAX_WAVES_PER_STEP)
        )
        self._dense_waves = (
            min(2 * self._waves, blocks)
            if estimate_wave_count(n_cells) > 1
            else self._waves
        )
        if self._told:
            self._layouts = run_concurrently_by_name(
                self._spark, partial(_build_layout, flagged, blocks), OTHER_SIDE
            )
        else:
            self._layouts = {
                side: _build_layout(flagged, blocks, side).settle()
                for side in OTHER_SIDE
            }
        self._vectors: dict[str, Blocks] = {}

    def __enter__(self) -> "SparseMatrix":
        return self

    def __exit__(self, *exc_info) -> None:
        for blocks in (*self._layouts.values(), *self._vectors.values()):
            blocks.release()

    def start(
        self, side: str, n_factors: int, seed: int, low: float = 0.0, high: float = 1.0
    ) -> None:
        """Initialize a side with reproducible random vectors."""

        def init_block(layout: Block) -> Block:
            return _with_vectors(
                layout, low + (high - low) * uniform_rows(layout.ids, n_factors, seed)
            )

        self._set(side, self._layouts[side].map(init_block))

    def change(self, side: str, transform: RowFunction) -> None:
        """Apply a row-wise transformation to a side's vectors."""
        self._set(
            side,
            self._vectors[side].map(
                lambda block: _with_vectors(block, transform(block.vectors))
            ),
        )

    def total(self, side: str, summarize: RowFunction) -> np.ndarray:
        """Apply ``summarize`` to each block of a side's vectors and sum the results."""
        return self._vectors[side].total(
            lambda block: summarize(block.vectors.astype(np.float64))
        )

    def fit(
        self,
        side: str,
        solve: Solver,
        cell_sums: CellSums = weighted_sums,
        measure: MetricFunction | None = None,
        *,
        dense: bool = False,
    ) -> None:
        """Solve for each id's vector from its ``cell_sums``. Fit steps are evaluated lazily.

        Set ``dense`` if the other side's vectors are dense. They compress poorly, so a large matrix needs more waves.
        """
        other_side = OTHER_SIDE[side]
        told = self._told
        products = 0
        if not told:
            products = self.total(other_side, gram)
            self._vectors[other_side].drop_messages()
        send = partial(_messages, cell_sums, told)
        combine = partial(_fit_block, cell_sums, solve, measure, products)
        n_waves = self._dense_waves if dense else self._waves
        self._set(
            side,
            self._layouts[side].receive(
                self._vectors[other_side], send, combine, n_waves
            ),
        )

    def measured(self, side: str) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the last fit's ``measure``, the side's Gram matrix, and the Gram matrix it was fitted against."""

        def summarize(block: Block) -> tuple:
            return (
                block.measure,
                gram(block.vectors.astype(np.float64)),
                block.fitted_to,
                1,
            )

        metric, side_gram, other_gram_sum, n_blocks = self._vectors[side].total(
            summarize
        )
        return metric, side_gram, other_gram_sum / n_blocks

    def table(self, side: str) -> DataFrame:
        """Materialize a side's vectors as a table of ``<side>_id`` and ``<side>_factors``."""
        columns = [f"{side}_id", f"{side}_factors"]

        def to_record_batch(block: Block) -> pa.RecordBatch:
            return pa.record_batch([block.ids, to_vectors(block.vectors)], columns)

        schema = "{} bigint, {} array<double>".format(*columns)
        return store(
            self._vectors[side].to_frame(self._spark, to_record_batch, schema),
            f"{side}-factors",
        )

    def _set(self, side: str, vectors: Blocks) -> None:
        self._vectors[side] = vectors.replacing(self._vectors.get(side))


def _mark_hot_ids(cells: DataFrame, part_cells: int) -> tuple[int, DataFrame]:
    """Return the cell count and the cells with ``user_is_hot`` and ``movie_is_hot`` flags added."""
    counts = (
        cells.unpivot([], ["user_id", "movie_id"], "key", "id")
        .groupBy("key", "id")
        .count()
    )
    total_count, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    flags = [f"{side}_is_hot" for side in OTHER_SIDE]
    if max_count <= part_cells:
        return total_count // 2, cells.withColumns(dict.fromkeys(flags, F.lit(False)))
    hot_ids = store(counts.filter(F.col("count") > part_cells), "hot-ids")
    for key, flag in zip(("user_id", "movie_id"), flags, strict=True):
        cells = lookup(
            cells,
            hot_ids.filter(F.col("key") == key)
            .select("id", F.lit(True))
            .toDF(key, flag),
            [key],
        )
    return total_count // 2, cells.fillna(False, flags)


def _build_layout(cells: DataFrame, blocks: int, side: str) -> Stations:
    """Build a side's blocks, each with its ids, their cells, and routes to each ``peer`` (a block of the other side).

    A cell is summed locally for its ``own`` id unless that id is hot, and ``for_peer`` if the other id is hot.
    """
    id_col = f"{side}_id"
    other_id_col = f"{OTHER_SIDE[side]}_id"
    rows = cells.select(
        bucket(blocks, id_col).alias("block"),
        bucket(blocks, other_id_col).alias("peer"),
        F.col(id_col).alias("id"),
        F.col(other_id_col).alias("other"),
        "mean_rating",
        (~F.col(f"{side}_is_hot")).alias("own"),
        F.col(f"{OTHER_SIDE[side]}_is_hot").alias("for_peer"),
    )
    is_local = F.col("own") | F.col("for_peer")
    routes = rows.filter(~is_local).drop("other", "mean_rating").distinct()
    layout_rows = rows.filter(is_local).unionByName(routes, allowMissingColumns=True)
    return Stations(
        grouped_evenly(layout_rows, F.col("block"), blocks), _build_block, blocks
    )


def _build_block(rows: pa.Table) -> Block:
    ids = np.unique(rows["id"].to_numpy())
    (cells, peer_offsets), routes = _build_local_cells(rows), _build_outgoing_routes(
        rows, ids
    )
    return Block(
        number=rows["block"][0].as_py(),
        ids=ids,
        cells=cells,
        arriving=peer_offsets,
        owed=routes,
    )


def _build_local_cells(rows: pa.Table) -> tuple[Block, np.ndarray]:
    """Return the cells summed for this block's ids, and the per-peer offsets into the incoming vectors they use."""
    column = partial(_filter_column, rows, rows["own"])
    other_ids, first_indices = np.unique(column("other"), return_index=True)
    peers = column("peer")[first_indices]
    # Vectors are sent in (block, id) order, so the receive buffer uses the same order.
    positions = np.empty(len(other_ids), np.int32)
    positions[np.argsort(peers, kind="stable")] = np.arange(len(other_ids))
    order = np.lexsort((column("other"), column("id")))
    vector_rows = positions[np.searchsorted(other_ids, column("other"))][order]
    cells = _pack_cells(column("id")[order], vector_rows, column("mean_rating")[order])
    return cells, np.append(0, np.cumsum(np.bincount(peers)))


def _build_outgoing_routes(rows: pa.Table, ids: np.ndarray) -> Block:
    """Build the vector-to-peer routing table, along with the cells to pre-aggregate for the peers' hot ids."""
    regular, hot = (
        partial(_filter_column, rows, mask)
        for mask in (pc.invert(rows["for_peer"]), rows["for_peer"])
    )
    routes = np.sort(
        regular("peer").astype(np.int64) * len(ids)
        + np.searchsorted(ids, regular("id"))
    )
    peers, vector_rows = np.divmod(routes[np.diff(routes, prepend=-1) > 0], len(ids))
    order = np.argsort(hot("other"), kind="stable")
    hot_cells = _pack_cells(
        hot("other")[order],
        np.searchsorted(ids, hot("id"))[order],
        hot("mean_rating")[order],
    )
    return Block(
        vector_peers=peers.astype(np.int32),
        vector_rows=vector_rows.astype(np.int32),
        cells=hot_cells,
        sum_peers=hot("peer")[order][hot_cells.starts],
    )


def _filter_column(rows: pa.Table, wanted: pa.ChunkedArray, name: str) -> np.ndarray:
    """Filter one column by the ``wanted`` mask. Filtering or sorting the whole table would hold several copies."""
    batches = pa.table([rows[name], wanted], ["values", "wanted"]).to_batches(
        _CELLS_AT_ONCE
    )
    values = np.empty(pc.sum(wanted).as_py(), rows[name].type.to_pandas_dtype())
    offset = 0
    for batch in batches:
        chunk = batch["values"].filter(batch["wanted"]).to_numpy()
        values[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    return values


def _pack_cells(
    row_ids: np.ndarray, vector_rows: np.ndarray, ratings: np.ndarray
) -> Block:
    ids, starts = np.unique(row_ids, return_index=True)
    return Block(ids=ids, starts=starts, vector_rows=vector_rows, ratings=ratings)


def _with_vectors(block: Block, vectors: np.ndarray, **metadata: object) -> Block:
    return Block(
        number=block.number,
        ids=block.ids,
        owed=block.owed,
        vectors=vectors.astype(np.float32),
        **metadata,
    )


def _iter_chunk_sums(
    cell_sums: CellSums, cells: Block, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and their sums in chunks with a bounded number of ids and cells."""
    chunk_ids = (
        np.arange(len(cells.ids)) // _IDS_AT_ONCE + cells.starts // _CELLS_AT_ONCE
    )
    bounds = np.append(cells.starts, len(cells.ratings))
    for start, end in pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(chunk_ids)]
    ):
        cell_slice = slice(bounds[start], bounds[end])
        gathered = vectors.take(cells.vector_rows[cell_slice], axis=0).astype(
            np.float64
        )
        yield cells.ids[start:end], cell_sums(
            gathered, cells.ratings[cell_slice], bounds[start:end] - bounds[start]
        )


def _messages(
    cell_sums: CellSums, told: int, block: Block
) -> Iterator[tuple[int, tuple]]:
    """Yield each peer's vectors, the block's Gram matrix for the first ``told`` peers, and partial sums for hot ids."""
    routes = block.owed
    gram_matrix = gram(block.vectors.astype(np.float64))
    peers, starts = np.unique(routes.vector_peers, return_index=True)
    for peer, rows in zip(
        peers.tolist(), np.split(routes.vector_rows, starts)[1:], strict=True
    ):
        for offset in range(0, len(rows), _VECTORS_PER_MESSAGE):
            yield peer, (
                "vectors",
                (block.number, offset),
                block.vectors[rows[offset : offset + _VECTORS_PER_MESSAGE]],
            )
    for peer in range(told):
        yield peer, ("products", block.number, gram_matrix)
    chunks = (
        zip(*chunk, strict=True)
        for chunk in _iter_chunk_sums(cell_sums, routes.cells, block.vectors)
    )
    for peer, (hot_id, sums) in zip(
        routes.sum_peers.tolist(), chain.from_iterable(chunks), strict=True
    ):
        yield peer, ("sums", hot_id, sums)


def _fit_block(
    cell_sums: CellSums,
    solve: Solver,
    measure: MetricFunction | None,
    products: np.ndarray,
    layout: Block,
    messages: Iterator,
) -> Block:
    other_vectors, hot_sums = None, {}
    for message_type, key, values in messages:
        if message_type == "vectors":
            if other_vectors is None:
                other_vectors = np.empty(
                    (layout.arriving[-1], values.shape[1]), np.float32
                )
            peer, offset = key
            other_vectors[layout.arriving[peer] + offset :][: len(values)] = values
        elif message_type == "products":
            products = products + values
        else:
            hot_sums[key] = hot_sums.get(key, 0) + values

    def iter_sums() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if other_vectors is not None:
            yield from _iter_chunk_sums(cell_sums, layout.cells, other_vectors)
        if hot_sums:
            yield np.array(list(hot_sums)), np.vstack(list(hot_sums.values()))

    vectors, metric_total = None, 0.0
    for ids, sums in iter_sums():
        solved = solve(products, sums).astype(np.float32)
        if vectors is None:
            vectors = np.empty((len(layout.ids), solved.shape[1]), np.float32)
        vectors[np.searchsorted(layout.ids, ids)] = solved
        metric_total += measure(sums, solved) if measure else 0.0
    return _with_vectors(layout, vectors, measure=metric_total, fitted_to=products)
