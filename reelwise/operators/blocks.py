"""Row groups cached as NumPy arrays, for iterative training that scans the same rows hundreds of times.

This is the only module that uses RDDs. Each pass runs imperative code on whole blocks, followed by a tree
reduction or a shuffle of arrays. DataFrames would repeat query planning and Arrow conversion on every pass.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, GroupedData, SparkSession

from reelwise.sources import filesystem
from reelwise.sources.workspace import get_shared_folder

Block = SimpleNamespace

# Approximate maximum number of partial results merged in one step of a tree reduction.
_FAN_IN = 16
# Checkpoint after this many transformations to bound the cost of recomputing a lost block.
_MAX_LINEAGE_DEPTH = 20
# Blocks created just before the latest checkpoint still depend on the previous checkpoint.
_RETAINED_CHECKPOINTS = 2
_MAX_SCANNED_OBJECTS = 15_000


class Blocks:
    """An RDD of array blocks, cached on the first pass. Lost blocks are recomputed from the last checkpoint.

    If ``blocks`` is a union of ``parts``, the parts are cached instead of the union.
    """

    def __init__(
        self,
        blocks: RDD,
        lineage_depth: int = 0,
        messages: RDD | None = None,
        parts: Sequence[RDD] = (),
    ):
        self._blocks = blocks
        self._messages = messages
        self._parts = parts or [blocks]
        self._outdated: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._lineage = lineage_depth % _MAX_LINEAGE_DEPTH
        if lineage_depth == _MAX_LINEAGE_DEPTH:
            self._cached().checkpoint()
            self._checkpoints.append(blocks)

    @classmethod
    def pack(
        cls, groups: GroupedData, to_block: Callable[[pa.Table], Block]
    ) -> "Blocks":
        """Convert each group to a block. The caller must size the groups to fit in a task's memory."""
        return cls(_groups_to_block_rdd(groups, to_block))

    @classmethod
    def pack_in_waves(
        cls, waves: Sequence[GroupedData], to_block: Callable[[pa.Table], Block]
    ) -> "Blocks":
        """``pack`` each wave sequentially, so only one wave's shuffle files are on disk at a time."""
        if len(waves) == 1:
            return cls.pack(waves[0], to_block)
        return _materialize_in_waves(
            _groups_to_block_rdd(groups, to_block) for groups in waves
        )

    def total(self, summarize: Callable[[Block], object]):
        """Sum ``summarize`` over all blocks. It may return a number, an array, or nested lists and tuples of them."""
        depth = max(1, math.ceil(math.log(self._blocks.getNumPartitions(), _FAN_IN)))
        result = (
            self._cached().map(partial(_run_step, summarize)).treeReduce(add, depth)
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        self._checkpoints = [rdd for rdd in self._checkpoints if rdd.isCheckpointed()]
        while len(self._checkpoints) > _RETAINED_CHECKPOINTS:
            _delete_checkpoint(self._checkpoints.pop(0))
        return result

    def drop_messages(self) -> None:
        """Delete the upstream message shuffle files. Call only after a pass has cached these blocks."""
        if self._messages is not None:
            self._messages.cleanShuffleDependencies(blocking=True)
            self._messages = None

    def map(self, transform: Callable[[Block], Block]) -> "Blocks":
        """Return new blocks by applying ``transform`` to each block."""
        return Blocks(
            self._blocks.map(partial(_run_step, transform)), self._lineage + 1
        )

    def replacing(self, previous: "Blocks | None") -> "Blocks":
        """Mark ``previous`` to be unpersisted once the next pass has cached these blocks, and return ``self``."""
        if previous:
            self._outdated += [
                rdd for rdd in (*previous._parts, *previous._outdated) if rdd.is_cached
            ]
            self._checkpoints[:0] = previous._checkpoints
        return self

    def to_frame(
        self,
        spark: SparkSession,
        rows_of: Callable[[Block], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Return the rows of all blocks as a DataFrame."""

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(payload.as_buffer())
                for batch in batches
                for payload in batch["rows"]
            )

        serialized_rdd = self._blocks.map(lambda block: [pickle.dumps(rows_of(block))])
        return spark.createDataFrame(
            serialized_rdd, "rows binary", verifySchema=False
        ).mapInArrow(deserialize, schema)

    def release(self) -> None:
        """Unpersist the cached blocks."""
        for rdd in (*self._parts, *self._outdated):
            rdd.unpersist()

    def _cached(self) -> RDD:
        for part in self._parts:
            _cached(part)
        return self._blocks


class Stations:
    """Cached blocks with fixed partitioning that receive messages without being reshuffled.

    Each block has a unique ``number`` in ``range(numbers)``, which is its partition ID.
    """

    def __init__(
        self, groups: GroupedData, to_block: Callable[[pa.Table], Block], numbers: int
    ):
        self._numbers = numbers
        keyed_rdd = _groups_to_block_rdd(groups, to_block).keyBy(
            lambda block: block.number
        )
        self._stations = _cached(keyed_rdd.partitionBy(numbers, int))

    def settle(self) -> "Stations":
        """Materialize the cache, delete the upstream shuffle files and return ``self``."""
        _materialize_blocks(self._stations)
        return self

    def map(self, transform: Callable[[Block], Block]) -> Blocks:
        """Return new blocks by applying ``transform`` to each block."""
        return Blocks(self._stations.values().map(transform))

    def receive(
        self,
        senders: Blocks,
        build_messages: Callable[[Block], Iterable[tuple[int, tuple]]],
        combine: Callable[[Block, Iterator], Block],
        n_waves: int = 1,
    ) -> Blocks:
        """Combine each block with the messages keyed by its ``number``. Unmatched messages are dropped.

        Blocks are processed in ``n_waves`` sequential waves, so only one wave's shuffle files are on disk at a time.
        """

        def emit_messages(wave: int, sender: Block) -> Iterator[tuple]:
            return (
                pair
                for pair in _run_step(build_messages, sender)
                if pair[0] % n_waves == wave
            )

        def combine_partition(wave: int, pairs: Iterator[tuple]) -> Iterator[Block]:
            for partition_id, value in pairs:
                if isinstance(value, Block) and partition_id % n_waves == wave:
                    yield _run_step(combine, value, (message for _, message in pairs))

        def build_wave(wave: int) -> tuple[RDD, RDD]:
            messages = senders._blocks.flatMap(
                partial(emit_messages, wave)
            ).partitionBy(self._numbers, int)
            # A union of co-partitioned RDDs concatenates matching partitions, so each block precedes its messages.
            return (
                self._stations.union(messages).mapPartitions(
                    partial(combine_partition, wave)
                ),
                messages,
            )

        if n_waves == 1:
            blocks, messages = build_wave(0)
            return Blocks(blocks, senders._lineage + 1, messages)
        return _materialize_in_waves(
            (build_wave(wave)[0] for wave in range(n_waves)), senders._lineage + 1
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._stations.unpersist()


def _cached(blocks: RDD) -> RDD:
    return blocks if blocks.is_cached else blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _materialize_blocks(blocks: RDD) -> RDD:
    _cached(blocks).count()
    blocks.cleanShuffleDependencies(blocking=True)
    return blocks


def _materialize_in_waves(waves: Iterable[RDD], lineage_depth: int = 0) -> Blocks:
    parts = [_materialize_blocks(wave) for wave in waves]
    return Blocks(parts[0].context.union(parts), lineage_depth, parts=parts)


def _delete_checkpoint(blocks: RDD) -> None:
    fs, path = filesystem.resolve_hadoop_path(
        SparkSession.active(), blocks.getCheckpointFile()
    )
    fs.delete(path, True)


def _groups_to_block_rdd(
    groups: GroupedData, to_block: Callable[[pa.Table], Block]
) -> RDD:
    serialized_df = groups.applyInArrow(
        lambda rows: pa.table({"block": [pickle.dumps(to_block(rows))]}), "block binary"
    )
    get_shared_folder(serialized_df.sparkSession)
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _run_step[T](step: Callable[..., T], *arguments: object) -> T:
    # Reused workers run GC after every task. Freeze tracked objects, because scanning all loaded modules
    # would take longer than a small pass.
    if len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.freeze()
    return step(*arguments)


def add(left, right):
    """Add two partial aggregates of the same shape element-wise."""
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right
