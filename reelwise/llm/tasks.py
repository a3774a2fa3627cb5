"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    ``args`` is broadcast, so the caller must bound its size and pass only plain values and arrays.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, producing one value of ``return_type`` per text.

    ``func`` receives whole texts as UTF-8 bytes, with nulls as empty, in chunks of about ``slice_bytes``. Its memory
    use therefore scales with that limit or the longest text, regardless of Spark's batch size.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slices(texts, pc.binary_length(texts), slice_bytes)
        return pa.concat_arrays(
            [func(chunk.cast(pa.large_binary()).fill_null(b"")) for chunk in chunks]
        )

    return F.arrow_udf(process_batch, return_type)(text.cast("string"))


def slices[T: (pa.Array, pa.ChunkedArray, pa.RecordBatch)](
    values: T, sizes: pa.Array, limit: int
) -> Iterator[T]:
    """Split ``values`` into contiguous chunks whose total size, excluding the first value, is below ``limit``."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to Python strings, using the replacement character for malformed bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``. Empty segments sum to 0."""
    sums = np.zeros(len(counts), values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, counts_to_offsets(counts)[:-1][non_empty])
    return sums


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and per-list ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_column(**fields: object) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
