"""Read WARC archives in parallel byte ranges, validating record boundaries by following the chain of offsets.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each range therefore
emits every well-formed candidate with its successor's offset, and only records reachable from offset 0 are read.
The chain is resolved by pointer jumping, first within each range and then across ranges using joins.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.llm.warc_files import RECORD_END, Record, open_range
from reelwise.operators.skew import force_repartition
from reelwise.sources.workspace import discard, store

RANGE_BYTES = 4 << 20
UNREADABLE = "unreadable"

# A compressed range can expand 1000x, so output batches are bounded by decompressed size.
_BATCH_BYTES = 8 << 20
_CANDIDATE_SCHEMA = (
    "path string, length bigint, offset bigint, successor bigint, exit bigint"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files under a folder."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "length")


def read_warc(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read records from the files listed in ``archives`` (``path``, ``length``) on any Arrow-supported filesystem.

    Each row has ``path``, ``offset``, ``stored_bytes``, ``record_type``, the header ``fields`` keyed by lowercase
    name, and ``payload``. For HTTP messages, the headers are split out into ``http_head``. If a file's record chain
    breaks, a single ``unreadable`` row covers the rest of the file. Empty files yield no records, duplicate listings
    are read once, and listings with a null path or length are skipped. ``range_bytes`` does not affect the result.
    """
    files = archives.select("path", "length").dropna().filter("length > 0").distinct()
    entries = _find_range_entry_offsets(
        files, candidate_records(files, range_bytes), range_bytes
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from _batch_records(_read_range(**entry, range_bytes=range_bytes))

    return force_repartition(entries, "path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def candidate_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Find each candidate record's ``offset`` and ``successor``, and its chain's ``exit`` offset from the range."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, length, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_range(path, start, min(start + range_bytes, length)) as reader:
                records = (
                    (offset, reader.record_at(offset, with_block=False))
                    for offset in reader.magic_offsets()
                )
                links = [
                    (offset, record.successor) for offset, record in records if record
                ]
            offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
            link_columns = {
                "offset": offsets,
                "successor": successors,
                "exit": _chain_ends(offsets, successors),
            }
            file_columns = {
                "path": pa.repeat(path, len(links)),
                "length": pa.repeat(length, len(links)),
            }
            yield pa.record_batch(file_columns | link_columns)

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    return force_repartition(
        files.select("path", "length", starts.alias("start")), "path", "start"
    ).mapInArrow(scan_partition, _CANDIDATE_SCHEMA)


def _chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each offset's successor chain to the first offset not in ``offsets``, which must be sorted."""
    ends = successors
    while True:
        next_indices = np.minimum(np.searchsorted(offsets, ends), len(offsets) - 1)
        has_next = offsets[next_indices] == ends
        if not has_next.any():
            return ends
        ends = np.where(has_next, ends[next_indices], ends)


def _find_range_entry_offsets(
    files: DataFrame, candidates: DataFrame, range_bytes: int
) -> DataFrame:
    """Find the first ``offset`` in each range that is reachable from the start of its file.

    After n iterations, the first 2 ** n entry offsets are resolved and every pointer spans 2 ** n ranges.
    """
    keys = ["path", "length", "offset"]
    starts = files.withColumn("offset", F.lit(0).cast("bigint"))
    exits_range = F.floor(F.col("exit") / range_bytes) > F.floor(
        F.col("offset") / range_bytes
    )
    exit_links = store(
        candidates.filter(exits_range & (F.col("exit") < F.col("length"))).select(
            *keys, "exit"
        ),
        "links",
    )

    def select_targets(links: DataFrame) -> DataFrame:
        return links.select("path", "length", F.col("exit").alias("offset"))

    visited = starts.select("*", F.lit(None).cast("bigint").alias("exit"))
    pointers = exit_links.join(
        select_targets(exit_links).union(starts).distinct(), keys, "left_semi"
    )
    previous_state = exit_links
    while True:
        frontier = select_targets(pointers.join(visited, keys, "left_semi"))
        next_hops = pointers.toDF("path", "length", "exit", "beyond")
        doubled = pointers.join(next_hops, ["path", "length", "exit"]).select(
            *keys, "beyond"
        )
        state = store(
            visited.unionByName(frontier, allowMissingColumns=True)
            .union(doubled)
            .hint("rebalance"),
            "links",
        )
        discard(previous_state)
        previous_state = state
        visited = state.filter("exit is null")
        pointers = state.filter("exit is not null")
        if pointers.filter("offset = 0").isEmpty():
            return visited.select(*keys)


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, flushing once the total payload size reaches ``_BATCH_BYTES``."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record["payload"] or b"")) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


def _read_range(
    path: str, length: int, offset: int, range_bytes: int
) -> Iterator[dict]:
    """Yield the records from a validated offset to the end of its range."""
    end = min((offset // range_bytes + 1) * range_bytes, length)
    with open_range(path, offset, end) as reader:
        while offset < end:
            record = reader.record_at(offset, with_block=True) or Record(
                {"warc-type": UNREADABLE}, None, length
            )
            http_head, payload = None, record.block
            if record.fields.get("content-type", "").startswith("application/http"):
                http_head, _, payload = record.block.partition(RECORD_END)
            yield {
                "path": path,
                "offset": offset,
                "stored_bytes": record.successor - offset,
                "record_type": record.fields.get("warc-type"),
                "fields": list(record.fields.items()),
                "http_head": http_head and http_head.decode(errors="replace"),
                "payload": payload,
            }
            offset = record.successor
