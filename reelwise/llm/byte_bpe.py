"""Byte-level BPE encoding and decoding, using overlapping chunks for long texts.

Long texts are split into overlapping chunks and pre-tokenized in parallel. The split pattern has no lookbehind,
so once two adjacent chunks agree on a boundary they agree on all later ones. The chunks are merged at that
boundary and the pre-tokens are then encoded. Texts that fit in one chunk are encoded without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from reelwise.llm.bpe_vocabulary import Vocabulary, build_placeholder_table, read_ranks
from reelwise.llm.tasks import (
    decoded,
    list_column,
    map_texts,
    counts_to_offsets,
    cache_per_worker,
    slices,
)
from reelwise.operators.skew import explode_range, force_repartition

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Chunking can add spurious boundaries only this close to a chunk edge: the longest fixed match, such as 'll.
_BOUNDARY_MARGIN = 3
_SLICE_BYTES = 2 << 20
_OUTPUTS = {
    "token_ids": ArrayType(IntegerType()),
    "packed_ids": BinaryType(),
    "decoded": BinaryType(),
}


class ByteBpe:
    """A tokenizer backed by a ``.tiktoken`` rank file, which only the driver needs to read.

    The ids match tiktoken's without special tokens, regardless of ``chunk_chars`` and ``overlap_chars``.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        chunk_chars: int = 1 << 15,
        overlap_chars: int = 256,
    ):
        if not _BOUNDARY_MARGIN < overlap_chars <= chunk_chars:
            raise ValueError(
                f"The overlap must exceed {_BOUNDARY_MARGIN} characters and be no longer than a chunk."
            )
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self._vocabulary = cache_per_worker(
            spark, Vocabulary, read_ranks(ranks_path), build_placeholder_table()
        )

    def encode(
        self, docs: DataFrame, outputs: Sequence[str] = ("token_ids",)
    ) -> DataFrame:
        """Encode each row's full ``text`` and return ``doc_id`` with the ``outputs``. Other columns are ignored.

        ``token_ids`` is an array and ``packed_ids`` holds the same ids as little-endian 32-bit integers. ``decoded``
        matches the result of ``decode`` but avoids the second Python worker per task that calling it would need.

        Null texts produce no tokens, and malformed UTF-8 is read as the replacement character. ``doc_id`` may be null
        or duplicated; duplicate rows are preserved.
        """
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        is_long = F.octet_length("text") > self.chunk_chars + self.overlap_chars
        fields = [StructField(name, _OUTPUTS[name]) for name in outputs]
        short_encoded = self._encode_whole(texts.filter(~is_long), fields)
        return short_encoded.unionByName(
            self._encode_chunked(texts.filter(is_long), fields)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to raw bytes, since a character may span tokens. Return null if any id is null or unknown."""
        vocabulary = self._vocabulary

        def join_tokens(id_lists: pa.Array) -> pa.Array:
            parts = slices(id_lists, pc.list_value_length(id_lists), _SLICE_BYTES)
            return pa.concat_arrays([vocabulary().decode(part) for part in parts])

        return F.arrow_udf(join_tokens, "binary")(token_ids)

    def _encode_whole(self, docs: DataFrame, fields: list[StructField]) -> DataFrame:
        vocabulary = self._vocabulary

        # Use mapInArrow because a scalar UDF would be inlined and re-evaluated for every expression on the ids.
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(
                    batch, pc.binary_length(batch["text"]), _SLICE_BYTES
                ):
                    texts = decoded(part["text"].cast(pa.large_binary()))
                    ids = vocabulary().encode(
                        texts, list(map(vocabulary().pre_token_lengths, texts))
                    )
                    yield _with_outputs(
                        part.select(["doc_id"]), ids, fields, vocabulary()
                    )

        return docs.mapInArrow(
            encode_batches, StructType([docs.schema["doc_id"], *fields])
        )

    def _encode_chunked(self, docs: DataFrame, fields: list[StructField]) -> DataFrame:
        vocabulary = self._vocabulary
        stride = self.chunk_chars

        def pre_tokenize(chunks: pa.Array) -> pa.Array:
            lengths = list(map(vocabulary().pre_token_lengths, decoded(chunks)))
            return list_column(np.concatenate(lengths), list(map(len, lengths)))

        def merge_and_encode(group: pa.Table) -> pa.Table:
            chunks = group.sort_by("number")
            text = "".join(chunk[:stride] for chunk in chunks["chunk"].to_pylist())
            bounds = [
                counts_to_offsets(row.values.to_numpy()) + i * stride
                for i, row in enumerate(chunks["lengths"])
            ]
            ids = vocabulary().encode(
                [text],
                [
                    np.diff(
                        merge_chunk_boundaries(
                            text, bounds, vocabulary().pre_token_lengths
                        )
                    )
                ],
            )
            return _with_outputs(
                chunks.select(["doc_id", "count"])[:1], ids, fields, vocabulary()
            )

        chunks = (
            self._chunks(docs).groupBy("doc_id", "digest", "number", "chunk").count()
        )
        pre_tokenized = chunks.withColumn(
            "lengths",
            map_texts(F.col("chunk"), pre_tokenize, "array<int>", _SLICE_BYTES),
        )
        schema = StructType([chunks.schema["doc_id"], chunks.schema["count"], *fields])
        encoded = (
            force_repartition(pre_tokenized, "doc_id", "digest")
            .groupBy("doc_id", "digest")
            .applyInArrow(merge_and_encode, schema)
        )
        return encoded.withColumn("copy", explode_range(F.col("count"))).drop(
            "count", "copy"
        )

    def _chunks(self, docs: DataFrame) -> DataFrame:
        """Split texts into numbered chunks. A digest, stable across retries, distinguishes texts that share an id."""
        segments = F.regexp_extract_all(
            F.make_valid_utf8("text"), F.lit(f"(?s).{{1,{self.chunk_chars}}}+"), 0
        )

        def add_overlap(segment: Column, index: Column) -> Column:
            return F.concat_ws(
                "",
                segment,
                F.substring(F.get("cores", index + 1), 1, self.overlap_chars),
            )

        segmented = docs.select(
            "doc_id", F.sha2("text", 256).alias("digest"), segments.alias("cores")
        )
        return segmented.select(
            "doc_id",
            "digest",
            F.posexplode(F.transform("cores", add_overlap)).alias("number", "chunk"),
        )


def _with_outputs[T: (pa.Table, pa.RecordBatch)](
    batch: T, ids: pa.Array, fields: list, vocabulary: Vocabulary
) -> T:
    converters = {
        "token_ids": lambda x: x,
        "packed_ids": _pack_token_ids,
        "decoded": vocabulary.decode,
    }
    for field in fields:
        batch = batch.append_column(field.name, converters[field.name](ids))
    return batch


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )


def merge_chunk_boundaries(
    text: str,
    chunk_bounds: Sequence[np.ndarray],
    pre_token_lengths: Callable[[str], np.ndarray],
) -> np.ndarray:
    """Merge the pre-token boundaries of overlapping chunks into those of the full text, including its start and end.

    Each chunk is used from the first boundary it shares with the preceding chunks. If a pre-token spans the entire
    overlap there is none, so the text is re-split from the last confirmed boundary until a shared one is reached.
    """
    finalized, current = [], np.zeros(1, np.int64)
    for bounds in chunk_bounds:
        end = bounds[-1]
        safe_end = end if end == len(text) else end - _BOUNDARY_MARGIN
        candidates = bounds[bounds <= safe_end]
        if not len(np.intersect1d(current, candidates)):
            if end < len(text) and candidates[-1] <= bounds[0] + _BOUNDARY_MARGIN:
                continue
            recomputed = current[-1] + np.cumsum(
                pre_token_lengths(text[current[-1] : end])
            )
            current = np.append(current, recomputed[recomputed <= safe_end])
        merge_point = np.intersect1d(current, candidates)[0]
        finalized.append(current[current < merge_point])
        current = candidates[candidates >= merge_point]
    return np.concatenate([*finalized, current])
