"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Documents are searched in their existing partitions. The benchmark is broadcast in bounded chunks, one scan per chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.tasks import (
    list_column,
    map_texts,
    counts_to_offsets,
    cache_per_worker,
    concat_ranges,
    struct_column,
)
from reelwise.llm.words import Words, byte_class
from reelwise.llm.wu_manber import WuManber
from reelwise.operators.ordering import with_running_totals
from reelwise.operators.skew import lookup
from reelwise.sources.workspace import store

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 4 << 20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_SLICE_BYTES = 1 << 20


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each document, replacing any columns with these names.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The search patterns are
    all n-grams of ``window`` words in a benchmark ``text``; a shorter item is matched in full.
    ``hit_words`` holds the zero-based positions of the document's words covered by a match, and ``item_ids`` holds
    the sorted distinct ``item_id`` values of the matched items, as strings.

    A null text has no words. Duplicate documents produce duplicate rows, while duplicate items count once. An item
    with a null id contributes to ``hit_words`` but not ``item_ids``. At most ``chunk_bytes`` of items, plus one
    item, are broadcast at a time; the chunk size does not affect the result.
    """
    overlaps = _compute_overlaps(docs, benchmark, window, chunk_bytes)
    new_columns = {
        name: F.col("overlap")[name] for name in ("n_words", "hit_words", "item_ids")
    }
    row = reduce(
        lambda acc, name: acc.withField(name, new_columns[name]),
        new_columns,
        F.col("row"),
    )
    return overlaps.select(row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, in which ``find_benchmark_overlap`` finds no match."""
    overlaps = _compute_overlaps(docs, benchmark, window, chunk_bytes)
    return overlaps.filter(F.size("overlap.hit_words") == 0).select("row.*")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, chunk_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``overlap``.

    Only hits from chunks after the first are materialised, keyed by text digest.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    first_chunk, *extra_chunks = _split_benchmark(benchmark, chunk_bytes)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    )
    if not extra_chunks:
        return rows.select("row", _overlap_column(first_chunk, window))

    def find_hits(chunk: DataFrame) -> DataFrame:
        chunk_overlaps = rows.select(
            "digest", F.inline(F.array(_overlap_column(chunk, window)))
        )
        return store(
            chunk_overlaps.filter(F.size("hit_words") > 0).distinct(), "benchmark-hits"
        )

    array_cols = "hit_words", "item_ids"
    by_digest = reduce(DataFrame.unionByName, map(find_hits, extra_chunks)).groupBy(
        "digest"
    )
    extra_hits = store(
        by_digest.agg(*(F.flatten(F.collect_list(c)).alias(c) for c in array_cols)),
        "benchmark-hits",
    )
    merged_cols = (
        F.sort_array(F.array_union(f"overlap.{c}", F.coalesce(c, F.array()))).alias(c)
        for c in array_cols
    )
    overlaps = lookup(rows, extra_hits, ["digest"]).select(
        "*", _overlap_column(first_chunk, window)
    )
    return overlaps.select(
        "row", F.struct("overlap.n_words", *merged_cols).alias("overlap")
    )


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    size = F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= chunk_bytes:
        return [items]
    cumulative = with_running_totals(
        items.distinct(), [], ["item_id", "text"], {"bytes": size}
    )
    chunked = store(
        cumulative.withColumn(
            "portion", F.floor((F.col("bytes") - size) / chunk_bytes)
        ),
        "benchmark",
    )
    chunk_ids = sorted(
        row.portion for row in chunked.select("portion").distinct().collect()
    )
    return [
        chunked.filter(F.col("portion") == chunk_id).select(*items.columns)
        for chunk_id in chunk_ids
    ]


def _overlap_column(chunk: DataFrame, window: int) -> Column:
    get_index = cache_per_worker(
        chunk.sparkSession, _BenchmarkIndex, chunk.toArrow(), window
    )
    return map_texts(
        F.col("row.text"),
        lambda texts: get_index().overlap(texts),
        _OVERLAP_SCHEMA,
        _SLICE_BYTES,
    ).alias("overlap")


class _BenchmarkIndex:
    """Search index over the distinct n-grams of a benchmark chunk.

    Each pattern length has its own Wu-Manber tables, so a short item does not reduce the shifts for all patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].drop_null().unique().sort()
        id_codes = pc.index_in(items["item_id"], self.ids).fill_null(-1).to_numpy()
        words = Words.split(items["text"], _WORD_BYTES)
        hashes = words.hashes()
        word_codes = (
            words.spelled(np.arange(len(hashes))).dictionary_encode().indices.to_numpy()
        )
        lengths = np.minimum(words.counts, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.firsts[item_rows], words.counts[item_rows] - length + 1
            )
            ngrams = (
                np.lib.stride_tricks.sliding_window_view(word_codes, length)[starts]
                .view(f"V{4 * length}")
                .ravel()
            )
            _, unique_indices, patterns = np.unique(
                ngrams, return_index=True, return_inverse=True
            )
            item_codes = id_codes[words.text_of(starts)]
            patterns, item_codes = _distinct_pairs(
                patterns[item_codes >= 0], item_codes[item_codes >= 0]
            )
            item_offsets = counts_to_offsets(
                np.bincount(patterns, minlength=len(unique_indices))
            )
            self.searches.append(
                (
                    WuManber(words, hashes, starts[unique_indices], length),
                    item_offsets,
                    item_codes,
                )
            )

    def overlap(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.split(texts, _WORD_BYTES)
        empty = (np.zeros(0, np.int64),) * 3
        hit_words, text_indices, item_codes = map(
            np.concatenate, zip(empty, *self._occurrences(words), strict=True)
        )
        hit_words = np.unique(hit_words)
        hit_texts = words.text_of(hit_words)
        text_indices, item_codes = _distinct_pairs(text_indices, item_codes)
        positions = (hit_words - words.firsts[hit_texts]).astype(np.int32)
        return struct_column(
            n_words=words.counts,
            hit_words=list_column(
                positions, np.bincount(hit_texts, minlength=len(texts))
            ),
            item_ids=list_column(
                self.ids.take(item_codes),
                np.bincount(text_indices, minlength=len(texts)),
            ),
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each pattern length, yield the matched word indices and parallel arrays of (text, item) matches."""
        hashes = words.hashes()
        for matcher, item_offsets, item_codes in self.searches:
            starts, patterns = matcher.search(words, hashes)
            text_indices, patterns = _distinct_pairs(words.text_of(starts), patterns)
            counts = item_offsets[patterns + 1] - item_offsets[patterns]
            hit_words = (starts[:, None] + np.arange(matcher.length)).ravel()
            yield hit_words, np.repeat(text_indices, counts), item_codes[
                concat_ranges(item_offsets[patterns], counts)
            ]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel arrays of 31-bit integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
