"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelwise.functions.hashing import GOLDEN_GAMMA, mix64
from reelwise.llm.tasks import counts_to_offsets, concat_ranges


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine ``length`` consecutive hashes into one n-gram hash for each index in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = (combined ^ (combined >> np.uint64(29))) * GOLDEN_GAMMA + hashes[
            offset:
        ][starts]
    return mix64(combined)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps the bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, concatenated into one buffer with ASCII letters lowercased."""

    data: bytes
    edges: np.ndarray
    """Interleaved start and end offsets of each word in ``data``."""
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Tokenize texts into maximal runs of ``word_bytes``, a ``byte_class`` table that must exclude the space."""
        raw_texts = texts.to_pylist()
        data = b" ".join([b"", *raw_texts, b" " * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in raw_texts]) + 1
        return cls(data, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        if not len(word_indices):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        return words_and_separators.take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        starts, ends = self.edges[::2], self.edges[1::2]
        chunk_counts = (ends - starts + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining_bytes = np.repeat(ends - starts, chunk_counts) - chunk_offsets
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        chunks = (
            uint64_windows[np.repeat(starts, chunk_counts) + chunk_offsets]
            << excess_bits
        )
        prefix_sums = np.cumsum(
            mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
