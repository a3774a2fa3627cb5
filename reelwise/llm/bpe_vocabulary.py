"""Executor-side byte-level BPE: pre-tokenization, encoding and decoding."""

import base64
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from reelwise.llm.bpe_merges import PairTable, merge_by_rank
from reelwise.llm.tasks import list_column, counts_to_offsets, segment_sums

# The split pattern of the rank files, 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+,
# adapted to text whose non-ASCII characters are replaced with ASCII placeholders of the same character class.
_SPLIT = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
_ASCII_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
# Pre-tokens up to this many bytes use the vectorized merge, whose cost is quadratic in their length.
_SHORT_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    with open(path, "rb") as file:
        lines = (line.rstrip(b"\r\n").rpartition(b" ") for line in file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    return ranks


def build_placeholder_table() -> np.ndarray:
    """Build a lookup table from each code point to its ASCII placeholder.

    Regex engines support different Unicode versions, so character classes are resolved with tiktoken's own engine.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    non_ascii = code_points[128:].tobytes().decode("utf-32-le", errors="ignore")
    table = np.where(code_points < 128, code_points, ord("#")).astype(np.uint8)
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, placeholder in _ASCII_PLACEHOLDERS.items():
        matcher = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        matched = bytes(matcher.encode_ordinary(non_ascii)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = ord(placeholder)
    return table


class Vocabulary:
    """A BPE vocabulary that pre-tokenizes, encodes and decodes text."""

    def __init__(self, ranks: dict[bytes, int], placeholders: np.ndarray):
        self.ranks, self.stand_ins = ranks, placeholders
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )
        self.pairs = PairTable(ranks)

    def pre_token_lengths(self, text: str) -> np.ndarray:
        """Return the length in characters of each pre-token in ``text``."""
        pieces = _SPLIT.findall(
            self.stand_ins.take(
                np.frombuffer(text.encode("utf-32-le"), "<u4")
            ).tobytes()
        )
        return np.fromiter(map(len, pieces), np.int32, len(pieces))

    def encode(self, texts: list[str], pre_token_lengths: list[np.ndarray]) -> pa.Array:
        """Encode texts using the given pre-token lengths. Each distinct pre-token is looked up or merged once."""
        data = "".join(texts).encode()
        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        offsets = char_offsets[counts_to_offsets(np.concatenate(pre_token_lengths))]
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        piece_ids = self._piece_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = counts_to_offsets(
            [len(lengths) for lengths in pre_token_lengths]
        )
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(text_offsets), piece_ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        tokens = self.tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            list_column(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token by direct vocabulary lookup, falling back to BPE merges."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = counts_to_offsets(lengths)[:-1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        use_batch_merge = (vocab_ids < 0) & (lengths <= _SHORT_BYTES)
        ids = self.pairs.merge(data, starts[use_batch_merge], lengths[use_batch_merge])
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        for i in np.flatnonzero((vocab_ids < 0) & ~use_batch_merge):
            merged = merge_by_rank(pieces[i].as_py(), self.ranks)
            ids[starts[i] :][: len(merged)] = merged
        return list_column(
            ids[ids >= 0], segment_sums((ids >= 0).astype(np.int32), lengths)
        )
