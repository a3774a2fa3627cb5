"""Count tokens under a unigram model, memoizing the Viterbi forward pass in a trie.

The best segmentation of a word's prefix does not depend on the rest of the word. Each task therefore inserts its
distinct pre-tokens into a trie, computes a forward score once per node, and reads each pre-token's count from its
terminal node. Counts are summed per document within its partition, without a shuffle or materializing token ids.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelwise.llm.tasks import (
    decoded,
    map_texts,
    cache_per_worker,
    segment_sums,
    struct_column,
)

PIECES_FILE = "piece_bpe_32k.model"

# As in SentencePiece, an out-of-vocabulary character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_SLICE_BYTES = 8 << 20
_COUNTS_SCHEMA = "n_pre_tokens bigint, n_tokens bigint, log_prob double"


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece of a SentencePiece model, replacing word markers with spaces.

    Unigram scores are returned unchanged. BPE scores are only integer ranks, so they are converted to
    log-probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], trie_nodes: int = 1 << 20
) -> DataFrame:
    """Add or replace the columns ``n_pre_tokens``, ``n_tokens`` and ``log_prob``, computed over each full ``text``.

    A space is prepended to the text, and a pre-token starts at every space and line feed. Each pre-token is segmented
    into its most probable pieces, with ties going to the longer final piece. An out-of-vocabulary character falls
    back to one token per UTF-8 byte. Null or empty text has no tokens, and duplicate rows give duplicate results.
    The trie is reset once it exceeds ``trie_nodes`` nodes, which bounds memory without affecting the result.
    """
    get_trie = cache_per_worker(
        docs.sparkSession, ForwardTrie, dict(piece_scores), trie_nodes
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        delimited = pc.if_else(
            pc.equal(texts, b""), None, pc.replace_substring(texts, b"\n", b" \n")
        )
        words = pc.split_pattern(delimited, b" ")
        encoded = pc.list_flatten(words).dictionary_encode()
        insert = get_trie().insert
        word_stats = [
            insert(word if word[:1] == "\n" else " " + word)
            for word in decoded(encoded.dictionary)
        ]
        token_counts, scores = np.array(word_stats, np.float64).reshape(-1, 2).T
        lengths = pc.list_value_length(words).fill_null(0).to_numpy()
        word_indices = encoded.indices.to_numpy()
        return struct_column(
            n_pre_tokens=lengths.astype(np.int64),
            n_tokens=segment_sums(token_counts.astype(np.int64)[word_indices], lengths),
            log_prob=segment_sums(scores[word_indices], lengths),
        )

    counts = map_texts(F.col("text"), count_batch, _COUNTS_SCHEMA, _SLICE_BYTES)
    return docs.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens", "log_prob")}
    )


class ForwardTrie:
    """A trie whose nodes store the score and token count of the best segmentation of their prefix."""

    def __init__(self, piece_scores: dict[str, float], max_nodes: int):
        # Index every suffix of every piece, so the backward scan can stop at the first lookup miss.
        self.endings = {
            piece[i:]: -math.inf for piece in piece_scores for i in range(1, len(piece))
        } | piece_scores
        self.unknown = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.max_nodes = max_nodes
        self._reset()

    def _reset(self) -> None:
        self.children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("q", [0])

    def insert(self, pre_token: str) -> tuple[int, float]:
        """Insert a pre-token and return its token count and log-probability. Only uncached prefixes are scored."""
        if len(self.scores) > self.max_nodes:
            self._reset()
        children, node, path = self.children, 0, [0]
        for char in pre_token:
            edge = node << _CODE_POINT_BITS | ord(char)
            if (node := children.get(edge)) is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self.counts[node], self.scores[node]

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add a node extending ``path`` by one character, scored over all possible final pieces, and return its id."""
        scores = self.scores
        get_suffix_score = self.endings.get
        end = len(path)
        prev_node, n_tokens = path[-1], 1
        if (best_score := get_suffix_score(pre_token[end - 1], -math.inf)) == -math.inf:
            best_score = self.unknown
            n_tokens = len(pre_token[end - 1].encode())
        best_score += scores[prev_node]
        for start in range(end - 2, -1, -1):
            if (score := get_suffix_score(pre_token[start:end])) is None:
                break
            if (score := score + scores[path[start]]) >= best_score:
                best_score = score
                prev_node = path[start]
                n_tokens = 1
        scores.append(best_score)
        self.counts.append(self.counts[prev_node] + n_tokens)
        return len(scores) - 1
