"""Cross parsing (Ziv and Merhav, 1993): greedily split a text into the longest substrings of a reference text."""

import numpy as np

from reelwise.llm.tasks import concat_ranges, segment_sums

# Segment size for vectorised parsing, which advances all segments in lockstep. It does not affect the results.
SEGMENT_BYTES = 256
# Parses of the same text converge quickly, so a segment's start state is predicted from this many preceding bytes.
_WARMUP_BYTES = 32
# Pads the last segment of a text. This byte never occurs in UTF-8, so each one counts as exactly one phrase.
_PADDING = b"\xff"


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build a suffix automaton online (Blumer et al., 1985) and return its transitions. The initial state is 0."""
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]
    return edges


class TextSegments:
    """Texts split into fixed-size segments, stored as a matrix with a row per byte offset and a column per segment."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.padding = -self.lengths % SEGMENT_BYTES
        self.counts = (self.lengths + self.padding) // SEGMENT_BYTES
        self.continues = concat_ranges(np.zeros_like(self.counts), self.counts) > 0
        padded = b"".join(
            text + _PADDING * pad_len
            for text, pad_len in zip(texts, self.padding.tolist(), strict=True)
        )
        self.by_step = (
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.tobytes()
        )


class CrossParser:
    """A sample's suffix automaton as a flat transition table, where a mismatching byte starts the next phrase.

    Symbol 0 represents all bytes absent from the sample. Row ``s`` of the table means that a phrase has just started
    with symbol ``s``; the automaton's states follow these rows. Each entry is the offset of the next row.
    """

    def __init__(self, sample: bytes):
        alphabet = bytes(sorted(set(sample)))
        self.symbols = bytes(alphabet.find(value) + 1 for value in range(256))
        self.width = width = len(alphabet) + 1
        edges = build_suffix_automaton(sample.translate(self.symbols))
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(edges), 1))
        rows = np.repeat(np.arange(len(edges)) + width, [len(out) for out in edges])
        table[rows, [symbol for out in edges for symbol in out]] = [
            to + width for out in edges for to in out.values()
        ]
        table[1:width] = table[table[width, 1:]]
        table *= width
        self.table = table.ravel()

    def phrases(self, segments: TextSegments) -> np.ndarray:
        """Count the longest-match phrases in each text. A byte absent from the sample counts as one phrase.

        Each segment is parsed speculatively from a predicted start state. If the previous segment ends in a
        different state, it is reparsed from that state, so the counts match a sequential pass over each text.
        """
        steps = np.frombuffer(
            segments.by_step.translate(self.symbols), np.uint8
        ).reshape(SEGMENT_BYTES, -1)
        predicted_ends, _ = self._parse_all(
            steps[-_WARMUP_BYTES:], np.zeros(steps.shape[1], np.int32)
        )
        starts = np.roll(predicted_ends, 1) * segments.continues
        ends, phrase_counts = self._parse_all(steps, starts)
        for mispredicted in np.flatnonzero(
            segments.continues & (starts != np.roll(ends, 1))
        ).tolist():
            for i in range(mispredicted, len(starts)):
                if not segments.continues[i] or starts[i] == ends[i - 1]:
                    break
                starts[i] = ends[i - 1]
                ends[i], phrase_counts[i] = self._parse_one(
                    steps[:, i].tobytes(), int(starts[i])
                )
        return segment_sums(phrase_counts, segments.counts) - segments.padding

    def _parse_all(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's end state, as a row offset, and the number of phrases that start in the segment."""
        phrase_counts = np.zeros_like(states)
        for symbols in steps:
            states = self.table.take(states + symbols)
            phrase_counts += states < self.width**2
        return states, phrase_counts

    def _parse_one(self, symbols: bytes, state: int) -> tuple[int, int]:
        table = self.table.data
        automaton_offset = self.width**2
        phrase_count = 0
        for symbol in symbols:
            state = table[state + symbol]
            phrase_count += state < automaton_offset
        return state, phrase_count
