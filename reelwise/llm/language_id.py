"""Language identification by cross-parsing entropy.

Each language is represented by a bounded sample of its labelled text. A document is parsed into the longest phrases
found in each sample, and the language that needs the fewest, normalised for sample size, is the prediction.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.cross_parsing import CrossParser, TextSegments
from reelwise.llm.tasks import (
    decoded,
    map_texts,
    cache_per_worker,
    segment_sums,
    struct_column,
)
from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.skew import lookup
from reelwise.sources.workspace import store, temporary_tables

UNDETERMINED = "und"
# Prose costs 2 to 4 bits per byte in its own language. Random letters and unknown scripts exceed this threshold.
NOISE_BITS = 6.0

_LETTER = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_SLICE_BYTES = 2 << 20
_MIN_SAMPLE_BYTES = 256
_EXTRA_DRAWS = 40
# Roughly one sentence: the piece size used to calibrate thresholds and to score mixed-language texts.
_PIECE_BYTES = 128
_HELD_OUT_EVERY = 8
# A language's threshold lies this fraction of the way from its baseline entropy to the noise level. Just a few
# foreign lines in a sample bring the entropy of any text in that foreign language down to about the halfway point.
_MARGIN = 1 / 3
# Excess bits allowed for one foreign line, address or key, regardless of text length.
_STRAY_BITS = 192


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding a normalised text sample for each language."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_docs: int = 256,
        sample_bytes: int = 1 << 16,
        model_bytes: int = 1 << 20,
    ) -> "LanguageModel":
        """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

        A language's sample consists of equal-sized excerpts of the ``sample_docs`` distinct texts with the smallest
        hashes, so it is unaffected by duplicates or row order. Each sample is capped at ``sample_bytes``, or less
        if all samples together would exceed ``model_bytes``.
        """
        texts = labelled.select(
            F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
        )
        valid_texts = texts.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
        )
        with temporary_tables():
            hashes = store(
                valid_texts.select("lang", "draw").distinct(), "language-draws"
            )
            counts = store(hashes.groupBy("lang").count(), "language-counts")
            max_bytes = min(sample_bytes, model_bytes // max(counts.count(), 1))
            if max_bytes < min(sample_bytes, _MIN_SAMPLE_BYTES):
                raise ValueError("There are too many languages for model_bytes.")
            # Hashes are uniform, so only the low end of the range needs to be ranked to find the smallest ones.
            is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
                "count"
            ) <= 2 * sample_docs + _EXTRA_DRAWS
            candidates = lookup(hashes, counts, ["lang"]).filter(is_candidate)
            top_k = store(
                top_k_per_group(candidates, ["lang"], ["draw"], sample_docs),
                "language-sample",
            )

            def build_sample(group: pa.Table) -> pa.Table:
                normalize = _TextNormalizer()
                excerpts = _extract_excerpts(
                    [normalize(text) for text in decoded(group["text"])], max_bytes
                )
                return pa.table({"lang": group["lang"][:1], "sample": [excerpts]})

            selected = lookup(texts, top_k, ["lang", "draw"], "left_semi").select(
                "lang", F.col("text").cast("binary")
            )
            samples = (
                selected.distinct()
                .groupBy("lang")
                .applyInArrow(build_sample, "lang string, sample binary")
                .collect()
            )
        return cls({row.lang: bytes(row.sample) for row in sorted(samples)})

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each full text, adding or replacing ``lang_pred``, ``score`` and ``bits_per_byte``.

        ``bits_per_byte`` is the predicted language's cross entropy. ``score`` is its probability, from 0 to 1, relative
        to the other languages and to noise. Ties go to the first language by name. A text that is null or has no
        letters gets ``und``, a score of 0 and a null entropy, as does every text if the model has no languages.
        Duplicate rows produce duplicate results.
        """
        prediction = self._guess(docs.sparkSession)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
        )

    def keep_recognised(
        self, docs: DataFrame, max_bits: float = NOISE_BITS
    ) -> DataFrame:
        """Return the rows, unchanged, whose text is in one of the model's languages or a mix of them.

        Each language has a threshold between the entropy of its own labelled text and ``max_bits``. A text is kept if
        it is not ``und``, costs at most ``max_bits`` per byte, and meets the thresholds as a whole or piece by piece.
        About one foreign line is tolerated, so a text of a few sentences may pass regardless of its language.
        """
        thresholds = {
            lang: _calibrate_threshold(sample, max_bits)
            for lang, sample in self.samples.items()
        }
        get_classifier = cache_per_worker(
            docs.sparkSession, _LanguageClassifier, dict(self.samples)
        )

        def is_recognised(texts: pa.Array) -> pa.Array:
            return get_classifier().recognised(texts, thresholds, max_bits)

        return docs.filter(
            map_texts(F.col("text"), is_recognised, "boolean", _SLICE_BYTES)
        )

    def _guess(self, spark: SparkSession) -> Column:
        get_classifier = cache_per_worker(
            spark, _LanguageClassifier, dict(self.samples)
        )
        return map_texts(
            F.col("text"),
            lambda texts: get_classifier().guesses(texts),
            _PREDICTION_SCHEMA,
            _SLICE_BYTES,
        )


def _extract_excerpts(texts: list[bytes], max_bytes: int) -> bytes:
    """Concatenate the middle of each text, up to ``max_bytes`` in total. Unused quota carries over to longer texts."""
    sample = b""
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        excerpt_len = min(len(text), (max_bytes - len(sample)) // (len(texts) - i))
        sample += text[(len(text) - excerpt_len) // 2 :][:excerpt_len]
    return sample


def _split_into_pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PIECE_BYTES]
        for start in range(0, len(text), _PIECE_BYTES)
    ]


def _calibrate_threshold(sample: bytes, max_bits: float) -> float:
    """Return a language's bits-per-byte threshold, or ``max_bits`` if its sample is too short for a holdout set.

    Parsing a sample against itself costs almost nothing, so some pieces are held out and parsed against the rest.
    Their 90th percentile entropy is robust to duplicates and to a few mislabelled texts.
    """
    pieces = _split_into_pieces(sample)
    held_out_slice = slice(_HELD_OUT_EVERY - 1, -1, _HELD_OUT_EVERY)
    if not pieces[held_out_slice]:
        return max_bits
    held_out = TextSegments(pieces[held_out_slice])
    del pieces[held_out_slice]
    train_text = b"".join(pieces)
    entropies = (
        (CrossParser(train_text).phrases(held_out) - 1)
        * np.log2(len(train_text) + 256)
        / held_out.lengths
    )
    baseline = np.quantile(entropies, 0.9)
    return min(max_bits, baseline + _MARGIN * (max_bits - baseline))


class _TextNormalizer:
    """Normalises a text to lowercase letters and marks, encoded as UTF-8 with one space around each word."""

    def __init__(self):
        self.folded = np.full(sys.maxunicode + 1, ord(" "), "<u4")
        all_chars = (
            np.arange(len(self.folded), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
            self.folded[match.start() : match.end()] = [
                ord(letter.lower()[0]) for letter in match[0]
            ]

    def __call__(self, text: str) -> bytes:
        code_points = self.folded.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        )
        keep_mask = code_points != ord(" ")
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return code_points[keep_mask].tobytes().decode("utf-32-le").encode()


class _LanguageClassifier:
    """Classifies batches of texts using one cross parser per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.fold = _TextNormalizer()
        self.languages = np.array(list(samples), object)
        self.parsers = [CrossParser(sample) for sample in samples.values()]
        # A phrase is encoded as an offset into the sample or as one of the 256 literal bytes.
        self.phrase_bits = np.log2([len(sample) + 256 for sample in samples.values()])

    def guesses(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, score and cross entropy for each text."""
        segments = TextSegments(
            [
                self.fold(text) if _LETTER.search(text) else b""
                for text in decoded(texts)
            ]
        )
        scorable = (segments.lengths > 0) & bool(self.parsers)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        if scorable.any():
            bits = (
                np.column_stack([parser.phrases(segments) for parser in self.parsers])[
                    scorable
                ]
                * self.phrase_bits
            )
            # The end of a text truncates its last phrase. Discount it so very short texts do not look like noise.
            lengths = segments.lengths[scorable]
            last_phrase_bits = self.phrase_bits[bits.argmin(axis=1)]
            bits_with_noise = np.column_stack(
                [bits, NOISE_BITS * lengths + last_phrase_bits]
            )
            likelihoods = np.exp2(
                bits_with_noise.min(axis=1, keepdims=True) - bits_with_noise
            )
            language[scorable] = self.languages[bits.argmin(axis=1)]
            score[scorable] = likelihoods[:, :-1].max(axis=1) / likelihoods.sum(axis=1)
            entropy[scorable] = (bits.min(axis=1) - last_phrase_bits) / lengths
        return struct_column(
            lang_pred=pa.array(language, pa.string()),
            score=score,
            bits_per_byte=pa.array(entropy, mask=~scorable),
        )

    def recognised(
        self, texts: pa.Array, thresholds: Mapping[str, float], max_bits: float
    ) -> pa.Array:
        """Return whether each text is within ``max_bits`` and meets the language thresholds, whole or piecewise."""
        predictions = self.guesses(texts)
        entropy = predictions.field("bits_per_byte").to_numpy(zero_copy_only=False)
        limits = np.array(
            [
                thresholds.get(lang, max_bits)
                for lang in predictions.field("lang_pred").to_pylist()
            ]
        )
        keep_mask = entropy <= max_bits
        borderline = np.flatnonzero(keep_mask & (entropy > limits))
        if len(borderline):
            keep_mask[borderline] = (
                self._excess_bits(texts.take(borderline), thresholds) <= _STRAY_BITS
            )
        return pa.array(keep_mask)

    def _excess_bits(
        self, texts: pa.Array, thresholds: Mapping[str, float]
    ) -> np.ndarray:
        """Return each text's net bits above the thresholds, using the language with the lowest excess per piece."""
        pieces_by_text = [
            _split_into_pieces(self.fold(text)) for text in decoded(texts)
        ]
        pieces = TextSegments(
            [piece for text_pieces in pieces_by_text for piece in text_pieces]
        )
        bits = (
            np.column_stack([parser.phrases(pieces) for parser in self.parsers]) - 1
        ) * self.phrase_bits
        excess = bits - np.outer(
            pieces.lengths, [thresholds[lang] for lang in self.languages]
        )
        return segment_sums(
            excess.min(axis=1),
            np.array([len(text_pieces) for text_pieces in pieces_by_text]),
        )
