"""Detect and redact credentials using known patterns and sliding-window entropy.

All logic is built from column expressions over a single text, so it needs no shuffle and no Python UDFs.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import let, prefix_scan


@dataclass(frozen=True)
class Rule:
    """A known secret format. ``group`` of the Java regex ``pattern`` captures the secret and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy-based detection settings for runs of characters from ``alphabet``.

    A run is a secret if any ``window`` consecutive characters have at least ``min_bits`` of entropy per character.
    Runs matching the Java regex ``unless`` are skipped so that another class can handle them.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    unless: str | None = None

    @property
    def candidates(self) -> Rule:
        """A rule matching maximal runs of the alphabet that are at least ``window`` characters long."""
        escaped_chars = "".join(f"\\x{{{ord(char):x}}}" for char in self.alphabet)
        return Rule(self.kind, f"[{escaped_chars}]{{{self.window},}}+")


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Twenty random characters average 3.35 bits per character in hex and 4.04 in Base64 (URL-safe variant included here).
# Single-case alphabets, whether Base32 or with all digits, average 3.8 bits and have a higher variance.
_ALL_HEX = r"^\p{XDigit}++$"
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        20,
        3.3,
        unless=_ALL_HEX,
    ),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        20,
        3.3,
        unless=_ALL_HEX,
    ),
)
# High-entropy false positives: placeholders, alphabets, UUIDs, and identifiers or paths made of words and numbers.
ALLOW_LIST = (
    "(?i:example|sample|placeholder|dummy|changeme)",
    "(?i:abcdefgh|qwertyui|01234567)",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]*+)[0-9]*+(?:[+/_-]|$))++$",
)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of a run of the class's alphabet.

    A window's entropy is ``log2(w) - weight / w``, where ``weight`` sums ``c * log2(c)`` over its character
    counts. Sliding the window changes two counts, so only two terms of that sum need updating.
    """
    width = char_class.window

    def weight_delta(count: Column) -> Column:
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def slide_window(symbols: Column, acc: Column, pos: Column) -> Column:
        entering = symbols[pos]
        leaving = F.when(pos >= width, symbols[pos - width]).otherwise(-1)
        counts = acc["counts"]
        removed = F.when(leaving >= 0, weight_delta(counts[leaving] - 1)).otherwise(0.0)
        weight = acc["weight"] + F.when(
            entering != leaving, weight_delta(counts[entering]) - removed
        ).otherwise(0.0)
        new_counts = F.transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        min_weight = F.when(pos >= width, F.least(acc["lightest"], weight)).otherwise(
            weight
        )
        return F.struct(
            new_counts.alias("counts"),
            weight.alias("weight"),
            min_weight.alias("lightest"),
        )

    def find_min_weight(symbols: Column) -> Column:
        counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial = F.struct(
            counts.alias("counts"),
            F.lit(0.0).alias("weight"),
            F.lit(0.0).alias("lightest"),
        )
        positions = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            positions, initial, lambda acc, pos: slide_window(symbols, acc, pos)
        )["lightest"]

    char_indices = F.transform(
        F.split(candidate, ""),
        lambda char: F.instr(F.lit(char_class.alphabet), char) - 1,
    )
    return F.round(F.log2(F.lit(width)) - let(char_indices, find_min_weight) / width, 9)


@dataclass(frozen=True)
class SecretScanner:
    """Detects matches of ``rules``, and high-entropy runs of ``classes`` that match no ``allow_list`` entry.

    The allow-list never suppresses a rule match. Null text is treated as empty. Rows are processed independently,
    so duplicate rows give duplicate results and other columns are unconstrained. With ``whole_matches``, a rule's
    span covers the full regex match, such as an assignment including its name, rather than just the secret.
    """

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret.

        Offsets are zero-based, measured in code points and end-exclusive. Spans are sorted by start, then by the
        configured order of kinds. Spans of different kinds may overlap.
        """
        return docs.withColumn(
            "secrets", self._spans(F.coalesce(text, F.lit("")), F.length)
        )

    def redact(self, text: Column, mask: str = "[REDACTED]") -> Column:
        """Replace each group of overlapping or adjacent secrets with a single ``mask``. Nulls are preserved."""

        def mask_spans(data: Column, spans: Column) -> Column:
            running_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)

            def render_segment(span: Column, offset: Column) -> Column:
                gap = F.substring(
                    data, offset + 1, F.coalesce(span["start"], F.length(data)) - offset
                ).cast("string")
                starts_group = span.isNotNull() & (
                    (span["start"] > offset) | (offset == 0)
                )
                return F.when(starts_group, F.concat(gap, F.lit(mask))).otherwise(gap)

            return F.array_join(F.zip_with(spans, running_max_ends, render_segment), "")

        def redact_if_needed(spans: Column) -> Column:
            redacted = let(
                F.encode(text, "UTF-8"), lambda data: mask_spans(data, spans)
            )
            return F.when(F.size(spans) > 0, redacted).otherwise(text)

        return let(
            self._spans(F.coalesce(text, F.lit("")), F.octet_length), redact_if_needed
        )

    def _spans(self, text: Column, length: Callable[[Column], Column]) -> Column:
        detectors = [
            (rule, lambda secret, rule=rule: F.length(secret) >= rule.min_length)
            for rule in self.rules
        ]
        detectors += [
            (spec.candidates, lambda run, spec=spec: self._looks_random(run, spec))
            for spec in self.classes
        ]
        find_spans = partial(
            _find_match_spans, text, length=length, whole=self.whole_matches
        )
        spans = F.concat(
            *(
                find_spans(rule, order, accept)
                for order, (rule, accept) in enumerate(detectors)
            )
        )
        fields = "kind", "start", "end"
        return F.transform(
            F.sort_array(spans),
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )

    def _looks_random(self, candidate: Column, char_class: CharacterClass) -> Column:
        allow_patterns = (
            [*self.allow_list, char_class.unless]
            if char_class.unless
            else self.allow_list
        )
        is_allowed = candidate.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_patterns) or "(?!)"
        )
        return ~is_allowed & (
            peak_entropy(candidate, char_class) >= char_class.min_bits
        )


def _find_match_spans(
    text: Column,
    rule: Rule,
    order: int,
    accept: Callable[[Column], Column],
    length: Callable[[Column], Column],
    whole: bool,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches whose secret passes ``accept``.

    A span covers the full match if ``whole`` is set, and only the secret otherwise. Spark does not expose match
    offsets, so they are computed as a prefix sum of the lengths of the matches and the gaps between them.
    """
    pattern = F.lit(rule.pattern)

    def build_span(span_text: Column, end: Column) -> Column:
        fields = {
            "start": end - length(span_text),
            "order": F.lit(order),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def get_accepted_spans(secrets: Column, matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(secrets))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = F.zip_with(
            matches if whole else secrets, prefix_scan(segment_lengths), build_span
        )
        return F.filter(spans, lambda _, i: accept(secrets[i]))

    def locate_secrets(secrets: Column) -> Column:
        spans = let(
            F.regexp_extract_all(text, pattern, 0), partial(get_accepted_spans, secrets)
        )
        return F.when(F.size(secrets) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, rule.group), locate_secrets)
