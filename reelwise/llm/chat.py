"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Services often log the full history on every request, so a conversation appears once per turn. A rolling hash
identifies each prefix of turns, and a conversation whose full hash matches a proper prefix of another is
dropped before rendering. This comparison shuffles only hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.arrays import prefix_scan
from reelwise.operators.ordering import with_position
from reelwise.operators.skew import lookup
from reelwise.sources.workspace import store

PART_TURNS = 1_024

# Text digests are truncated to 128 bits, the same size as the prefix hashes.
_DIGEST_DIGITS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles whose messages the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, conversations: DataFrame) -> DataFrame:
        """Replace ``messages`` with ``n_turns``, the rendered ``text`` and its ``trained_spans``.

        Each span covers the text and end delimiter of a trained role's turn. Offsets are in code points, 0-based
        and end-exclusive.
        """

        def render_header(message: Column) -> Column:
            return F.concat(
                F.lit(self.before_role), message["role"], F.lit(self.after_role)
            )

        def render_body(message: Column) -> Column:
            return F.concat(message["text"], F.lit(self.after_text))

        def build_span(message: Column, end: Column) -> Column:
            span = F.struct(
                (end - F.length(render_body(message))).alias("start"), end.alias("end")
            )
            return F.when(message["role"].isin(list(self.trained_roles)), span)

        turns = F.transform(
            "messages",
            lambda message: F.concat(render_header(message), render_body(message)),
        )
        spans = F.zip_with(
            "messages",
            prefix_scan(F.transform(turns, lambda turn: F.length(turn))),
            build_span,
        )
        return conversations.withColumns(
            {
                "n_turns": F.size("messages"),
                "text": F.array_join(turns, ""),
                "trained_spans": F.array_compact(spans),
            }
        ).drop("messages")


def maximal_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_copies`` and ordered ``messages`` for conversations that no other extends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations are
    compared by their sequence of roles and texts, regardless of turn numbering. Among ``n_copies`` duplicates, the
    lowest id is kept. Conversations longer than ``part_turns`` turns are split into parts, numbered from 0, so no
    task holds one in full. Concatenating the rendered parts gives the full text.

    Duplicate rows count once. Null texts become empty and null roles become ``unknown``. Null turn numbers sort
    first, and ties are broken by role and then by text hash. Rows with a null ``conv_id`` belong to no
    conversation and are dropped.
    """
    short_df, long_df = _parts(turns, part_turns)
    maximal = store(
        _deduplicate_by_prefix(short_df.unionByName(long_df), part_turns),
        "maximal-conversations",
    )
    deduplicated = short_df.join(maximal, "conv_id").unionByName(
        lookup(long_df, maximal, ["conv_id"], "inner")
    )
    messages = F.transform(
        "messages",
        lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    return deduplicated.select(
        "conv_id", "part", "n_copies", messages.alias("messages")
    )


def _parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Return single-part conversations and the parts of longer ones, each with ``digests`` and ``messages``."""

    def digest_turn(turn: Column) -> Column:
        digest = F.substring(F.sha2(turn["text"], 256), 1, _DIGEST_DIGITS)
        return F.struct(
            turn["turn"].alias("turn"),
            turn["role"].alias("role"),
            digest.alias("digest"),
        )

    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    message = F.struct("turn", "role", "text")
    cleaned = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    ).dropna(subset="conv_id")
    cleaned = cleaned.withColumn("digest", digest_turn(message)["digest"])
    # Digests do not compress, so recompute them after the shuffle instead of shuffling them with the texts.
    messages = F.transform(
        F.collect_set(message),
        lambda turn: digest_turn(turn).withField("text", turn["text"]),
    )
    aggs = (
        F.sort_array(F.collect_set(F.struct("turn", "role", "digest"))).alias(
            "digests"
        ),
        F.sort_array(messages).alias("messages"),
    )

    def to_single_part(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id").agg(F.lit(0).cast("bigint").alias("part"), *aggs)

    long_ids = store(
        cleaned.groupBy("conv_id").count().filter(F.col("count") > part_turns),
        "long-conversations",
    )
    if long_ids.isEmpty():
        return to_single_part(cleaned), to_single_part(cleaned).filter(F.lit(False))
    long_df = lookup(cleaned, long_ids, ["conv_id"], "left_semi").distinct()
    numbered = with_position(long_df, ["turn", "role", "digest"], ["conv_id"])
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    return to_single_part(
        lookup(cleaned, long_ids, ["conv_id"], "left_anti")
    ), numbered.groupBy("conv_id", part).agg(*aggs)


def _deduplicate_by_prefix(parts: DataFrame, part_turns: int) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each distinct conversation that is not a proper prefix of another."""
    hashed = _prefix_hashes(parts, part_turns)
    proper_prefixes = F.slice(
        "hashes", 1, F.size("hashes") - F.col("is_last").cast("int")
    )
    prefix_hashes = hashed.select(F.inline(proper_prefixes)).distinct()
    full_hashes = hashed.filter("is_last").select(
        "conv_id", F.inline(F.slice("hashes", -1, 1))
    )
    distinct = full_hashes.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return distinct.join(prefix_hashes, ["high", "low"], "left_anti").select(
        "conv_id", "n_copies"
    )


def _prefix_hashes(parts: DataFrame, part_turns: int) -> DataFrame:
    """Compute each part's 128-bit conversation prefix ``hashes``, one per turn, and its ``is_last`` flag.

    A prefix hash is the XOR of its turns' hashes, each of which includes the turn's position. It can therefore be
    computed incrementally, and each part needs only one carry value from the preceding parts.
    """

    def hash_turn(turn: Column, index: Column) -> Column:
        fields = F.col("part") * part_turns + index, turn["role"], turn["digest"]
        return F.struct(
            *(F.xxhash64(F.lit(half), *fields).alias(half) for half in ("high", "low"))
        )

    def xor(left: Column, right: Column) -> Column:
        return F.struct(
            *(
                left[half].bitwiseXOR(right[half]).alias(half)
                for half in ("high", "low")
            )
        )

    local_hashes = prefix_scan(F.transform("digests", hash_turn), xor)
    hashed_parts = store(
        parts.select("conv_id", "part", local_hashes.alias("hashes")), "prefix-hashes"
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        F.coalesce(F.bit_xor(half).over(preceding_window), F.lit(0)).alias(half)
        for half in ("high", "low")
    )
    part_links = (
        hashed_parts.filter((F.col("part") > 0) | (F.size("hashes") == part_turns))
        .select("conv_id", "part", F.inline(F.slice("hashes", -1, 1)))
        .select(
            "conv_id",
            "part",
            F.struct(*carry).alias("before"),
            F.lead("part").over(part_window).alias("next"),
        )
    )
    global_hashes = F.transform(
        "hashes", lambda local_hash: xor(F.col("before"), local_hash)
    )
    return lookup(
        hashed_parts, store(part_links, "part-links"), ["conv_id", "part"]
    ).select(
        "conv_id",
        F.when(F.col("part") > 0, global_hashes)
        .otherwise(F.col("hashes"))
        .alias("hashes"),
        F.col("next").isNull().alias("is_last"),
    )
