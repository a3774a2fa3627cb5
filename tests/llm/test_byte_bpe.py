"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.llm.bpe_vocabulary import Vocabulary, build_placeholder_table, read_ranks
from reelwise.llm.byte_bpe import RANKS_FILE, ByteBpe, merge_chunk_boundaries
from reelwise.llm.tables import tokenizer_file
from reelwise.llm.tasks import counts_to_offsets
from reelwise.session import create_small_df
from tests.llm.support import documents, sort_rows, random_text, collect_sorted_tuples

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    "'",
    "'ll",
    "'re",
    "s",
    "l",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "!",
    "7",
    "½",
    "é",
    "字",
    "😀",
    "é",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_ranks(tokenizer_file(RANKS_FILE)), build_placeholder_table())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "library", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, text):
    ids = vocabulary.encode([text], [vocabulary.pre_token_lengths(text)])
    assert ids.to_pylist() == [library.encode_ordinary(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


def test_encoding_matches_tiktoken_across_unicode_planes(vocabulary, library):
    text = "".join(
        f"a{chr(code_point)}'s "
        for code_point in range(0x80, 0x110000, 61)
        if not 0xD800 <= code_point < 0xE000
    )
    ids = vocabulary.encode([text], [vocabulary.pre_token_lengths(text)])
    assert ids.to_pylist() == [library.encode_ordinary(text)]


def test_merged_chunk_boundaries_match_unchunked_text(vocabulary):
    rng = random.Random(1)
    split = vocabulary.pre_token_lengths
    for _ in range(3_000):
        text = "".join(
            fragment * rng.choice([1, 1, 1, 2, 25])
            for fragment in rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25))
        )
        overlap = rng.randint(4, 9)
        stride = rng.randint(overlap, 14)
        boundaries = [
            start + counts_to_offsets(split(text[start:][: stride + overlap]))
            for start in range(0, len(text), stride)
        ]
        assert (
            np.diff(merge_chunk_boundaries(text, boundaries, split)).tolist()
            == split(text).tolist()
        )


@pytest.mark.parametrize(
    "chunking", [{}, {"chunk_chars": 50, "overlap_chars": 8}], ids=["default", "tiny"]
)
def test_dataframe_round_trip(spark, library, chunking):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "<|endoftext|>",
        random_text(12_000, 1),
        "a" * 70_000 + " b",
        " " * 40_000 + "x",
        "😀é" * 20_000,
    ]
    rows = list(
        enumerate(
            texts
            + ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=150)) for _ in range(30)]
        )
    )
    rows += [rows[3], rows[1], (3, texts[4]), (None, texts[3]), (None, "no id")]
    tokenizer = ByteBpe(spark, tokenizer_file(RANKS_FILE), **chunking)
    encoded = tokenizer.encode(
        documents(spark, rows).withColumns(
            {"token_ids": F.lit(1), "chunk": F.lit(None)}
        )
    )
    expected = [
        (i, library.encode_ordinary(text or ""), text or "") for i, text in rows
    ]
    assert collect_sorted_tuples(
        encoded.withColumn("text", tokenizer.decode("token_ids").cast("string"))
    ) == sort_rows(expected)


def test_handles_invalid_and_empty_input(spark, vocabulary, library):
    tokenizer = ByteBpe(spark, tokenizer_file(RANKS_FILE))
    token_id_rows = [
        ([vocabulary.ranks[b"\xf0"]],),
        ([],),
        (None,),
        ([5, None],),
        ([-1],),
        ([10**6],),
    ]
    decoded = create_small_df(spark, token_id_rows, "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded.collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]
    # This text is deliberately invalid UTF-8.
    malformed = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert collect_sorted_tuples(tokenizer.encode(malformed)) == [
        (0, library.encode_ordinary("a�"))
    ]
    assert tokenizer.encode(documents(spark, [])).count() == 0
