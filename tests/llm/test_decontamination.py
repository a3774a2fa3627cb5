"""Tests for the Wu-Manber search, checked against brute-force n-gram matching."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm.decontamination import decontaminate, find_benchmark_overlap
from reelwise.llm.words import Words, byte_class
from reelwise.llm.wu_manber import WuManber
from reelwise.session import create_small_df
from tests.llm.support import (
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(text, items, ngram_size):
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, split(text)) for item_id, text in items):
        width = min(len(item_words), ngram_size)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + width] in ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize(
    ("session", "portion_bytes"), [("spark", 1 << 20), ("shuffling_spark", 500)]
)
def test_dense_overlaps_match_brute_force(request, session, portion_bytes):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)

    def generate_text(num_words):
        vocabulary = ["a", "A", "b", "é", "É", "abcdefgh", "abcdefghi"]
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(i, generate_text(rng.randint(2, 16))) for i in range(25)]
    items += [
        items[0],
        (1, generate_text(9)),
        (None, "b b b"),
        (30, None),
        (31, "..."),
        (32, "Solo"),
    ]
    rows = [(i, generate_text(rng.randint(0, 300))) for i in range(60)] + [
        (60, None),
        (None, "solo"),
        (None, "solo"),
    ]
    result = find_benchmark_overlap(
        documents(spark, rows),
        create_small_df(spark, items, ITEMS_SCHEMA),
        5,
        portion_bytes,
    )
    assert collect_sorted_tuples(result) == sort_rows(
        (i, text, *brute_force_overlap(text, items, 5)) for i, text in rows
    )


def test_contamination_threshold_is_ten_words(spark):
    item_words = random_words(30, "item", "bb")
    clean = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:15])),
        (3, None),
        (3, None),
        (4, random_text(50_000, 1)),
    ]
    contaminated = [
        (5, random_text(50_000, 1) + " " + ", ".join(item_words[20:])),
        (6, "-".join(item_words[3:13])),
    ]
    docs = (
        documents(spark, clean + contaminated)
        .coalesce(1)
        .withColumns({"overlap": F.lit(1), "n_words": F.lit("mine")})
    )
    benchmark = create_small_df(
        spark, [(1, " ".join(item_words))], ITEMS_SCHEMA
    ).withColumn("doc_id", F.lit(0))
    assert collect_sorted_tuples(decontaminate(docs, benchmark)) == sort_rows(
        (*row, 1, "mine") for row in clean
    )
    assert find_benchmark_overlap(docs, benchmark).columns == [
        *docs.columns,
        "hit_words",
        "item_ids",
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == 7
    assert decontaminate(docs.limit(0), benchmark).count() == 0


def test_search_skips_most_positions_and_rejects_hash_collisions():
    pattern, text = (
        Words.split(pa.array([data]), byte_class(rb"\S"))
        for data in (b"x y z", b"q " * 999 + b"x y z")
    )
    matcher = WuManber(pattern, pattern.hashes(), np.array([0]), 3)
    assert np.mean(matcher.shifts == 2) > 0.9
    assert matcher.search(text, text.hashes())[0].tolist() == [999]
    colliding_matcher = WuManber(pattern, np.zeros(3, np.uint64), np.array([0]), 3)
    assert colliding_matcher.search(text, np.zeros(1_002, np.uint64))[0].tolist() == [
        999
    ]
