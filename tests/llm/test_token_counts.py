"""Tests that token counts from a shared trie match segmenting each pre-token independently."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from reelwise.llm.tables import tokenizer_file
from reelwise.llm.token_counts import (
    PIECES_FILE,
    ForwardTrie,
    count_tokens,
    read_piece_scores,
)
from tests.llm.support import documents, random_text


def segmentations(word, scores):
    """Yield the score and token count of every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        piece = word[:end]
        if piece in scores or end == 1:
            piece_stats = (
                (scores[piece], 1)
                if piece in scores
                else (min(scores.values()) - 10, len(piece.encode()))
            )
            yield from (
                (piece_stats[0] + score, piece_stats[1] + count)
                for score, count in segmentations(word[end:], scores)
            )


def test_trie_returns_highest_scoring_segmentation():
    rng = random.Random(1)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(2, 4))): -rng.uniform(1, 9)
        for _ in range(40)
    }
    scores |= {"a": -4.3, "b": -5.1}
    trie = ForwardTrie(scores, max_nodes=200)
    for word in ("".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(400)):
        score, count = max(segmentations(word, scores))
        assert trie.insert(word) == (count, pytest.approx(score))


def test_shared_prefix_is_scored_once_and_ties_prefer_longer_piece():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -2.0}, max_nodes=100)
    assert [trie.insert(word)[0] for word in ("abab", "ab", "abb", "abab")] == [
        2,
        1,
        2,
        2,
    ]
    assert len(trie.children) == len({"a", "ab", "aba", "abab", "abb"})


def test_document_totals_equal_sum_over_pre_tokens(spark):
    scores = read_piece_scores(tokenizer_file(PIECES_FILE))
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    texts = [
        None,
        "",
        " ",
        "\nHello  world \n\n🦜 x",
        "the",
        "ab" * 30_000,
        *(random_text(200, i, "bb") for i in range(9)),
    ]
    rows = [*enumerate(texts), (4, "the"), (None, "the the")]
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("old"))
    result_rows = count_tokens(docs, scores, trie_nodes=500).collect()
    assert len(result_rows) == len(rows)
    uncached_trie = ForwardTrie(scores, max_nodes=0)
    for row in result_rows:
        pre_token_stats = [
            uncached_trie.insert(word)
            for word in re.findall("[ \n][^ \n]*", f" {row.text}" if row.text else "")
        ]
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(pre_token_stats),
            sum(count for count, _ in pre_token_stats),
        )
        assert row.log_prob == pytest.approx(sum(score for _, score in pre_token_stats))
    assert {row.n_tokens for row in result_rows if row.doc_id in (4, None)} == {1, 2}
    assert count_tokens(docs.limit(0), scores).collect() == []
    assert count_tokens(docs.filter("text is null"), scores).first().n_tokens == 0
