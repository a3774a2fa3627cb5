"""Tests that near-duplicate groups match an all-pairs comparison and signatures match the published SuperMinHash algorithm."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.functions.hashing import GOLDEN_GAMMA, mix64
from reelwise.llm.components import connected_components
from reelwise.llm.near_duplicates import NearDuplicates
from reelwise.llm.set_links import linked_labels
from reelwise.llm.superminhash import ShingleSets, compute_signatures
from reelwise.session import create_small_df
from tests.llm.support import (
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    random_words,
)


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}


def min_reachable_nodes(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def components(sets):
    pairs = combinations(sets.items(), 2)
    return min_reachable_nodes(
        sets,
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ],
    )


def to_shingle_sets(sets):
    hashes = np.array(
        [element for elements in sets for element in sorted(elements)], np.uint64
    )
    return ShingleSets(hashes, np.array([len(elements) for elements in sets]))


def test_early_stopping_does_not_change_signatures():
    num_slots, rng = 24, random.Random(1)
    sets = [{rng.getrandbits(64) for _ in range(size)} for size in (1, 400, 2, 7, 30)]
    for elements, signature in zip(
        sets, compute_signatures(to_shingle_sets(sets), num_slots), strict=True
    ):
        slot_candidates = [[] for _ in range(num_slots)]
        for element in elements:
            permutation = list(range(num_slots))
            for rank, value in enumerate(
                mix64(
                    np.uint64(element)
                    + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
                )
            ):
                swap_index = rank + (
                    (int(value) & 0xFFFFFFFF) * (num_slots - rank) >> 32
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                slot_candidates[permutation[rank]].append(rank << 32 | int(value) >> 32)
        assert signature.tolist() == list(map(min, slot_candidates))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    samples = np.random.default_rng(2).integers(0, 2**63, (1_000, 20)).tolist()
    left, right = (
        compute_signatures(to_shingle_sets([sample[span] for sample in samples]), 128)
        for span in (slice(15), slice(5, 20))
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_linked_labels_match_all_pairs_components():
    rng = random.Random(3)
    for _ in range(60):
        sets = {
            3 * i: set(rng.sample(range(14), rng.randint(0, 11)))
            for i in range(rng.randint(1, 50))
        }
        nodes, parents = linked_labels(
            np.array(list(sets)), to_shingle_sets(sets.values()), 80
        )
        assert dict(zip(nodes, parents, strict=True)) == {
            a: b for a, b in components(sets).items() if a != b
        }


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    result = connected_components(
        create_small_df(spark, edges + edges[:5], "node bigint, parent bigint")
    )
    assert dict(collect_sorted_tuples(result)) == dict.fromkeys(
        range(1, 200), 0
    ) | dict.fromkeys([*range(501, 600), 999], 500)


@pytest.mark.parametrize(
    ("session", "meeting_bytes"), [("spark", 4 << 20), ("shuffling_spark", 8_000)]
)
def test_groups_match_brute_force(request, session, meeting_bytes):
    rng = random.Random(5)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    base = random_words(120, "base")
    chain = random_words(400, "chain")
    passage = random_words(100, "passage")
    texts = [replace_random_words(base, rng.randint(0, 5)) for _ in range(80)]
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        replace_random_words(passage + random_words(40, i // 2), 1) for i in range(40)
    ]
    texts += [
        random_words(8, "edge"),
        random_words(7, "edge"),
        random_words(6, "edge"),
        ["One", "two"],
        ["one", "TWO"],
        ["É"],
        ["é"],
    ]
    texts = [
        None,
        "",
        " \n",
        *("\t ".join(words) for words in texts),
        *(random_text(50, i) for i in range(100, 120)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    sets = {i: shingles(text, 4) for i, text in rows}
    expected = [
        (i, len(sets[i]), group_id, i == group_id)
        for i, group_id in components(sets).items()
    ]
    deduplicator = NearDuplicates(shingle_words=4, meeting_bytes=meeting_bytes)
    assert collect_sorted_tuples(
        deduplicator.groups(documents(request.getfixturevalue(session), rows))
    ) == sort_rows(expected)


def test_deduplicate_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = random_text(60_000, 1)
    retained_rows = [
        (1, long_text),
        (3, "a text"),
        (5, None),
        (6, None),
        (7, "twice"),
        (None, long_text),
        (None, long_text),
    ]
    dropped_rows = [
        (2, long_text + " more"),
        (3, "b text"),
        (4, "B text"),
        (7, "twice"),
    ]
    docs = documents(spark, dropped_rows + retained_rows).withColumns(
        {"kept": F.lit("mine"), "row": F.lit(None).cast("int")}
    )
    assert collect_sorted_tuples(NearDuplicates().deduplicate(docs)) == sort_rows(
        (*row, "mine", None) for row in retained_rows
    )
