"""Tests for the corpus pipeline on synthetic documents with known outcomes and on edge-case tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwise.session import create_small_df
from tests.llm.support import sort_rows, random_text, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = random_text(25, "item")
# This is a dummy password used only for testing.
LEAKY, MASKED = (
    f'{random_text(60, "leak")} password = "{secret}" é'
    for secret in ("hunter2hunter2", "[REDACTED]")
)
CLEAN_DOCS = [
    (i, random_text(100, i, lang), lang) for i, lang in enumerate(["aa", "bb"] * 8)
]
CLEAN_DOCS += [
    (20, random_text(30_000, 20), "aa"),
    (21, random_text(100, 21), None),
    (None, random_text(100, 22), "aa"),
]
REJECTED_DOCS = [
    (30, None, "aa"),
    (31, "", "aa"),
    (32, "1234 !!", "bb"),
    CLEAN_DOCS[0],
    (33, CLEAN_DOCS[1][1], "bb"),
]
REJECTED_DOCS += [
    (34, CLEAN_DOCS[2][1] + " kari", "aa"),
    (35, f"{random_text(80, 35)} {BENCHMARK_TEXT}", "aa"),
]
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "overlap",
    "redacted",
    "token_ids",
    "bytes",
    "digest",
]


def write_corpus(spark, data_dir, rows):
    docs = create_small_df(
        spark, [(*row, None, row[1] and len(row[1]) or None) for row in rows], SCHEMA
    ).coalesce(2)
    docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*REJECTED_DOCS, *CLEAN_DOCS, (40, LEAKY, "aa")],
    )


def test_applies_every_stage_and_preserves_columns(spark, planted_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(session, docs, data_dir):
            stage_inputs[name] = docs.toArrow()
            return stage(session, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, planted_dir)
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_rows(
        [(40, MASKED), *(row[:2] for row in CLEAN_DOCS)]
    )
    assert result.filter("n_tokens = 0 or n_tokens <> size(token_ids)").isEmpty()
    assert [docs.num_rows - len(CLEAN_DOCS) - 1 for docs in stage_inputs.values()] == [
        7,
        4,
        1,
        0,
        0,
    ]
    for docs in stage_inputs.values():
        assert docs.schema == stage_inputs["language_id"].schema
        assert all(
            set(docs[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
        )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_inputs["byte_bpe"].to_pylist()
    )


def test_unlabelled_documents_are_classified_using_corpus_labels(spark, planted_dir):
    docs = create_small_df(
        spark,
        [(1, random_text(40, "new"), None, None, None), (2, "42", None, None, None)],
        SCHEMA,
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, planted_dir), "doc_id"
    ) == [(1,)]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
