"""Tests for the corpus queries on sample tables, checked against reference SQL or result invariants."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from reelwise.llm import queries, queries_sql
from reelwise.llm.bpe_vocabulary import read_ranks
from reelwise.llm.byte_bpe import RANKS_FILE
from reelwise.llm.tables import tokenizer_file
from tests.llm.test_byte_bpe import PATTERN
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture
def with_documents(spark, medium_dir):
    """Return a function that runs a query and pairs each document with its single result row."""

    def run_query(query):
        docs = (
            pq.read_table(f"{medium_dir}/documents.parquet")
            .sort_by("doc_id")
            .to_pylist()
        )
        rows = sorted(query(spark, medium_dir).collect())
        assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
        return list(zip(docs, rows, strict=True))

    return run_query


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, medium_dir).toArrow(),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


def test_bpe_round_trip(with_documents):
    ranks = read_ranks(tokenizer_file(RANKS_FILE))
    reference_encoding = tiktoken.Encoding(
        "library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc, row in with_documents(queries.bpe_round_trip):
        ids = np.array(reference_encoding.encode_ordinary(doc["text"]), "<u4")
        assert row[1:] == (len(ids), sha256(ids), sha256(doc["text"].encode()))


def test_shuffled_shards(with_documents):
    pairs = with_documents(queries.shuffled_shards)
    for doc, row in pairs:
        data = doc["text"].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "rows",
            None,
        )
    sizes = Counter(row.shard for _, row in pairs)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_unigram_token_counts(with_documents):
    for doc, row in with_documents(queries.unigram_token_counts):
        assert (
            len(doc["text"].split(" "))
            <= row.n_pre_tokens
            <= row.n_tokens
            <= len(doc["text"].encode()) + 1
        )


def test_language_accuracy_on_held_out_documents(with_documents):
    pairs = with_documents(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for _, row in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for doc, row in pairs if row.held_out])
        > 0.98
    )


def test_chat_transcripts(spark, medium_dir):
    turns = (
        pq.read_table(f"{medium_dir}/conversations.parquet")
        .to_pandas()
        .sort_values("turn")
    )
    transcripts = (
        ("<|im_start|>" + turns["role"] + "\n" + turns["text"] + "<|im_end|>\n")
        .groupby(turns["conv_id"])
        .sum()
    )
    maximal = {
        text
        for text in transcripts
        if not any(other != text and other.startswith(text) for other in transcripts)
    }
    assert sorted(
        row.text for row in queries.chat_transcripts(spark, medium_dir).collect()
    ) == sorted(maximal)
