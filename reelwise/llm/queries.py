"""Queries that run each corpus operator on its table in a data directory, summarising large outputs as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.byte_bpe import RANKS_FILE, ByteBpe
from reelwise.llm.chat import ChatTemplate, maximal_conversations
from reelwise.llm.decontamination import find_benchmark_overlap
from reelwise.llm.language_id import LanguageModel
from reelwise.llm.near_duplicates import NearDuplicates
from reelwise.llm.secret_scan import RULES, SecretScanner
from reelwise.llm.sharding import shuffle_into_shards
from reelwise.llm.tables import read_corpus_table, tokenizer_file
from reelwise.llm.threshold_search import quantize, top_inner_products
from reelwise.llm.token_counts import PIECES_FILE, count_tokens, read_piece_scores
from reelwise.llm.warc_pages import archived_pages, write_pages
from reelwise.llm.warc_reader import read_warc
from reelwise.sources.workspace import new_scratch_path


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those matching a known rule."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in RULES]
    return (
        SecretScanner(whole_matches=True)
        .scan(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in rule_kinds
            ),
            F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector id, find the top 10 other vectors by inner product, quantised in steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ChatML, with their training spans."""
    return ChatTemplate().render(
        maximal_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``output``, then read them back and return their metadata."""
    archives = write_pages(
        read_corpus_table(spark, data_dir, "pages"),
        output or new_scratch_path(spark, "warc"),
    )
    return archived_pages(read_warc(archives)).drop("html")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    tokenizer = ByteBpe(spark, tokenizer_file(RANKS_FILE, tokenizer_dir))
    return tokenizer.encode(
        read_corpus_table(spark, data_dir, "documents"), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards with equal row counts. A null text is treated as empty."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token and unigram token counts, and the log-probability of those tokens."""
    scores = read_piece_scores(tokenizer_file(PIECES_FILE, tokenizer_dir))
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), scores
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the ids are held out of training by checksum; null ids never are."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and ``kept`` flag, at 80% similarity on four-word shingles."""
    return NearDuplicates(shingle_words=4).groups(
        read_corpus_table(spark, data_dir, "documents")
    )
