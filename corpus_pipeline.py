"""Corpus pipeline from raw documents to token ids: language filter, near-dedup, decontamination, redaction, encoding.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage but the last
preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.byte_bpe import RANKS_FILE, ByteBpe
from reelwise.llm.decontamination import decontaminate
from reelwise.llm.language_id import LanguageModel
from reelwise.llm.near_duplicates import NearDuplicates
from reelwise.llm.secret_scan import SecretScanner
from reelwise.llm.tables import read_corpus_table, tokenizer_file
from reelwise.sources.workspace import discard, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``docs``.

    Unlabelled documents can still pass. If ``docs`` has no labels, the model is fitted on the data directory's
    documents table instead. If that has no labels either, the result is empty.
    """
    model = LanguageModel.fit(docs)
    if not model.samples:
        model = LanguageModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    return model.keep_recognised(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row (the lowest id) per cluster.

    Rows with a null id, and documents with distinct ids but no words, are never treated as duplicates.
    """
    return NearDuplicates().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item. Null texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. All rows are kept; null texts stay null."""
    redacted_df = docs.select(
        F.struct("*").alias("row"),
        SecretScanner().redact(F.col("text")).alias("redacted"),
    )
    redacted = F.col("redacted")
    n_chars = F.when(redacted != F.col("row.text"), F.length(redacted)).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", redacted).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text``. Null texts are treated as empty."""
    encoded = ByteBpe(spark, tokenizer_file(RANKS_FILE)).encode(
        docs, ["token_ids", "decoded"]
    )
    new_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "text": F.col("decoded").cast("string"),
    }
    return encoded.withColumns(new_columns).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        if previous_output is not None:
            discard(previous_output)
        previous_output = docs
    return docs
