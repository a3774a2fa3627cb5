"""Convert web pages to and from WARC records, deduplicating payloads with revisit records."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.warc_files import RECORD_END, write_file
from reelwise.operators.skew import lookup
from reelwise.sources import filesystem
from reelwise.sources.workspace import store, temporary_tables

REVISIT_BYTES = 1_000

# WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES_SCHEMA = "path string, length bigint"


def write_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the file manifest.

    The payload is the UTF-8 encoded html. Payloads of at least ``revisit_bytes`` are deduplicated: the row with the
    largest id becomes the response record and the others become revisit records that refer to it. Each task writes
    one file, uncompressed if ``gzip_level`` is None.

    A null html is written as empty and a null url as ``about:blank``; control characters and spaces in a url are
    percent-encoded. Duplicate rows each get a record, and a null id sorts lowest. Other columns are ignored. Empty
    input produces no WARC files.
    """
    spark = pages.sparkSession
    folder = _create_output_folder(pages, folder)
    suffix = "warc" if gzip_level is None else "warc.gz"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first := next(records, None)) is not None:
            path = f"{folder}/part-{TaskContext.get().partitionId():05}.{suffix}"
            yield pa.record_batch(
                {
                    "path": [path],
                    "length": [write_file(path, chain([first], records), gzip_level)],
                }
            )

    with temporary_tables():
        records = _with_revisit_references(pages, revisit_bytes).select(
            _build_record(date).alias("record")
        )
        records.mapInArrow(write_partition, _FILES_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/manifest")


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the ``read_warc`` records of a ``write_pages`` archive. ``html`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. They are computed for responses
    and read from the headers for revisits. ``refers_to`` is the id of the page that a revisit duplicates.
    """
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.regexp_extract("http_head", r"\nContent-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        F.when(~is_revisit, F.col("payload").cast("string")).alias("html"),
    )


def _create_output_folder(pages: DataFrame, folder: str) -> str:
    fs, hadoop_path = filesystem.resolve_hadoop_path(pages.sparkSession, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder} exists already.")
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def _with_revisit_references(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and, for duplicates, ``refers_to``. Groups by digest rather than by full payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed.filter(F.length("payload") >= revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    original_id = F.col("original")
    return lookup(
        hashed, store(duplicates.drop("copies"), "repeated-payloads"), ["content"]
    ).withColumns(
        {
            "refers_to": F.when(~original_id.eqNullSafe(F.col("page_id")), original_id),
            "digest": F.sha1("payload"),
        }
    )


def _build_record(date: str) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_head = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _escape_url(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("refers_to"))),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_head, body, F.lit(RECORD_END)
    )


def _format_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from the page id and digest, so a revisit can reference its response without a join."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    unsafe_chars = r"[\x00-\x20\x7F]"

    def escape(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_chars), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    return F.when(
        url.rlike(unsafe_chars), F.array_join(F.transform(F.split(url, ""), escape), "")
    ).otherwise(url)
