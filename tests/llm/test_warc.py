"""Tests for writing pages to WARC archives and reading them back, including payloads with embedded WARC records."""

import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwise.llm.warc_files import open_range
from reelwise.llm.warc_pages import archived_pages, write_pages
from reelwise.llm.warc_reader import (
    UNREADABLE,
    candidate_records,
    list_archives,
    read_warc,
)
from reelwise.session import create_small_df
from tests.llm.support import sort_rows, random_text, collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize(("gzip_level", "range_bytes"), [(None, 1_500), (6, 1 << 20)])
def test_round_trip_with_revisits(shuffling_spark, tmp_path, gzip_level, range_bytes):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_records = record(b"inner").decode() * 60
    html_by_id = {
        1: large_html,
        2: small_html,
        3: large_html,
        4: small_html,
        5: None,
        6: "",
        7: embedded_records,
        8: random_text(3_000, 1),
        None: large_html,
    }
    rows = [
        (i, f"http://host.example/{i}", html)
        for i, html in [*html_by_id.items(), (1, large_html), (3, large_html)]
    ]
    pages = create_small_df(shuffling_spark, rows, SCHEMA).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    archives = write_pages(
        pages, str(tmp_path / "with space%20"), gzip_level=gzip_level
    )

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        record_fields = (
            ("revisit", 3, url, None)
            if is_revisit
            else ("response", None, url, html or "")
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    assert collect_sorted_tuples(
        archived_pages(read_warc(archives, range_bytes))
    ) == sort_rows(build_expected_row(*row) for row in rows)


def test_output_conforms_to_warc_spec(spark, tmp_path):
    rows = [
        (1, "http://host.example/a b\r\nContent-Length: 0", "y" * 1_000),
        (2, None, "y" * 1_000),
    ]
    write_pages(create_small_df(spark, rows, SCHEMA).coalesce(1), str(tmp_path / "out"))
    [file] = Path(tmp_path, "out").glob("*.warc.gz")
    data = gzip.decompress(file.read_bytes())
    headers = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        size = int(headers[-1]["Content-Length"])
        assert (
            version == "WARC/1.1"
            and data.startswith(b"HTTP/1.1 200")
            and data[size : size + 4] == b"\r\n\r\n"
        )
        data = data[size + 4 :]
    revisit, response = headers
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Target-URI"]
        == "http://host.example/a%20b%0D%0AContent-Length:%200"
    )
    assert response["WARC-Target-URI"] == "about:blank"
    with pytest.raises(FileExistsError):
        write_pages(create_small_df(spark, rows, SCHEMA), str(tmp_path / "out"))


@pytest.mark.parametrize("name", ["nested.warc", "nested.warc.gz"])
def test_embedded_records_are_candidates_but_not_returned(spark, tmp_path, name):
    def serialize_record(block):
        return (
            gzip.compress(record(block), compresslevel=0)
            if name.endswith(".gz")
            else record(block)
        )

    # The last embedded record ends at the same offset as the outer one, so a chain of false candidates leads to a real record.
    blocks = [
        serialize_record(b"quoted") * (3 * i) + record(b"%d" % i)[:-4] for i in range(8)
    ]
    (tmp_path / name).write_bytes(b"".join(map(serialize_record, blocks)))
    archives = list_archives(spark, str(tmp_path))
    assert candidate_records(archives, 257).count() > 10 * len(blocks)
    assert [
        row.payload for row in read_warc(archives, 257).orderBy("offset").collect()
    ] == blocks


def test_corrupt_records_are_reported_as_unreadable(spark, tmp_path):
    # These files are deliberately corrupted for the test.
    valid_record = record(b"good")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_record)[:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").write_bytes(b"")
    archives = list_archives(spark, str(tmp_path))
    records = read_warc(archives.union(archives), 40).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    assert collect_sorted_tuples(records, "path", "offset", "record_type") == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", len(valid_record), UNREADABLE),
        ("cut.warc.gz", 0, UNREADABLE),
        ("junk.warc", 0, UNREADABLE),
    ]


def test_candidate_validation_does_not_buffer_content(tmp_path):
    large_block = bytes(32 << 20)
    path = tmp_path / "large.warc.gz"
    # All but the first are deliberately malformed: no record, two records in one gzip member, and an incorrect Content-Length.
    contents = [
        record(large_block),
        large_block,
        record(b"first") + record(large_block),
        record(b"x").replace(b": 1", b": " + b"9" * 18),
    ]
    for content, is_record in zip(contents, [True, False, False, False], strict=True):
        length = path.write_bytes(gzip.compress(content, compresslevel=1))
        with open_range(str(path), 0, length) as reader:
            tracemalloc.start()
            parsed_record = reader.record_at(0, with_block=False)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            assert peak_bytes < 1 << 20
            assert (parsed_record and parsed_record.successor) == (
                length if is_record else None
            )
            assert (reader.record_at(0, with_block=True) is not None) == is_record


def test_reads_many_large_payloads_from_small_byte_range(spark, tmp_path):
    blocks = [bytes([i]) * (3 << 20) for i in range(7)]
    (tmp_path / "dense.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block)) for block in blocks)
    )
    digests = read_warc(list_archives(spark, str(tmp_path))).select(F.sha1("payload"))
    assert collect_sorted_tuples(digests.toDF("digest")) == sort_rows(
        (hashlib.sha1(block).hexdigest(),) for block in blocks
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        archived_pages(
            read_warc(
                write_pages(create_small_df(spark, [], SCHEMA), str(tmp_path / "out"))
            )
        ).count()
        == 0
    )
