"""Test that WARC archives round-trip losslessly. All pages and corrupted archives are synthetic."""

import gzip
import hashlib
import json
import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from panhouse.llm.queries import archived_pages, read_corpus_table
from panhouse.llm.warc import (
    list_archives,
    normalise_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def record(block, kind="resource"):
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_reference_listing(pages):
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    listing = []
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 100 and page_id is not None and min(matching_ids) < page_id
        )
        type_and_ref = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        listing.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return Counter(listing)


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        record(b"a record inside a record"),
        random.Random(0).randbytes(3 << 20),
        b"end",
    ]
    source = tmp_path / "in 100%"
    target = tmp_path / "out é"
    source.mkdir()
    (source / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(map(record, blocks))))
    (source / "nothing.warc.gz").write_bytes(gzip.compress(b""))
    archives = list_archives(spark, str(source))
    for _ in range(2):
        splits = normalise_archives(
            archives.union(archives), str(target), split_bytes=1000
        )
    archive, sidecar = sorted(target.glob("crawl-*"))
    compressed, end = archive.read_bytes(), 0
    for block, line in zip(blocks, sidecar.read_text().splitlines(), strict=True):
        entry = json.loads(line)
        assert entry["offset"] == end
        end += entry["length"]
        assert zlib.decompress(compressed[entry["offset"] : end], 31) == record(block)
    assert end == len(compressed) and splits.count() == 2
    assert sorted(
        bytes(row.payload) for row in read_records(splits).collect()
    ) == sorted(blocks)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(b"x" * 99)[:-20]),
        gzip.compress(b"<html>"),
        gzip.compress(record(b""))[:-9],
    ],
    ids=["short record", "no record", "short stream"],
)
def test_corrupted_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="BrokenArchiveError.*bad.warc.gz"):
        normalise_archives(list_archives(spark, str(tmp_path)), str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())


def test_written_archives_are_single_streams_of_bounded_size(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a/", generate_text(100, n)) for n in range(9)], SCHEMA
    )
    assert (
        write_archives(pages_df.coalesce(1), str(tmp_path), archive_bytes=2500).count()
        == 3
    )
    for archive in tmp_path.iterdir():
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 3
        assert decompressor.eof and not decompressor.unused_data


@pytest.mark.parametrize(
    "pages",
    [
        [],
        [
            *(
                (page_id, "http://a/\r\nWARC-Type: x", "é" * 50)
                for page_id in (5, -3, 9, 9, None)
            ),
            *((page_id, None, "a" * 99) for page_id in (10, 11)),
            (12, "", None),
            (13, "http://é/", ""),
            (14, "http://a/", generate_text(300_000) + "\r\n\r\nWARC/1.1\r\n"),
        ],
    ],
    ids=["empty", "odd"],
)
def test_handles_edge_case_pages(spark, tmp_path, pages):
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = archived_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == build_reference_listing(pages)


def test_query_lists_every_page(spark, season_dir):
    pages = (
        read_corpus_table(spark, season_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert Counter(
        map(tuple, archived_pages(spark, season_dir).collect())
    ) == build_reference_listing(pages)
