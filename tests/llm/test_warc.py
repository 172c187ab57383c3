"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import queries, warc
from watchfloor.llm.warc_format import ArchiveError, FrameReader, parse_record

SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-01\r\n"
    b"WARC-Target-URI: http://example.org/\r\nNote: folded\r\n over\r\n"
    b"WARC-Payload-Digest: sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest())
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic_variant, data):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(data)) + data


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.ZstdCompressionDict(RECORD * 2)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    archive = (
        make_skippable_frame(0xD, pack(RECORD * 2))
        + frame
        + make_skippable_frame(1, b"x" * 40_000)
        + frame
    )
    assert list(FrameReader(io.BytesIO(archive))) == [RECORD, RECORD]
    with pytest.raises(ArchiveError):
        list(FrameReader(io.BytesIO(frame)))


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "WARC header"),
        (RECORD.replace(b"WARC-Date", b"Date"), "Missing header warc-date"),
        (RECORD.replace(b"Note:", b"Note"), "Malformed header"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length is 4"),
        (RECORD[:-1], "blank line"),
        (RECORD * 2, "Content-Length is 5"),
    ],
)
def test_rejects_invalid_headers_and_lengths(damaged, message):
    assert parse_record(RECORD).headers["note"] == "folded over"
    with pytest.raises(ArchiveError, match=message):
        parse_record(damaged)


def test_corruption_raises_in_strict_mode_and_is_otherwise_reported_by_offset(
    spark, tmp_path
):
    valid_frame, corrupt_frame = map(
        zstandard.compress, (RECORD, RECORD.replace(b"hello", b"jello"))
    )
    (tmp_path / "a 100%.warc.zst").write_bytes(
        corrupt_frame + valid_frame + valid_frame[:-3]
    )
    (tmp_path / "empty.warc.zst").touch()
    archives = warc.list_archives(spark, str(tmp_path))
    assert_rows_equal(
        warc.read_archives(archives, strict=False).select("offset", "payload", "error"),
        [
            (0, None, "The payload doesn't match its digest"),
            (len(corrupt_frame), b"hello", None),
            (len(corrupt_frame + valid_frame), None, "The archive ends inside a frame"),
        ],
    )
    with pytest.raises(Exception, match="at byte 0: The payload"):
        warc.read_archives(archives).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (row[0], "http://example.org/é\r\nWARC-Type: x", row[1])
        for row in corpus.make_edge_case_rows()
    ]
    rows += [
        (n, None, corpus.generate_text(n if n % 3 else 0, 80)) for n in range(1, 300)
    ]
    rows += [(400 + n, "", "é" * 49 + "xx"[: n // 2 + 1]) for n in range(4)]
    rows += [
        (500, None, "\r\n\r\nWARC/1.1\r\n\r\n"),
        (None, None, corpus.generate_text(0, 80)),
    ]
    pages = corpus.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    output_dir = tmp_path / "new archives"
    warc.write_archives(pages, str(output_dir), archive_bytes=40_000)
    archive_paths = sorted(output_dir.glob("*.warc.zst"))
    assert len(archive_paths) > 2 and archive_paths[0].read_bytes().startswith(
        make_skippable_frame(0xD, b"")[:4]
    )
    (output_dir / "failed attempt.warc.zst").write_bytes(archive_paths[0].read_bytes())

    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    expected = []
    for page_id, payload in payloads:
        canonical_id = min(
            (n for n, other in payloads if other == payload and n), default=None
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, *type_and_ref, len(payload), hashlib.sha256(payload).hexdigest())
        )
    index = warc.index_pages(
        warc.read_archives(warc.list_archives(spark, str(output_dir)))
    )
    assert_rows_equal(index.drop("url", "archive", "offset"), expected)
    assert collect_sorted_rows(index.select("url").distinct()) == [
        ("about:blank",),
        ("http://example.org/%C3%A9%0D%0AWARC-Type:%20x",),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(output_dir))


@pytest.mark.parametrize(
    "rows", [[], [(1, "http://example.org/", "too few for a dictionary")]]
)
def test_empty_and_single_row_tables_round_trip(spark, tmp_path, rows):
    archives = warc.write_archives(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path / "new")
    )
    assert warc.index_pages(warc.read_archives(archives)).count() == len(rows)


def test_report_matches_sql(spark, sample_dir):
    result = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, sample_dir)


def test_report_marks_duplicate_payloads_of_at_least_100_bytes_as_revisits(
    spark, tmp_path
):
    pages = {3: "é" * 50, 1: "é" * 50, 2: "x" * 99, 4: "x" * 99, 5: None}
    pages_df = spark.createDataFrame(
        [(n, None, html) for n, html in pages.items()], SCHEMA
    )
    pages_df.coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, html in pages.items():
        payload = (html or "").encode()
        type_and_ref = ("revisit", 1) if page_id == 3 else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)
