"""Tests for WARC archives: lossless round trips, standard Zstandard compatibility and corruption detection."""

import base64
import hashlib
import io
import re
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from noticemill.llm.seekable_zstd import SeekableReader, SeekableWriter
from noticemill.llm.warc import archived_pages, read_archive, write_archive
from tests.llm.brute_force import encode_text
from tests.llm.texts import (
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def compute_expected_rows(rows, min_revisit_bytes=0):
    for page_id, html in rows:
        payload = encode_text(html)
        canonical_id = max(
            {other_id for other_id, text in rows if encode_text(text) == payload}
            - {None},
            default=None,
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if canonical_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture
def pages(table):
    return table(
        [(n, f"http://example.com/{n}", generate_text(n, 100)) for n in range(60)],
        PAGES_SCHEMA,
    ).coalesce(1)


def test_archived_pages_match_brute_force_on_corpus(spark, corpus, stored):
    report = archived_pages(spark, corpus).select(*REPORT_COLUMNS)
    assert to_sorted_tuples(report) == to_sorted_tuples(
        compute_expected_rows(stored("pages", "page_id", "html"))
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_rows_round_trip(spark, table, tmp_path, min_revisit_bytes):
    rows = [
        *make_edge_case_rows(),
        (20, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    ]
    urls = {1: None, 2: "", 20: "http://example.com/é x\r\nWARC-Type: revisit"}
    edge_case_pages = table(
        [
            (page_id, urls.get(page_id, "http://a/?b=%20"), html)
            for page_id, html in rows
        ],
        PAGES_SCHEMA,
    )
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        with_conflicting_columns(edge_case_pages), archive_dir, min_revisit_bytes
    )

    records = read_archive(spark, archive_dir).collect()
    assert to_sorted_tuples(
        [row[name] for name in REPORT_COLUMNS] for row in records
    ) == to_sorted_tuples(compute_expected_rows(rows, min_revisit_bytes))
    payloads = {row.record_id: row.payload for row in records}
    resolved = [
        (row.page_id, payloads[row.refers_to_record_id or row.record_id])
        for row in records
    ]
    assert to_sorted_tuples(resolved) == to_sorted_tuples(
        (page_id, encode_text(html)) for page_id, html in rows
    )
    escaped_url = "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert {row.url for row in records} == {
        "about:blank",
        "http://a/?b=%20",
        escaped_url,
    }


def test_bundles_are_standard_compressed_warc_files(pages, tmp_path):
    captured_at = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
    write_archive(
        pages,
        str(tmp_path),
        captured_at=captured_at,
        frame_bytes=3000,
        bundle_bytes=8000,
    )
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    record_types = []
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                b"WARC-Date: 2025-01-02T12:00:00Z" in header
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            record_types.append(re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1])
            remaining = remaining[content_length + 4 :]
    assert len(bundles) > 1 and sorted(record_types) == [b"response"] * 60 + [
        b"warcinfo"
    ] * len(bundles)


def test_record_lookup_reads_only_its_own_frame(spark, pages, tmp_path):
    index = write_archive(pages, str(tmp_path), frame_bytes=3000)
    [bundle] = tmp_path.glob("bundles/*")
    with bundle.open("r+b") as file:
        file.seek(100)
        file.write(b"damage to the first frame")
    (tmp_path / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(
        b"half a bundle"
    )

    [record] = read_archive(
        spark, str(tmp_path), index.filter("page_id = 41")
    ).collect()
    assert record.payload == generate_text(41, 100).encode()
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_reads_as_empty_and_is_not_overwritten(
    spark, table, pages, tmp_path
):
    write_archive(table([], PAGES_SCHEMA), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_seek_table_matches_zstd_seekable_format():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=4)
    assert [writer.append(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    assert (
        file.getvalue()[-41:-33].hex() == "5e2a4d1821000000"
        and file.getvalue()[-9:].hex() == "0200000080b1ea928f"
    )
    reader = SeekableReader(file)
    assert [reader.frame(frame_index) for frame_index in range(len(reader))] == [
        b"abcde",
        b"f",
    ]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(file.getvalue()[:-1]))
