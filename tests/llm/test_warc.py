"""Test WARC round trips, and index lookups against a full scan. All pages are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from homefeed.llm.capture_index import CaptureIndex, surt_key
from homefeed.llm.queries import archived_pages
from homefeed.llm.statements import ARCHIVED_PAGES_SQL
from homefeed.llm.warc import ArchiveConfig, WebArchive
from tests.llm.support import assert_matches_query, table, with_conflicting_columns
from tests.support import assert_same_rows, values

BODY = "é" * 50
# The last field is the page id that the revisit record must refer to, or None for a response.
PAGES = [
    (5, "http://a.example/5", BODY, 2),
    (2, "http://z.example/2", BODY, None),
    (2, "http://z.example/2", BODY, None),
    (2, "http://z.example/2", "other " * 30, None),
    (None, "http://a.example/none", BODY, 2),
    (6, None, "x" * 99, None),
    (7, "", "x" * 99, None),
    (8, "not a url\r\nWARC-Type: fake é", None, None),
    (9, "http://b.example/", "\r\n\r\nWARC/1.1\r\n" * 100_000, None),
    (10, None, "y" * 100, None),
    (11, None, "y" * 100, 10),
    *(
        (page_id, "https://www.hot.example/#top", f"page {page_id}", None)
        for page_id in range(20, 60)
    ),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "odd [1]")
    return WebArchive.write(
        make_pages_df(spark, PAGES),
        path,
        ArchiveConfig(file_bytes=3_000, block_lines=4),
    )


def test_surt_key_starts_with_reversed_host(spark):
    expected = [
        (
            "HTTPS://me@www.Blog.Example.com:443/A?z=1&b=2#top",
            "com,example,blog)/a?b=2&z=1",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("example.com./a b?", "com,example)/a%20b"),
        (None, ")/"),
    ]
    keys_df = table(spark, "url string", expected).select("url", surt_key(F.col("url")))
    assert_same_rows(keys_df.collect(), expected)


def test_pages_round_trip_through_index(spark, archive):
    def build_expected_row(page_id, url, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            url or "",
            record_type,
            refers_to,
            hashlib.sha256(payload).hexdigest(),
            payload,
        )

    actual = archive.read(
        archive.captures_of_pages(make_pages_df(spark, PAGES))
    ).collect()
    assert_same_rows(actual, [build_expected_row(*page) for page in PAGES])


def test_output_files_are_valid_warc(archive):
    files = list(Path(archive.path, "records").iterdir())
    record_types = []
    for file in files:
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            headers = dict(
                line[:-2].split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers[b"Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert {b"WARC-Record-ID", b"WARC-Date"} <= headers.keys()
            assert headers[b"WARC-Type"] != b"revisit" or block.endswith(b"\r\n\r\n")
            record_types.append(headers[b"WARC-Type"])
    counts = [
        record_types.count(record_type)
        for record_type in (b"warcinfo", b"revisit", b"response")
    ]
    assert counts == [len(files), 3, len(PAGES) - 3] and len(files) > 3


def test_url_and_prefix_lookups_span_index_blocks(spark, archive):
    urls_df = table(
        spark, "url string", [("http://hot.example",), ("http://absent.example",)]
    )
    assert values(archive.read(archive.captures_of_urls(urls_df)), "page_id") == list(
        range(20, 60)
    )
    site_df = table(spark, "url string", [("a.example",)])
    assert archive.captures_of_urls(site_df).isEmpty()
    assert archive.captures_of_urls(site_df, as_prefixes=True).count() == 2


def test_prefix_search_reads_only_candidate_blocks(spark, tmp_path):
    lines = sorted(f"{n % 700:o} {n}" for n in range(2_000))
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    index = CaptureIndex.write(
        table(isolated_session, "line string", zip(lines)), f"{tmp_path}/index", 16
    )
    reader = index.reader_factory()()
    assert len(list(tmp_path.glob("index/*.idx"))) > 1
    for prefix in [
        "",
        "!",
        "9",
        *(f"{n:o}{suffix}" for n in range(701) for suffix in ("", " ")),
    ]:
        expected = [line.encode() for line in lines if line.startswith(prefix)]
        assert list(reader.find(prefix.encode())) == expected
        assert (
            not prefix
            or len(list(reader.blocks(prefix.encode()))) <= len(expected) // 16 + 5
        )


def test_read_raises_on_payload_digest_mismatch(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "http://a.example/", "the original text")])
    archive = WebArchive.write(
        pages_df, f"{tmp_path}/archive", ArchiveConfig(gzip_level=0)
    )
    (capture,) = archive.captures_of_pages(pages_df).collect()
    file = tmp_path / "archive/records" / capture.file
    content = file.read_bytes()
    # Corrupt the payload while keeping the record a valid gzip member of the same length.
    tampered_record = gzip.decompress(content[capture.offset :]).replace(
        b"original", b"tampered"
    )
    file.write_bytes(
        content[: capture.offset] + gzip.compress(tampered_record, 0, mtime=0)
    )
    with pytest.raises(PythonException, match="does not have its digest"):
        archive.read(archive.captures_of_pages(pages_df)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive.write(make_pages_df(spark, []), f"{tmp_path}/archive")
    assert archive.read(
        archive.captures_of_pages(make_pages_df(spark, PAGES[:3]))
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_query(archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)
