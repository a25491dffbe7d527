"""Test WARC archives by round trip and by parsing the raw files. All pages are synthetic."""

import gzip
import hashlib
import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from sparklingo.llm import queries
from sparklingo.llm.member_files import MemberFolder
from sparklingo.llm.warc import write_archive
from tests.frames import make_df, collect_rows, read_stored_rows
from tests.llm.corpus import with_conflicting_columns, write_table

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp"
FETCHED_AT = datetime(2026, 3, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Archive 600 pages in small files and index blocks; 200 share the same URL and payload."""
    rows = [(i, "http://hot.test/", "same " * 30, FETCHED_AT) for i in range(200)]
    hosts = ["a.test", "blog.a.test", "a.test:8080", "ab.test"]
    rows += [
        (i, f"http://{hosts[i % 4]}/{i}", f"page {i}", FETCHED_AT)
        for i in range(200, 600)
    ]
    archive_dir = tmp_path_factory.mktemp("crawl 100%")
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    return archive_dir, write_archive(
        pages_df, str(archive_dir), file_bytes=9000, block_lines=7
    )


def test_round_trip_preserves_all_payloads(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_stored_rows(sample_dir, "pages")]
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        warc_like_payload,
        "long " * 400_000,
        rows[0][2],
    ] * 2
    long_url = "http://a.test/" + "p" * 3000
    urls = [
        None,
        "",
        "a.test/\r\nWARC-Type: x",
        "  \U0001f600",
        long_url,
        long_url + "q",
    ]
    rows += [(-i, urls[i % 6], html) for i, html in enumerate(payloads, start=1)]
    data_dir = write_table(
        tmp_path, "pages", **dict(zip(["page_id", "url", "html"], zip(*rows)))
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            min(row[0] for row in rows if row[2] == html)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert sorted(queries.archived_pages(spark, data_dir).collect()) == sorted(expected)


def test_record_files_are_valid_warc(crawl):
    record_types = []
    for path in (crawl[0] / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-03-01T12:00:00Z" in header
            )
            assert (
                remaining.startswith(b"HTTP/1.1 200")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        401,
        199,
    )


def test_block_index_is_sparse_and_blocks_are_sorted(crawl):
    index_dir, lines = crawl[0] / "index", []
    index_pages = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in index_dir.glob("*.idx.gz")
    ]
    blocks = sum(index_pages, [])
    for _, _, filename, offset, length in sorted(blocks):
        lines += gzip.decompress(
            (index_dir / filename).read_bytes()[offset : offset + length]
        ).splitlines()
    assert len(lines) == 600 and len(blocks) < 100
    assert [line.split()[0] for line in lines] == sorted(
        line.split()[0] for line in lines
    )


def test_url_and_domain_lookups_return_exactly_the_matching_captures(spark, crawl):
    archive = crawl[1]
    lookup_urls = [
        "HTTPS://www.hot.test#x",
        "http://hot.test/",
        "a.test/204",
        "a.test/20",
        "z.z",
        None,
    ]
    actual = collect_rows(
        archive.read(
            archive.captures_of(make_df(spark, "url string", zip(lookup_urls)))
        )
    )
    assert sorted(row["page_id"] for row in actual) == [*range(200), 204]
    assert {
        (row["payload"], row["refers_to"], row["fetched_at"]) for row in actual
    } == {
        (b"same " * 30, None, FETCHED_AT),
        (b"same " * 30, 0, FETCHED_AT),
        (b"page 204", None, FETCHED_AT),
    }
    domain_captures = archive.captures_under(
        make_df(spark, "domain string", [("a.test",), (None,)])
    ).collect()
    assert len(domain_captures) == 300 and not any(
        "ab.test" in row.url for row in domain_captures
    )


def test_handles_null_and_duplicate_ids_and_raises_on_overwrite_or_corruption(
    spark, tmp_path
):
    rows = [(page_id, "u", "x" * 100, None) for page_id in (None, 5, 5, 9)]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    archive = write_archive(pages_df, str(tmp_path))
    records_df = archive.read(archive.captures_of(pages_df)).select(
        "page_id", "refers_to"
    )
    assert sorted(records_df.collect(), key=str) == [
        (5, None),
        (5, None),
        (9, 5),
        (None, 5),
    ]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))
    # Deliberately corrupt the record files.
    for path in (tmp_path / "records").iterdir():
        path.write_bytes(path.read_bytes()[:40] + b"torn" + path.read_bytes()[44:])
    with pytest.raises(PythonException):
        records_df.distinct().collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert (
        archive.read(
            archive.captures_of(make_df(spark, "url string", [("u",)]))
        ).collect()
        == []
    )


def test_writes_are_idempotent_on_task_retry(tmp_path):
    members = [(i, b"record %d" % i) for i in range(20)]
    with MemberFolder(f"file:{tmp_path}") as folder:
        first_attempt, retry = (
            list(folder.write(members, ".gz", 100)) for _ in range(2)
        )
        assert [
            (i, folder.read(*location))
            for file_entries in retry
            for i, location in file_entries
        ] == members
    assert (
        first_attempt == retry
        and len(list(tmp_path.iterdir())) == len(first_attempt) > 1
    )
