"""Write WARC 1.1 archives with revisit records, and look up records by URL in a capture index.

    <folder>/records/<hash>.warc.gz    one gzip member per record
    <folder>/index/                    see `capture_index`

The index is written last, and only indexed records are considered part of the archive.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.functions.names import div
from sparklingo.llm import urls
from sparklingo.llm.capture_index import BLOCK_LINES, CaptureIndex
from sparklingo.llm.frames import Batches, map_to_rows
from sparklingo.llm.member_files import MemberFolder
from sparklingo.operators.joins import skew_join
from sparklingo.session import repartition_evenly, materialize, scratch_tables
from sparklingo.sources import filesystem

FILE_BYTES = 1_000_000_000
# Below this payload size, a revisit record saves no space over a full response record.
MIN_REVISIT_BYTES = 100
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
# Requested records in the same byte range of this size are read by a single task.
_STRETCH_BYTES = 8 * 1024 * 1024
_LOCATION_COLUMNS = ("file", "offset", "length")
_INDEX_FIELDS_DDL = """
    url string, type string, digest string, file string, offset long, length long,
    original struct<file:string,offset:long,length:long>"""
_WRITE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["id", "refers_to", "url", "date", "digest", "file"], pa.string())
    | {"offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["id", "refers_to", "url", "date", "record_type"], pa.string())
    | {"payload": pa.binary()}
)


def write_archive(
    pages: DataFrame,
    folder: str,
    crawl: str = "crawl",
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Write and index a new archive with one record per (`page_id`, `url`, `html`) row.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls last) is written as
    a response and the others as revisits. Duplicates of the response's row are also responses.

    A null URL is written as `about:blank` and can be looked up with a null URL. The record date is
    `fetched_at`, defaulting to the current time, and the record ID combines `crawl` and the page
    ID. Empty input produces an empty archive. Raises `FileExistsError` if `folder` already
    contains an archive.
    """
    spark = pages.sparkSession
    archive = Archive(spark, filesystem.resolve_path(spark, folder)[1].toString())
    if filesystem.exists(spark, f"{archive.folder}/index/pages"):
        raise FileExistsError(f"{folder} already holds an archive.")
    with scratch_tables(spark):
        captures = _join_revisit_originals(
            _build_captures(pages, crawl), min_revisit_bytes
        )
        write_results = _write_records(
            captures, f"{archive.folder}/records", file_bytes
        )
        archive.index.build(
            _build_index_entries(materialize(write_results, "warc-records")),
            block_lines,
        )
    return archive


@dataclass(frozen=True)
class Archive:
    """An indexed WARC archive at the fully qualified path `folder`."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        """The capture index covering all records."""
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def captures_of(self, urls_df: DataFrame) -> DataFrame:
        """Return each index entry whose SURT key matches a `url` in `urls_df`, exactly once."""
        return self._entries(urls_df, F.concat(urls.surt_key(F.col("url")), F.lit(" ")))

    def captures_under(self, domains_df: DataFrame) -> DataFrame:
        """Return the index entries for each distinct `domain`, including its subdomains."""
        host = urls.reversed_host(F.col("domain"))
        return self._entries(
            domains_df, F.explode(F.array(*(F.concat(host, F.lit(c)) for c in "),:")))
        )

    def read(self, entries: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries using range reads.

        Returns `page_id`, `url`, `fetched_at`, `record_type`, `refers_to` and `payload`. Revisits
        resolve to the payload of the original response. A digest mismatch fails the job.
        """
        folder = f"{self.folder}/records"

        def read_records(batches: Batches) -> Iterator[tuple]:
            with MemberFolder(folder) as files, MemberFolder(folder) as original_files:
                read_original = lru_cache(4)(
                    lambda **location: _parse_record(original_files.read(**location))[1]
                )
                for entry in (
                    entry for batch in batches for entry in batch.to_pylist()
                ):
                    headers, payload = _parse_record(
                        files.read(*(entry[name] for name in _LOCATION_COLUMNS))
                    )
                    if headers["WARC-Type"] == "revisit":
                        payload = read_original(**entry["original"])
                    if (
                        hashlib.sha256(payload).hexdigest()
                        not in headers["WARC-Payload-Digest"]
                    ):
                        raise ValueError(
                            f"The payload of {headers['WARC-Record-ID']} is damaged."
                        )
                    ids = headers["WARC-Record-ID"], headers.get("WARC-Refers-To")
                    yield *ids, entry["url"], headers["WARC-Date"], headers[
                        "WARC-Type"
                    ], payload

        offset_bucket = div(F.col("offset"), _STRETCH_BYTES)
        partitioned = repartition_evenly(
            entries.select("url", *_LOCATION_COLUMNS, "original"), "file", offset_bucket
        )
        sorted_entries = partitioned.sortWithinPartitions("file", "offset")
        return map_to_rows(sorted_entries, read_records, _RECORD_SCHEMA).select(
            _extract_page_id("id").alias("page_id"),
            "url",
            F.col("date").cast("timestamp").alias("fetched_at"),
            "record_type",
            _extract_page_id("refers_to").alias("refers_to"),
            "payload",
        )

    def _entries(self, lookup_df: DataFrame, prefix: Column) -> DataFrame:
        lines = self.index.starting_with(lookup_df.select(prefix.alias("prefix")))
        return lines.select(
            "key",
            "timestamp",
            F.inline(F.array(F.from_json("fields", _INDEX_FIELDS_DDL))),
        )


def _build_captures(pages: DataFrame, crawl: str) -> DataFrame:
    fetched_at = F.col("fetched_at") if "fetched_at" in pages.columns else F.lit(None)
    timestamp = F.coalesce(
        fetched_at.cast("string").try_cast("timestamp"), F.lit(datetime.now(UTC))
    )
    utc_timestamp = F.convert_timezone(
        None, F.lit("UTC"), timestamp.cast("timestamp_ntz")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.coalesce("page_id", F.lit(2**63 - 1)).alias("rank"),
        F.format_string("<urn:capture:%s:%s>", F.lit(quote(crawl)), "page_id").alias(
            "id"
        ),
        "url",
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )


def _join_revisit_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` capture that each revisit refers to. Aggregates digests, not payloads."""
    first_capture = F.min(F.struct("rank", "id", "url", "date"))
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    joined = skew_join(
        captures,
        materialize(duplicate_digests.drop("n"), "originals"),
        ["digest"],
        "left",
    )
    return joined.withColumn(
        "original", F.expr("if(original.id != id, original, NULL)")
    )


def _write_records(captures: DataFrame, folder: str, file_bytes: int) -> DataFrame:
    def serialize_batches(batches: Batches) -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            for row in batch.to_pylist():
                refers_to = row["original"] and row["original"]["id"]
                yield (
                    row["id"],
                    refers_to,
                    row["url"],
                    row["date"],
                    row["digest"],
                ), _serialize_record(row)

    def write_partition(batches: Batches) -> Iterator[tuple]:
        with MemberFolder(folder) as files:
            for written_members in files.write(
                serialize_batches(batches), ".warc.gz", file_bytes
            ):
                yield from (
                    (*metadata, *location) for metadata, location in written_members
                )

    return map_to_rows(captures, write_partition, _WRITE_RESULT_SCHEMA)


def _build_index_entries(write_results: DataFrame) -> DataFrame:
    """Build index entries. Revisits include their response's location to avoid a second lookup."""
    responses = (
        write_results.filter("refers_to IS NULL")
        .groupBy(F.col("id").alias("refers_to"), "digest")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("original"))
    )
    record_type = F.nvl2("refers_to", F.lit("revisit"), F.lit("response")).alias("type")
    entries = skew_join(
        write_results, responses, ["refers_to", "digest"], "left"
    ).select(
        urls.surt_key(F.col("url")).alias("key"),
        F.regexp_replace("date", "[^0-9]", "").alias("timestamp"),
        F.to_json(
            F.struct("url", record_type, "digest", *_LOCATION_COLUMNS, "original")
        ).alias("fields"),
    )
    return materialize(entries, "index-entries")


def _serialize_record(capture: dict) -> bytes:
    original = capture["original"]
    block = (
        _HTTP_HEADER_TEMPLATE % len(capture["payload"])
        + _DOUBLE_CRLF
        + (b"" if original else capture["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP response body."""
    raw_headers, _, rest = record.partition(_DOUBLE_CRLF)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_DOUBLE_CRLF)[2]


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _extract_page_id(record_id_column: str) -> Column:
    return F.regexp_extract(record_id_column, "([^:]*)>$", 1).try_cast("long")
