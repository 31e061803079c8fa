"""Store web pages as WARC 1.1 archives with payload deduplication and a capture index.

The output directory contains ``records/*.warc.gz``, where each record is a separate gzip member,
and the ``index``. Each index line holds the URL's SURT key, the page id and a JSON object with the
record's location. Each task attempt writes uniquely named files and only files referenced by the
index are read, so failed or retried tasks are safe.
"""

import gzip
import hashlib
import json
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from homefeed.llm.arrays import Batches, rows_to_batches
from homefeed.llm.capture_index import CaptureIndex, surt_key
from homefeed.llm.tables import text_or_empty
from homefeed.operators.skew import LookupTable
from homefeed.sources.raw_files import open_filesystem
from homefeed.storage.paths import Location
from homefeed.storage.scratch import stage

_DOUBLE_CRLF = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CAPTURE_SCHEMA = (
    "url string, type string, digest string, file string, offset long, length long"
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing an archive.

    Attributes:
        min_revisit_bytes: smaller payloads are not deduplicated, as a revisit would save no space.
        file_bytes: file size at which the writer rolls over to a new file.
        block_lines: number of captures per index block.
        gzip_level: compression level, from 1 (fastest) to 9 (smallest).
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 2**30
    block_lines: int = 512
    gzip_level: int = 4


def _serialize_record(
    fields: dict[str, object], block: bytes, gzip_level: int
) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header, _DOUBLE_CRLF, block, _DOUBLE_CRLF]), gzip_level, mtime=0
    )


def _encode_target_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or _PLACEHOLDER_URL


def _serialize_page(page: dict, date: str, gzip_level: int) -> bytes:
    fields = {
        "WARC-Type": page["type"],
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(page["payload"]) + _DOUBLE_CRLF
    if page["type"] == "response":
        return _serialize_record(fields, block + page["payload"], gzip_level)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["first_id"],
        "Refers-To-Capture": page["first_key"],
    }
    return _serialize_record(fields, block, gzip_level)


def _write_records(
    root: str, date: str, layout: ArchiveConfig, batches: Batches
) -> Batches:
    pages = (page for batch in batches for page in batch.to_pylist())

    def write_warc_file(first_page: dict) -> Iterator[dict]:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        warcinfo = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>"}
        warcinfo |= {"WARC-Date": date, "Content-Type": "application/warc-fields"}
        with open_filesystem(root).open_output_stream(
            file_name, compression=None
        ) as file:
            file.write(
                _serialize_record(
                    warcinfo, b"software: homefeed\r\n", layout.gzip_level
                )
            )
            for page in chain([first_page], pages):
                record = _serialize_page(page, date, layout.gzip_level)
                capture = {field: page[field] for field in ("url", "type", "digest")}
                capture |= {
                    "file": file_name,
                    "offset": file.tell(),
                    "length": len(record),
                }
                file.write(record)
                yield {"line": f"{page['key']} {json.dumps(capture)}"}
                if file.tell() >= layout.file_bytes:
                    return

    return rows_to_batches(chain.from_iterable(map(write_warc_file, pages)))


def _read_record(file: pa.NativeFile, capture: dict) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields and HTTP payload using a single range read."""
    record = gzip.decompress(file.read_at(capture["length"], capture["offset"]))
    header, _, body = record.partition(_DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(_DOUBLE_CRLF)[2]


def _read_pages(root: str, new_reader: partial, batches: Batches) -> Batches:
    fs, index = open_filesystem(root), new_reader()

    @lru_cache(16)
    def resolve_revisit_payload(key: str, digest: str) -> bytes:
        prefix = f"{key} ".encode()
        for line in index.find(prefix):
            capture = json.loads(line[len(prefix) :])
            if (capture["type"], capture["digest"]) == ("response", digest):
                with fs.open_input_file(capture["file"]) as file:
                    return _read_record(file, capture)[1]
        raise LookupError(f"the archive lacks the revisited capture {key}")

    def read_page(file: pa.NativeFile, capture: dict) -> dict:
        fields, payload = _read_record(file, capture)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "revisit":
            payload = resolve_revisit_payload(fields["Refers-To-Capture"], digest)
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {capture['url']} does not have its digest"
            )
        ids = {
            "page_id": fields.get("Page-ID"),
            "refers_to": fields.get("Refers-To-Page-ID"),
        }
        return {name: value and int(value) for name, value in ids.items()} | {
            "url": capture["url"],
            "record_type": fields["WARC-Type"],
            "payload_digest": digest,
            "payload": payload,
        }

    def iter_pages() -> Iterator[dict]:
        captures = (capture for batch in batches for capture in batch.to_pylist())
        for file_name, file_captures in groupby(captures, key=itemgetter("file")):
            with fs.open_input_file(file_name) as file:
                yield from (read_page(file, capture) for capture in file_captures)

    return rows_to_batches(iter_pages(), _PAGE_SCHEMA, size=256)


def _capture_key(url_col: str, page_id_col: str) -> Column:
    page_id_str = F.coalesce(F.col(page_id_col).cast("long").cast("string"), F.lit("-"))
    return F.concat_ws(" ", surt_key(F.col(url_col)), page_id_str)


def _with_record_types(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        text_or_empty("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    eligible_df = records_df.where(F.length("payload") >= min_revisit_bytes)
    canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
        "first"
    )
    duplicates_df = (
        eligible_df.groupBy("digest")
        .agg(canonical_page, F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = duplicates_df.selectExpr(
        "digest", "first.page_id AS first_id", "first.url AS first_url"
    )
    duplicates_df = duplicates_df.withColumn(
        "first_key", _capture_key("first_url", "first_id")
    )
    is_response = F.expr(
        "first_url IS NULL OR (first_id <=> page_id AND first_url = url)"
    )
    record_type = F.when(is_response, "response").otherwise("revisit")
    joined_df = LookupTable(duplicates_df, ["digest"]).join(records_df, "left")
    return joined_df.withColumns(
        {"type": record_type, "key": _capture_key("url", "page_id")}
    )


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive stored in a directory that must be accessible to all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        path: str,
        layout: ArchiveConfig = ArchiveConfig(),
        captured_at: datetime | None = None,
    ) -> "WebArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

        The payload is the full HTML in UTF-8. Among rows with identical payloads, the first by id
        (nulls last) and then URL is written as a response record, as are its exact duplicates; the
        rest become revisit records that refer to it. A null HTML or URL is treated as empty, and
        an empty URL is recorded as ``about:blank``. Other columns are ignored, and empty input
        produces an empty archive. ``captured_at`` defaults to the current time.
        """
        root = Location(pages_df.sparkSession, path)
        if root.exists():
            raise FileExistsError(root.uri)
        root.child("records").create_folder()
        date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_fn = partial(_write_records, root.child("records").uri, date, layout)
        lines_df = _with_record_types(pages_df, layout.min_revisit_bytes).mapInArrow(
            write_fn, "line string"
        )
        CaptureIndex.write(stage(lines_df), f"{path}/index", layout.block_lines)
        return cls(pages_df.sparkSession, path)

    def _index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.path}/index")

    def _captures(self, queries_df: DataFrame, prefix: Column) -> DataFrame:
        lines_df = self._index().search(queries_df.select(prefix.alias("prefix")))
        capture = F.from_json(F.split("line", " ", 3)[2], _CAPTURE_SCHEMA)
        return lines_df.select(capture.alias("capture")).select("capture.*")

    def captures_of_pages(self, pages_df: DataFrame) -> DataFrame:
        """Look up index entries by distinct ``url`` and ``page_id``, for use with :meth:`read`."""
        return self._captures(
            pages_df, F.concat(_capture_key("url", "page_id"), F.lit(" "))
        )

    def captures_of_urls(
        self, urls_df: DataFrame, *, as_prefixes: bool = False
    ) -> DataFrame:
        """Look up all index entries for each ``url``, matching by key prefix if ``as_prefixes``."""
        key = surt_key(F.col("url"))
        return self._captures(
            urls_df, key if as_prefixes else F.concat(key, F.lit(" "))
        )

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read the captured pages using range reads, resolving revisits to their original payload.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
        ``payload``. A payload digest mismatch fails the job.
        """
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = captures_df.repartition(
            num_partitions, "file", F.shiftright("offset", 20)
        )
        records_uri = Location(self.spark, f"{self.path}/records").uri
        read_fn = partial(_read_pages, records_uri, self._index().reader_factory())
        sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
        return sorted_df.mapInArrow(read_fn, from_arrow_schema(_PAGE_SCHEMA))
