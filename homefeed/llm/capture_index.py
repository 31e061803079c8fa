"""A two-level index of sorted text lines, like the CDXJ capture indexes used by web archives.

Lines are range-partitioned and sorted. Each task writes its partition as a file of independently
compressed blocks, plus a sparse index with each block's location and first line. A lookup
binary-searches the sparse index, reads only the candidate blocks, and binary-searches those.
"""

import gzip
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.arrays import Batches, rows_to_batches, to_utf8_bytes
from homefeed.sources.raw_files import open_filesystem
from homefeed.storage.paths import Location, escape_glob

# Captures a URL's scheme, host, port, path and query. User info and the fragment are ignored.
_URL_PATTERN = (
    r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
# This byte never occurs in UTF-8, so prefix + this byte sorts after every line with that prefix.
_PREFIX_UPPER_BOUND = b"\xff"


def surt_key(url: Column) -> Column:
    """Build the SURT key that sorts a site's pages together: ``com,example,blog)/path?a=1&b=2``.

    The URL is lowercased, its query parameters are sorted, and the scheme, leading ``www.``,
    default port and fragment are removed. Any string yields a key; null is treated as empty.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    scheme, host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, n) for n in range(1, 6)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\.|\.$", ""), r"\.")
    sorted_query = F.array_join(
        F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"
    )
    return F.concat_ws(
        "",
        F.array_join(F.reverse(host_labels), ","),
        F.when(~F.concat(scheme, port).isin("http:80", "https:443"), port),
        F.lit(")"),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.concat(F.lit("?"), sorted_query),
    )


def _write_index_partition(root: str, block_lines: int, batches: Batches) -> Batches:
    lines = (line for batch in batches for line in to_utf8_bytes(batch["line"]))
    block = list(islice(lines, block_lines))
    if not block:
        return
    fs = open_filesystem(root)
    part = {"first_line": block[0], "part": uuid.uuid4().hex}
    with (
        fs.open_output_stream(f"{part['part']}.cdxj.gz", compression=None) as data_file,
        fs.open_output_stream(f"{part['part']}.idx") as index_file,
    ):
        while block:
            compressed = gzip.compress(
                b"\n".join([*block, b""]), compresslevel=6, mtime=0
            )
            index_file.write(
                b"%d\t%d\t%s\n" % (data_file.tell(), len(compressed), block[0])
            )
            data_file.write(compressed)
            block = list(islice(lines, block_lines))
    yield pa.RecordBatch.from_pylist([part])


def _find_prefix_range(first_lines: list[bytes], prefix: bytes) -> slice:
    """Return the slice of sorted ranges, given their first lines, that may contain the prefix."""
    start = max(bisect_left(first_lines, prefix) - 1, 0)
    return slice(start, bisect_left(first_lines, prefix + _PREFIX_UPPER_BOUND))


class BlockLocation(NamedTuple):
    """The part file and byte range of one compressed block."""

    part: str
    offset: int
    length: int


class IndexReader:
    """Executor-side index reader with LRU caches for sparse indexes and blocks."""

    def __init__(self, root: str, parts: list[tuple[bytes, str]]):
        self._folder = open_filesystem(root)
        self._first_lines = [line for line, _ in parts]
        self._parts = [name for _, name in parts]
        self._directory = lru_cache(32)(self._read_directory)
        self._lines = lru_cache(64)(self._read_block)

    def _read_directory(self, part: str) -> tuple[list[bytes], list[BlockLocation]]:
        with self._folder.open_input_file(f"{part}.idx") as file:
            entries = [entry.split(b"\t", 2) for entry in file.read().split(b"\n")[:-1]]
        blocks = [
            BlockLocation(part, int(offset), int(length))
            for offset, length, _ in entries
        ]
        return [first_line for _, _, first_line in entries], blocks

    def _read_block(self, block: BlockLocation) -> list[bytes]:
        with self._folder.open_input_file(f"{block.part}.cdxj.gz") as file:
            return gzip.decompress(file.read_at(block.length, block.offset)).split(
                b"\n"
            )[:-1]

    def blocks(self, prefix: bytes) -> Iterator[BlockLocation]:
        """Yield the blocks that may contain lines with the prefix (first-level lookup)."""
        for part in self._parts[_find_prefix_range(self._first_lines, prefix)]:
            first_lines, blocks = self._directory(part)
            yield from blocks[_find_prefix_range(first_lines, prefix)]

    def lines_in(self, block: BlockLocation, prefix: bytes) -> list[bytes]:
        """Return the block's lines that start with the prefix (second-level lookup)."""
        lines = self._lines(block)
        return lines[
            bisect_left(lines, prefix) : bisect_left(
                lines, prefix + _PREFIX_UPPER_BOUND
            )
        ]

    def find(self, prefix: bytes) -> Iterator[bytes]:
        """Iterate over all lines that start with the prefix, in sorted order."""
        return (
            line
            for block in self.blocks(prefix)
            for line in self.lines_in(block, prefix)
        )


def _locate_blocks(new_reader: partial, batches: Batches) -> Batches:
    reader = new_reader()
    prefixes = (
        prefix for batch in batches for prefix in to_utf8_bytes(batch["prefix"])
    )
    return rows_to_batches(
        {"prefix": prefix, **block._asdict()}
        for prefix in prefixes
        for block in reader.blocks(prefix)
    )


def _search_blocks(new_reader: partial, batches: Batches) -> Batches:
    reader = new_reader()
    probes = (probe for batch in batches for probe in zip(*batch.to_pydict().values()))
    return rows_to_batches(
        {"line": line}
        for prefix, *block in probes
        for line in reader.lines_in(BlockLocation(*block), prefix)
    )


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in a folder. Only files listed in its ``parts`` table belong to the index."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, lines_df: DataFrame, path: str, block_lines: int) -> "CaptureIndex":
        """Write an index of the ``line`` column, whose values must not contain line breaks."""
        root = Location(lines_df.sparkSession, path)
        root.create_folder()
        sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
        write_partition = partial(_write_index_partition, root.uri, block_lines)
        sorted_df.mapInArrow(
            write_partition, "first_line binary, part string"
        ).write.parquet(f"{path}/parts")
        return cls(lines_df.sparkSession, path)

    def reader_factory(self) -> partial:
        """Return an :class:`IndexReader` factory for tasks. It holds one line per part file."""
        parts = self.spark.read.parquet(escape_glob(f"{self.path}/parts")).collect()
        sorted_parts = sorted((bytes(first_line), name) for first_line, name in parts)
        return partial(IndexReader, Location(self.spark, self.path).uri, sorted_parts)

    def search(self, prefixes_df: DataFrame) -> DataFrame:
        """Return every matching ``line`` for each distinct ``prefix``.

        Lookups are repartitioned by block, so a prefix can match any fraction of the index
        without causing skew.
        """
        new_reader = self.reader_factory()
        distinct_df = prefixes_df.select("prefix").distinct()
        sorted_df = distinct_df.repartitionByRange("prefix").sortWithinPartitions(
            "prefix"
        )
        locate = partial(_locate_blocks, new_reader)
        probes_df = sorted_df.mapInArrow(
            locate, "prefix binary, part string, offset long, length long"
        )
        by_block_df = probes_df.repartition("part", "offset").sortWithinPartitions(
            "part", "offset"
        )
        lines_df = by_block_df.mapInArrow(
            partial(_search_blocks, new_reader), "line binary"
        )
        return lines_df.select(F.col("line").cast("string"))
