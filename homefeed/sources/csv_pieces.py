"""Compute record-aligned splits of large CSV files, so that no task reads a whole large file.

A line break inside quotes does not end a record, so a reader cannot start at an arbitrary line.
Each block of a file is therefore scanned for both possible initial states: outside a quoted cell
and inside one. A window function over the blocks then resolves the actual state of each.
Only byte offsets are shuffled, never file contents.
"""

import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.sources.raw_files import open_filesystem

# A quote opens a quoted cell only at the start of the cell; elsewhere it is literal, as in 9" tiles.
_QUOTED_CELL = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"')
_QUOTING_PATTERN = _QUOTED_CELL.pattern + rb'|(?<=[^,\n])"'
_ALL_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTING_PATTERN)
_RECORD = re.compile(rb'(?:[^"\n]++|%s)*+(?:\n|\Z)' % _QUOTING_PATTERN)
_BARE_CR = re.compile(rb"\r(?!\n)")
_CELL = re.compile(rb'(?:"((?:[^"]++|"")*+)")?+((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|\Z)')

_BLOCK_SCHEMA = (
    "file_path string, feed string, block bigint, start bigint, stop bigint,"
    " open_from_outside boolean, open_from_inside boolean, next_record bigint"
)


def quote_bare_cr_cells(content: bytes) -> bytes:
    """Quote each cell that contains a bare CR, which parsers would treat as a line terminator.

    Only LF and CRLF end a record. The content must not end inside quotes.
    """

    def quote_cell(match: re.Match) -> bytes:
        quoted, unquoted, delimiter = match.groups(b"")
        return (
            b'"%s%s"%s' % (quoted, unquoted.replace(b'"', b'""'), delimiter)
            if b"\r" in unquoted
            else match[0]
        )

    return _CELL.sub(quote_cell, content) if _BARE_CR.search(content) else content


def count_cells_per_record(content: bytes) -> list[int]:
    """Return the number of cells in each record."""
    return [
        line.count(b",") + 1
        for line in _QUOTED_CELL.sub(b"q", content).splitlines()
        if line
    ]


def pad_short_records(content: bytes, num_columns: int) -> bytes:
    """Append empty cells to records that have fewer than ``num_columns`` cells."""
    masked = _QUOTED_CELL.sub(lambda match: b"q" * len(match[0]), content)
    return b"\n".join(
        content[record.start() : record.end()]
        + b"," * (num_columns - 1 - record[0].count(b","))
        for record in re.finditer(rb"[^\r\n]+", masked)
    )


def ends_inside_quotes(content: bytes) -> bool:
    """Return whether content that starts outside a quoted cell ends inside one."""
    return _ALL_QUOTES_CLOSED.fullmatch(content) is None


def _scan_block(file: io.BufferedReader, offset: int, size: int) -> dict:
    """Return offsets and quote states for the lines starting within ``size`` bytes of ``offset``."""
    if offset:
        file.seek(offset - 1)
        file.readline()
    start = file.tell()
    lines = file.read(max(offset + size - start, 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    rest_of_record = _RECORD.match(b'"' + lines)
    return {
        "start": start,
        "stop": start + len(lines),
        "open_from_outside": ends_inside_quotes(lines),
        "open_from_inside": ends_inside_quotes(b'"' + lines),
        "next_record": start + rest_of_record.end() - 1 if rest_of_record else -1,
    }


def _scan_blocks(
    root: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(root)
    for batch in batches:
        for block in batch.to_pylist():
            with io.BufferedReader(
                filesystem.open_input_file(block["file_path"])
            ) as file:
                yield pa.RecordBatch.from_pylist(
                    [block | _scan_block(file, block["block"], size)]
                )


def compute_splits(
    files_df: DataFrame, root: str, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Return record-aligned byte ranges (``start`` to ``stop``) of about ``split_bytes`` each.

    If a file ends with an unclosed quote, its last split stops early, still inside that quote.
    """
    offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    blocks_df = (
        files_df.select("file_path", "feed", F.explode(offsets).alias("block"))
        .repartition(num_tasks)
        .mapInArrow(partial(_scan_blocks, root, split_bytes), _BLOCK_SCHEMA)
    )
    # A block either preserves the quote state, flips it, or resets it to a fixed value. The state
    # after a block is therefore the last reset value, inverted once for every flip since then.
    window = Window.partitionBy("file_path").orderBy("block")
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    flipped = F.col("flipped")
    reset_state = F.when(from_outside == from_inside, from_inside != flipped)
    last_reset_state = F.coalesce(F.last(reset_state, True).over(window), F.lit(False))
    starts_in_quotes = F.lag("ends_open", default=False).over(window)
    boundaries_df = (
        blocks_df.withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("ends_open", last_reset_state != flipped)
        .withColumn(
            "start",
            F.when(starts_in_quotes, F.col("next_record")).otherwise(F.col("start")),
        )
        .where("start >= 0")
    )
    stop = F.coalesce(F.lead("start").over(window), "stop")
    return boundaries_df.select("file_path", "feed", "start", stop.alias("stop"))
