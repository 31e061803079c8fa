"""Executor-side functions that validate export file splits or parse them into Arrow batches.

A split is a record-aligned byte range from ``start`` to ``stop``. A small file is a single split.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow.fs import FileSystem

from homefeed.schema import EXTRA_CELLS, RECORD_TYPES
from homefeed.sources.csv_pieces import (
    ends_inside_quotes,
    pad_short_records,
    quote_bare_cr_cells,
    count_cells_per_record,
)
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.raw_files import open_filesystem

_BYTES_PER_BATCH = 8 * 2**20

CHECKED_SPLIT_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("feed", pa.string()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
        ("unreadable", pa.bool_()),
        ("open_quote", pa.bool_()),
        ("first_row", pa.list_(pa.string())),
        ("row_count", pa.int64()),
        ("narrowest_row", pa.int64()),
        ("widest_row", pa.int64()),
    ]
)


def _read_split_bytes(filesystem: FileSystem, split: dict) -> bytes:
    with filesystem.open_input_file(split["file_path"]) as file:
        return file.read_at(split["stop"] - split["start"], split["start"])


def _parse_first_row(text: str) -> list[str] | None:
    """Return the cells of the first non-empty row."""
    csv.field_size_limit(2**31 - 1)
    return next(filter(None, csv.reader(io.StringIO(text, newline=""))), None)


def check_splits(
    root: str, form: ExportFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the rows and cells in each split without fully parsing it."""
    filesystem = open_filesystem(root)
    for batch in batches:
        checked_splits = [
            split | _check_split(filesystem, form, split) for split in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(checked_splits, CHECKED_SPLIT_SCHEMA)


def _check_split(filesystem: FileSystem, form: ExportFormat, split: dict) -> dict:
    """Validate a split. Uncaught errors may be transient, so they fail the task for Spark to retry."""
    try:
        content = _read_split_bytes(filesystem, split)
        if not (open_quote := ends_inside_quotes(content)):
            content = quote_bare_cr_cells(content)
        first_row = _parse_first_row(content.decode(form.encoding))
    except (FileNotFoundError, PermissionError, UnicodeDecodeError):
        return {"unreadable": True}
    cell_counts = count_cells_per_record(content)
    return {
        "open_quote": open_quote,
        "first_row": first_row and form.header_names(first_row),
        "row_count": len(cell_counts),
        "narrowest_row": min(cell_counts, default=0),
        "widest_row": max(cell_counts, default=0),
    }


def read_splits(
    root: str,
    form: ExportFormat,
    columns: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse validated splits into one string column per header name in ``columns``.

    Non-null cells of undeclared columns that are not in ``columns`` go into a trailing map column.
    """
    filesystem = open_filesystem(root)
    for header, splits in _batch_splits_by_header(batches):
        positions = {name: str(index) for index, name in enumerate(header)}
        extra_names = [
            name for name in header if name not in columns and name not in RECORD_TYPES
        ]
        csv_bytes = "\n".join(
            _read_padded_text(filesystem, form, split) for split in splits
        ).encode()
        parsed = arrow_csv.read_csv(
            pa.BufferReader(csv_bytes),
            arrow_csv.ReadOptions(
                column_names=list(positions.values()),
                block_size=len(csv_bytes) + 1,
                use_threads=False,
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(
                    [*positions.values(), "absent"], pa.string()
                ),
                include_columns=[
                    positions.get(name, "absent") for name in (*columns, *extra_names)
                ],
                include_missing_columns=True,
                null_values=["", *form.missing_cells],
                strings_can_be_null=True,
            ),
        )
        lineage = _build_lineage_columns(splits)
        table = pa.table(lineage | dict(zip(columns.values(), parsed.columns)))
        extra_cells = _to_map_array(
            extra_names, parsed.columns[len(columns) :], len(table)
        )
        table = table.append_column(EXTRA_CELLS, extra_cells)
        yield from table.filter(lineage["record_no"] > 0).to_batches()


def _to_map_array(
    names: Sequence[str], columns: Sequence[pa.ChunkedArray], num_rows: int
) -> pa.MapArray:
    """Build one map per row from column name to value, omitting nulls."""
    chunks = [chunk for _, column in zip(names, columns) for chunk in column.chunks]
    values = pa.chunked_array(chunks, pa.string()).combine_chunks()
    valid_mask = (
        values.is_valid().to_numpy(zero_copy_only=False).reshape(len(names), num_rows)
    )
    row_indices, col_indices = np.nonzero(valid_mask.T)
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    keys = pa.array(names, pa.string()).take(col_indices)
    return pa.MapArray.from_arrays(
        offsets, keys, values.take(col_indices * num_rows + row_indices)
    )


def _batch_splits_by_header(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, ...], list[dict]]]:
    """Buffer splits and group them by header, so that each group can be parsed in one call."""
    splits_by_header = defaultdict(list)
    buffered_bytes = 0
    for batch in batches:
        for split in batch.to_pylist():
            splits_by_header[tuple(split["header"])].append(split)
            buffered_bytes += split["stop"] - split["start"]
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield from splits_by_header.items()
                splits_by_header = defaultdict(list)
                buffered_bytes = 0
    yield from splits_by_header.items()


def _read_padded_text(filesystem: FileSystem, form: ExportFormat, split: dict) -> str:
    """Read a split as text, padding short rows because Arrow would reject them."""
    content = quote_bare_cr_cells(_read_split_bytes(filesystem, split))
    num_columns = len(split["header"])
    if split["narrowest_row"] < num_columns:
        content = pad_short_records(content, num_columns)
    return content.decode(form.encoding)


def _build_lineage_columns(splits: list[dict]) -> dict:
    """Return the feed, file path and record number of each row. A file's header is record 0."""
    split_indices = np.repeat(
        np.arange(len(splits)), [split["row_count"] for split in splits]
    )
    record_numbers = [
        split["rows_before"] + np.arange(split["row_count"]) for split in splits
    ]
    return {
        "feed": pa.array([split["feed"] for split in splits]).take(split_indices),
        "file_path": pa.array([split["file_path"] for split in splits]).take(
            split_indices
        ),
        "record_no": np.concatenate(record_numbers),
    }
