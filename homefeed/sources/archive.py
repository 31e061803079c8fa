"""Restore job input files from archived tables, for reruns and backfills.

No rows are added, dropped or modified in the process.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import epoch_seconds
from homefeed.sources.raw_files import open_filesystem
from homefeed.storage.outputs import write_table
from homefeed.storage.paths import Location


def _file_has_content(filesystem: FileSystem, path: str, content: pa.Buffer) -> bool:
    if filesystem.get_file_info(path).size != content.size:
        return False
    with filesystem.open_input_file(path) as file:
        return file.read_buffer().equals(content)


def _write_file(filesystem: FileSystem, path: str, content: pa.Buffer) -> None:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    if _file_has_content(filesystem, path, content):
        return
    parent = posixpath.dirname(path)
    if parent:
        filesystem.create_dir(parent)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            _write_file(filesystem, path, content.as_buffer())
        yield batch.select(["file_path"])


def restore_drop_folder(archive_df: DataFrame, root: str) -> None:
    """Write each archived ``file_bytes`` value to ``root/file_path`` on the executors.

    Files are written to a temporary path and then renamed, so a lost, retried or duplicate task
    never leaves a partial export. Existing files with identical content keep their modification
    time.
    """
    location = Location(archive_df.sparkSession, root)
    location.create_folder()
    written_df = archive_df.select("file_path", "file_bytes").mapInArrow(
        partial(_write_files, location.uri), "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def split_by_arrival_time(archive_df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split the archive into consecutive ``arrived_at`` ranges with roughly equal file counts."""
    arrival_time = epoch_seconds(F.col("arrived_at"))
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    (quantiles,) = archive_df.agg(F.percentile_approx(arrival_time, fractions)).first()
    bounds = [-math.inf, *(quantiles or [])[:-1], math.inf]
    return [
        archive_df.where((arrival_time > start) & (arrival_time <= end))
        for start, end in pairwise(bounds)
    ]


def write_feed_to_landing(feed_df: DataFrame, landing_dir: str, batches: int) -> int:
    """Write a stored feed to a stream's landing directory, unless a previous run already did.

    Each partition is written as up to ``batches`` files, so every micro-batch has the same
    parallelism as the full feed. Returns the number of files to read per micro-batch.
    """
    partition_sizes_df = feed_df.groupBy(F.spark_partition_id()).count()
    num_partitions, max_partition_rows = partition_sizes_df.agg(
        F.count("*"), F.max("count")
    ).first()
    if not Location(feed_df.sparkSession, landing_dir).child("_SUCCESS").exists():
        write_table(
            feed_df,
            landing_dir,
            max_rows_per_file=math.ceil((max_partition_rows or 1) / batches),
        )
    return max(num_partitions, 1)
