"""List and open the files of a drop folder from within Spark tasks.

Spark's file index is unsuitable for a drop folder: it ignores zero-byte files and directories such
as ``_resent``, and it holds the full listing, which grows with the data, in a single JVM.
"""

import os
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from homefeed.operators.columns import union_by_name
from homefeed.storage.paths import Location
from homefeed.storage.scratch import stage_with_metrics

# Maximum subdirectories a task lists itself before returning the rest for redistribution.
FOLDERS_PER_TASK = 200
# Maximum directory entries a task processes at a time.
ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_ns", pa.int64()),
        ("is_folder", pa.bool_()),
    ]
)


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return an Arrow filesystem rooted at a fully qualified Hadoop directory path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem("/" + rest.lstrip("/"), fs.LocalFileSystem())
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    base_fs, path = fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
    return fs.SubTreeFileSystem(path, base_fs)


def _list_entries(root: fs.SubTreeFileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries, listed lazily on local filesystems and eagerly on others."""
    if not isinstance(root.base_fs, fs.LocalFileSystem):
        yield from root.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return
    with suppress(FileNotFoundError), os.scandir(root.base_path + path) as entries:
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield from root.get_file_info(
                [os.path.join(path, entry.name) for entry in chunk]
            )


def _walk(
    root: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files in the given directories and in up to ``budget`` subdirectories.

    Unvisited subdirectories are also yielded, flagged with ``is_folder``.
    """
    filesystem = open_filesystem(root)
    for batch in batches:
        pending = deque(batch["file_path"].to_pylist())
        while pending:
            entries = _list_entries(filesystem, pending.popleft())
            while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
                subdirs = [e.path for e in chunk if e.type == fs.FileType.Directory]
                pending.extend(subdirs[:budget])
                unvisited = [
                    {"file_path": path, "is_folder": True} for path in subdirs[budget:]
                ]
                budget = max(budget - len(subdirs), 0)
                files = [
                    {
                        "file_path": e.path,
                        "size_bytes": e.size,
                        "modified_ns": e.mtime_ns,
                    }
                    for e in chunk
                    if e.is_file
                ]
                yield pa.RecordBatch.from_pylist(files + unvisited, _ENTRY_SCHEMA)


def list_files(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list files under ``root`` with their relative path, size and modification time."""
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    walk_fn = partial(_walk, location.uri, folders_per_task)
    pending_dirs_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path")
    )
    file_dfs = []
    while True:
        listing_df = pending_dirs_df.mapInArrow(
            walk_fn, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries_df, metrics = stage_with_metrics(
            listing_df, unopened=F.count("is_folder")
        )
        file_dfs.append(entries_df.where("is_folder IS NULL").drop("is_folder"))
        if not metrics["unopened"]:
            return union_by_name(file_dfs)
        num_tasks = min(metrics["unopened"], spark.sparkContext.defaultParallelism)
        pending_dirs_df = (
            entries_df.where("is_folder").select("file_path").repartition(num_tasks)
        )
