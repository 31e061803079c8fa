"""Versioned Parquet tables with atomic commits.

Data files are immutable. An update writes new Parquet folders, then a small JSON manifest listing
the folders that make up each table. The manifest is published by a rename, so a job that fails
midway leaves the previous version intact.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.storage.paths import Location, escape_glob

# Identifies a partition: a month or a hash bucket ID.
PartitionValue = date | int | str

_PARTITION_COLUMN = "partition_label"


class TableStore:
    """The tables in one folder, as of the latest commit. Supports one writer job at a time.

    Changes are visible through this instance immediately, and to others after :meth:`commit`.
    ``marks`` holds the writer's progress markers, so it can skip completed work after a restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._committing = Lock()
        self.version = self._latest_version()
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict = manifest.get("marks", {})

    def _version_file(self, version: int) -> Location:
        return self._root.child(f"_versions/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._version_file(v).exists(),
        )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, or only the given ``partitions`` of a partitioned table."""
        parts = self._tables[name]["parts"]
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            parts = [part for part in parts if part["label"] in selected_partitions]
        return self._scan(name, parts)

    def part_sizes(self, name: str) -> dict[str | None, list[int]]:
        """Return each partition's row counts per write, starting with its last overwrite.

        A write to several partitions is assumed to be evenly distributed across them.
        """
        row_counts = defaultdict(list)
        for part in self._tables[name]["parts"]:
            row_counts[part["label"]].append(part["rows"])
        return row_counts

    def replace(
        self,
        name: str,
        df: DataFrame,
        by: Column | str | None = None,
        partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Overwrite a table with ``df``, optionally partitioned by the column ``by``.

        If ``partitions`` is given, only those are overwritten. A listed partition with no rows in
        ``df`` becomes empty, and the files of unlisted partitions are left untouched.
        """
        parts = self._write(name, df, by)
        if partitions is None:
            self._tables[name] = {"schema": df.schema.jsonValue(), "parts": parts}
            return
        table = self._widened(name, df)
        overwritten = set(map(str, partitions))
        table["parts"] = parts + [
            part for part in table["parts"] if part["label"] not in overwritten
        ]

    def append(
        self, name: str, df: DataFrame, by: Column | str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table and return a DataFrame that reads only the appended rows."""
        parts = self._write(name, df, by)
        self._widened(name, df)["parts"] += parts
        return self._scan(name, parts)

    def commit(self, **marks: str | int | list) -> None:
        """Atomically publish all pending changes together with the progress markers."""
        with self._committing:
            self.marks.update(marks)
            temp_file = self._root.child(f"_versions/draft-{uuid.uuid4().hex}")
            temp_file.write_text(
                json.dumps({"tables": dict(self._tables), "marks": self.marks})
            )
            temp_file.move_to(self._version_file(self.version + 1))
            self.version += 1

    def unused_folders(self) -> list[str]:
        """List the data folders this version does not reference, for a retention job to delete.

        They are safe to delete only when no writer and no reader of an older version is running.
        """
        unused = []
        for name, table in self._tables.items():
            in_use = {part["folder"].split("/")[1] for part in table["parts"]}
            folder = self._root.child(name)
            unused += [
                f"{folder.uri}/{entry}"
                for entry in folder.names()
                if entry not in in_use
            ]
        return unused

    def _scan(self, name: str, parts: list[dict]) -> DataFrame:
        folders = [escape_glob(f"{self._root.uri}/{part['folder']}") for part in parts]
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, name: str, df: DataFrame, by: Column | str | None) -> list[dict]:
        folder = f"{name}/{uuid.uuid4().hex}"
        destination = self._root.child(folder)
        observation = Observation()
        row_count = F.count("*").alias("rows")
        if by is None:
            df.observe(observation, row_count).write.parquet(destination.uri)
            return [{"folder": folder, "label": None, **observation.get}]
        output_df = df.withColumn(
            _PARTITION_COLUMN, F.col(by) if isinstance(by, str) else by
        )
        writer = (
            output_df.hint("rebalance", _PARTITION_COLUMN)
            .observe(observation, row_count)
            .write
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(destination.uri)
        partition_dirs = [
            entry
            for entry in destination.names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        avg_rows = (
            math.ceil(observation.get["rows"] / len(partition_dirs))
            if partition_dirs
            else 0
        )
        return [
            {
                "folder": f"{folder}/{entry}",
                "label": entry.partition("=")[2],
                "rows": avg_rows,
            }
            for entry in partition_dirs
        ]

    def _widened(self, name: str, df: DataFrame) -> dict:
        """Merge the schema of ``df`` into the table's manifest entry and return the entry.

        New columns read as null from older files.
        """
        table = self._tables.setdefault(
            name, {"schema": StructType().jsonValue(), "parts": []}
        )
        schema = StructType.fromJson(table["schema"])
        for field in df.schema:
            if field.name not in schema.names:
                schema.add(field)
            elif (
                schema[field.name].dataType.simpleString()
                != field.dataType.simpleString()
            ):
                raise TypeError(f"column {field.name} of {name} cannot change its type")
        table["schema"] = schema.jsonValue()
        return table
