"""Read a drop folder of monthly CSV exports.

Each file has its own header, headers contain duplicate names, record order matters, and a malformed
file must be skipped entirely. Spark's CSV reader supports none of this: it matches columns by
position, truncates extra cells, silently closes unclosed quotes, and reads a file with quoted line
breaks in a single task. Instead, Spark distributes file splits, tasks parse them with Arrow, and
everything else uses the DataFrame API.

Files are read twice: once to validate them and discover their headers, and once to load records.
"""

import logging
import math
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import MapType, StringType, StructType

from homefeed.functions.expressions import first_matching_name
from homefeed.operators.columns import add_absent_columns
from homefeed.operators.extras import with_inferred_types
from homefeed.operators.parsing import cast_columns
from homefeed.operators.windows import GroupWindow
from homefeed.schema import (
    EXPORT_LINEAGE_TYPES,
    EXTRA_CELLS,
    RECORD_TYPES,
    to_ddl_schema,
    column_names,
)
from homefeed.session import MAX_SPLIT_BYTES
from homefeed.sources.csv_pieces import compute_splits
from homefeed.sources.csv_tasks import CHECKED_SPLIT_SCHEMA, check_splits, read_splits
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.raw_files import list_files
from homefeed.storage.paths import Location
from homefeed.storage.scratch import stage, stage_with_metrics

log = logging.getLogger(__name__)

# Bounds on the input size per task. Each file's size is padded by the estimated cost of opening it.
_MIN_BYTES_PER_TASK = 2**20
_MAX_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 16 * 2**10


def discover_exports(
    spark: SparkSession, root: str, export_format: ExportFormat = ExportFormat()
) -> DataFrame:
    """Recursively list the export files under ``root``, each tagged with its ``feed``."""
    files_df = list_files(spark, root).withColumn(
        "feed", export_format.feed_of("file_path")
    )
    return files_df.where("feed IS NOT NULL")


def with_file_order(files_df: DataFrame) -> DataFrame:
    """Add ``file_ord``, the zero-based position of each file within its feed, ordered by path."""
    numbered_df = GroupWindow(
        ["feed"], ["file_path"], running={"file_ord": F.lit(1)}
    ).apply(files_df)
    return numbered_df.withColumn("file_ord", (F.col("file_ord") - 1).cast("int"))


def _with_file_status(checked_df: DataFrame) -> DataFrame:
    """Add the file-level header, record count and status to each split, plus its row offset."""
    split_window = Window.partitionBy("file_path").orderBy("start", "stop")
    file_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header = F.first("first_row", ignorenulls=True).over(file_window)
    skip_conditions = {
        "unreadable": F.bool_or("unreadable").over(file_window),
        "empty": F.isnull(header),
        "open_quote": F.bool_or("open_quote").over(file_window),
        "extra_cells": F.max("widest_row").over(file_window) > F.size(header),
    }
    annotated_df = checked_df.withColumns(
        {
            "header": header,
            "is_first": F.row_number().over(split_window) == 1,
            "rows_before": F.sum("row_count").over(split_window) - F.col("row_count"),
            "record_count": F.sum("row_count").over(file_window) - 1,
            "status": F.coalesce(first_matching_name(skip_conditions), F.lit("loaded")),
        }
    )
    return annotated_df.drop("unreadable", "open_quote", "first_row", "widest_row")


def _filter_by_feed(df: DataFrame, feed: str | None) -> DataFrame:
    return df.where(F.col("feed") == feed) if feed else df


class Exports:
    """Validates a set of export files and reads records from the valid ones."""

    def __init__(
        self,
        files_df: DataFrame,
        root: str,
        export_format: ExportFormat = ExportFormat(),
    ):
        """Validate the files in a materialized table of ``file_path``, ``feed`` and ``size_bytes``."""
        self.spark = files_df.sparkSession
        self._root = Location(self.spark, root).uri
        self.form = export_format
        self._piece_bytes = MAX_SPLIT_BYTES.get(self.spark)

        size = F.col("size_bytes")
        total_bytes, max_file_bytes = (
            files_df.agg(F.sum(size + _FILE_OPEN_COST_BYTES), F.max(size))
            .fillna(1)
            .first()
        )
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            total_bytes / _MIN_BYTES_PER_TASK,
        )
        self._tasks = math.ceil(max(total_bytes / _MAX_BYTES_PER_TASK, parallelism))

        checked_df = self._dealt_out(
            self._as_pieces(files_df, max_file_bytes)
        ).mapInArrow(
            partial(check_splits, self._root, export_format),
            from_arrow_schema(CHECKED_SPLIT_SCHEMA),
        )
        self._pieces, metrics = stage_with_metrics(
            _with_file_status(checked_df),
            loaded=F.count_if(F.expr("is_first AND status = 'loaded'")),
            skipped=F.count_if(F.expr("is_first AND status != 'loaded'")),
        )
        self.loaded_count: int = metrics["loaded"]
        if metrics["skipped"]:
            log.warning(
                "skipping %d broken export file(s) under %s", metrics["skipped"], root
            )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        export_format: ExportFormat = ExportFormat(),
        feed: str | None = None,
    ) -> "Exports":
        """Discover and validate the exports under ``root``, optionally for a single feed."""
        return cls(
            _filter_by_feed(discover_exports(spark, root, export_format), feed),
            root,
            export_format,
        )

    def _as_pieces(self, files_df: DataFrame, max_file_bytes: int) -> DataFrame:
        is_small = F.col("size_bytes") <= self._piece_bytes
        whole_file_splits_df = files_df.where(is_small).selectExpr(
            "file_path", "feed", "0L AS start", "size_bytes AS stop"
        )
        if max_file_bytes <= self._piece_bytes:
            return whole_file_splits_df
        large_files_df = files_df.where(~is_small)
        return whole_file_splits_df.union(
            compute_splits(large_files_df, self._root, self._piece_bytes, self._tasks)
        )

    def _dealt_out(self, splits_df: DataFrame) -> DataFrame:
        """Partition by file path hash, distributing the splits of a large file round-robin."""
        split_index = F.floor(F.col("start") / self._piece_bytes)
        partition_id = F.pmod(F.hash("file_path") + split_index, self._tasks)
        return splits_df.repartitionById(self._tasks, partition_id.cast("int"))

    def files(self, feed: str | None = None) -> DataFrame:
        """Return each file's ``status`` and, if it is ``loaded``, its header and record count."""
        is_loaded = F.col("status") == "loaded"
        return _filter_by_feed(self._pieces.where("is_first"), feed).select(
            "file_path",
            "feed",
            "status",
            F.when(is_loaded, F.col("header")).alias("header"),
            F.when(is_loaded, F.size("header")).alias("column_count"),
            F.when(is_loaded, F.col("record_count")).alias("record_count"),
        )

    def reports(self, feed: str | None = None) -> dict[str, DataFrame]:
        """Return the row count and skipped file reports that every raw file job outputs."""
        files_df = self.files(feed)
        loaded_df = files_df.where("status = 'loaded'")
        skipped_df = files_df.where("status != 'loaded'")
        return {
            "rows_per_file": loaded_df.select("file_path", "feed", "record_count"),
            "skipped_files": skipped_df.selectExpr(
                "file_path", "feed", "status AS reason"
            ),
        }

    @cached_property
    def _header_names(self) -> list[Row]:
        """Distinct ``feed`` and header ``name`` pairs, ordered by average column position."""
        return (
            self._pieces.where("is_first AND status = 'loaded'")
            .select("feed", F.posexplode("header").alias("position", "name"))
            .groupBy("feed", "name")
            .agg(F.avg("position").alias("position"))
            .orderBy("position", "name")
            .collect()
        )

    def columns(self, feed: str | None = None) -> dict[str, str]:
        """Map each header name in the valid files to its column name, declared columns first."""
        names = [row.name for row in self._header_names if feed in (None, row.feed)]
        declared_names = [name for name in RECORD_TYPES if name in names]
        return column_names(list(dict.fromkeys(declared_names + names)))

    def text(
        self, feed: str | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read records as strings, with ``feed``, ``file_path`` and a one-based ``record_no``.

        Selects the given header ``names``, or all by default. Missing values and absent columns are
        null. Every action rereads the files, so stage the result before using it more than once.
        """
        columns = self.columns(feed) if names is None else column_names(names)
        return self._read(feed, columns).drop(EXTRA_CELLS)

    def typed(self, feed: str | None = None) -> DataFrame:
        """Read records, casting declared columns and collecting the rest in ``extra_cells``.

        If there are no valid files, returns an empty DataFrame with all declared columns.
        """
        names = self.columns(feed)
        typed_df = cast_columns(
            self._read(feed, {n: n for n in names if n in RECORD_TYPES})
        )
        return typed_df if names else add_absent_columns(typed_df, RECORD_TYPES)

    def records(self, feed: str | None = None) -> DataFrame:
        """Materialize the result of :meth:`typed` and infer a type for each undeclared column."""
        extra_names = [name for name in self.columns(feed) if name not in RECORD_TYPES]
        records_df = stage(self.typed(feed))
        return (
            with_inferred_types(records_df, extra_names) if extra_names else records_df
        )

    def _read(self, feed: str | None, columns: dict[str, str]) -> DataFrame:
        schema = StructType.fromDDL(to_ddl_schema(EXPORT_LINEAGE_TYPES))
        for column in columns.values():
            schema.add(column, StringType())
        schema.add(EXTRA_CELLS, MapType(StringType(), StringType()))
        valid_splits_df = _filter_by_feed(self._pieces, feed).where(
            "status = 'loaded' AND row_count > 0"
        )
        read_fn = partial(read_splits, self._root, self.form, columns)
        return self._dealt_out(valid_splits_df).mapInArrow(read_fn, schema)
