"""Sinks for output tables: Parquet for downstream jobs and CSV for dashboard tools."""

import logging
import re
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from homefeed.functions.cells import format_plain_decimal
from homefeed.functions.expressions import column
from homefeed.session import MAX_CSV_FILE_ROWS, run_named_concurrently
from homefeed.storage.paths import Location, escape_glob

log = logging.getLogger(__name__)

# Standard CSV: doubled quotes instead of Spark's backslash escapes, and no trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Types that Spark's CSV writer already formats the way dashboard tools expect.
_PLAIN_TYPES = ("string", "boolean", "int", "bigint")

# Entries Spark writes to an output directory: data files, checksums, markers, partitions, models.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|spark-staging)|[^=]+=|(metadata|stages)$"
)


def _write_or_replace(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write to ``path`` using ``write_fn``, replacing any existing output.

    The existing output stays in place until the new one is complete, and is then moved to a sibling
    ``_replaced`` directory, so neither a failed job nor a mistyped path destroys data. If the new
    output cannot be moved into place, the previous one is restored.
    """
    target = Location(spark, path)
    if not target.exists():
        write_fn(target.uri)
        return
    if not all(_SPARK_OUTPUT_PATTERN.match(name) for name in target.names()):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    parent, name = target.uri.rsplit("/", 1)
    unique_name = (
        f"{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging = Location(spark, f"{parent}/_incoming-{unique_name}")
    write_fn(staging.uri)
    backup = Location(spark, f"{parent}/_replaced/{unique_name}")
    target.move_to(backup)
    try:
        staging.move_to(target)
    finally:
        if not target.exists():
            backup.move_to(target)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Write a Parquet table, replacing any existing one, and return a DataFrame that reads it."""
    # Rebalancing produces few files per partition while still splitting skewed partitions.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.partitionBy(*partition_by)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    _write_or_replace(df.sparkSession, path, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted model, replacing any existing one, and return it reloaded from ``path``."""
    _write_or_replace(SparkSession.active(), path, model.save)
    return PipelineModel.load(escape_glob(path))


@cache
def _format_csv_column(name: str, data_type: str) -> Column:
    """Format a column as strings for CSV output."""
    if data_type in ("double", "float"):
        return format_plain_decimal(column(name))
    string_col = column(name).cast("string")
    return (
        F.regexp_extract(string_col, "'(.*)'", 1)
        if data_type.startswith("interval")
        else string_col
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, each with a header, fully replacing any existing export.

    Numbers have no exponent, dates are ISO, durations are ``days hh:mm:ss``, and nulls are empty.
    Cells may contain line breaks, so the files are not splittable. Each file is therefore limited
    to ``spark.homefeed.maxCsvFileRows`` rows.
    """
    formatted_cols = {
        name: _format_csv_column(name, dtype)
        for name, dtype in df.dtypes
        if dtype not in _PLAIN_TYPES
    }
    writer = df.withColumns(formatted_cols).write.options(emptyValue="", **_CSV_OPTIONS)
    writer = writer.option("maxRecordsPerFile", MAX_CSV_FILE_ROWS.get(df.sparkSession))
    _write_or_replace(df.sparkSession, path, writer.csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, casting columns back to the original ``schema``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.schema(string_schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    casts = {
        field.name: column(field.name).cast(field.dataType)
        for field in schema
        if field.dataType != StringType()
    }
    return reader.csv(escape_glob(path)).withColumns(casts)


def write_outputs(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame | None]],
    as_csv: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``output_dir/name``, as Parquet unless listed in ``as_csv``.

    A table that takes Spark actions to build can be passed as a callable, so that those actions run
    concurrently too. Callables that return ``None`` are skipped. Returns a DataFrame that reads
    each Parquet table, keyed by name.
    """

    def write_output(name: str) -> DataFrame | None:
        df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
        if df is None:
            return None
        log.info("writing %s/%s", output_dir, name)
        return (write_csv if name in as_csv else write_table)(
            df, f"{output_dir}/{name}"
        )

    results = run_named_concurrently(
        spark, {name: partial(write_output, name) for name in tables}
    )
    return {name: df for name, df in results.items() if df is not None}
