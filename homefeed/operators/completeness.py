"""Column completeness reports. Each takes a single pass, regardless of the number of columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import quote_identifier
from homefeed.operators.columns import union_by_name
from homefeed.operators.extras import drop_columns, extra_cells, get_extra_types
from homefeed.schema import record_columns
from homefeed.storage.scratch import stage

# A column is sparse if strictly more than this percentage of its values are missing.
MAX_MISSING_PCT = 90


def non_null_counts(df: DataFrame) -> list[Column]:
    """Return the null report's aggregate expressions, so jobs can compute them alongside others."""
    types = dict(df.dtypes)
    values = (
        (
            F.nanvl(quote_identifier(name), F.lit(None))
            if types[name] in ("double", "float")
            else quote_identifier(name)
        )
        for name in record_columns(df)
    )
    return [
        F.count("*").alias("row_count"),
        F.array(*map(F.count, values)).alias("present_counts"),
    ]


def _unpivot_counts(
    counted: DataFrame, df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the :func:`non_null_counts` of ``df`` to one row per column."""
    names, types = record_columns(df), dict(df.dtypes)
    exploded = counted.select(
        "*", F.posexplode("present_counts").alias("column_no", "present_count")
    )
    return exploded.select(
        *group_by,
        F.get(F.lit(names), "column_no").alias("column_name"),
        F.get(F.lit([types[name] for name in names]), "column_no").alias("data_type"),
        "row_count",
        "present_count",
    )


def _count_extra_columns(df: DataFrame) -> DataFrame:
    """Count the non-null values in each undeclared column.

    Aggregates the union of one metadata row per column and one row per populated cell.
    """
    types = get_extra_types(df)
    type_map = F.from_json(F.lit(json.dumps(types)), "map<string, string>")
    metadata = df.agg(F.count("*").alias("row_count"))
    metadata = metadata.select(
        F.explode(type_map).alias("column_name", "data_type"), "row_count"
    )
    grouped = union_by_name([metadata, extra_cells(df)]).groupBy("column_name")
    return grouped.agg(
        F.max("data_type").alias("data_type"),
        F.max("row_count").alias("row_count"),
        F.count("cell").alias("present_count"),
    ).dropna(subset="data_type")


def _with_null_stats(column_counts: DataFrame) -> DataFrame:
    null_count = F.col("row_count") - F.col("present_count")
    null_pct = F.try_divide(100 * null_count, "row_count")
    return column_counts.withColumns({"null_count": null_count, "null_pct": null_pct})


def null_report(
    df: DataFrame,
    max_missing_pct: float = MAX_MISSING_PCT,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Report each record column's type and null and non-null counts. Empty input yields no rows.

    Pass the table's precomputed :func:`non_null_counts` row as ``counted`` to reuse it.
    """
    column_counts = _unpivot_counts(
        df.agg(*non_null_counts(df)) if counted is None else counted, df
    )
    if get_extra_types(df):
        column_counts = column_counts.unionByName(_count_extra_columns(df))
    is_sparse = 100 * F.col("null_count") > max_missing_pct * F.col("row_count")
    return (
        _with_null_stats(column_counts)
        .where("row_count > 0")
        .withColumn("high_missing", is_sparse)
    )


def high_missing_report(
    df: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Return the :func:`null_report` rows for sparse columns."""
    return null_report(df, max_missing_pct).where("high_missing").drop("high_missing")


def get_sparse_columns(report: DataFrame) -> list[str]:
    """Return the names of the columns that a :func:`null_report` flags as sparse."""
    return [row.column_name for row in report.where("high_missing").collect()]


def drop_sparse_columns(
    df: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Drop the sparse columns of a materialized table. Finding them takes one pass."""
    return drop_columns(df, get_sparse_columns(null_report(df, max_missing_pct)))


def completeness_by(
    df: DataFrame, source_column: str, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Report each column's nulls grouped by ``source_column``, alongside its overall null rate.

    ``vanished`` flags a column that is not sparse overall but is entirely null for this source.
    """
    column_counts = _unpivot_counts(
        df.groupBy(source_column).agg(*non_null_counts(df)), df, [source_column]
    )
    source_stats = stage(
        _with_null_stats(column_counts).drop("data_type", "present_count")
    )
    total_nulls = F.sum("null_count")
    total_rows = F.sum("row_count")
    overall_stats = source_stats.groupBy("column_name").agg(
        (100 * total_nulls / total_rows).alias("feed_null_pct"),
        (100 * total_nulls <= max_missing_pct * total_rows).alias("usually_filled"),
    )
    # Safe to broadcast: the overall stats have one row per column.
    return source_stats.join(F.broadcast(overall_stats), "column_name").select(
        *source_stats.columns,
        "feed_null_pct",
        F.expr("usually_filled AND null_count = row_count").alias("vanished"),
    )
