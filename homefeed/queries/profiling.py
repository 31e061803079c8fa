"""Queries that profile the residential records of both feeds before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import union_by_name, union_feeds
from homefeed.operators.completeness import (
    completeness_by,
    high_missing_report,
    null_report,
)
from homefeed.operators.distributions import Distributions
from homefeed.operators.drift import compute_value_drift
from homefeed.operators.filters import is_residential
from homefeed.plans.profiling import (
    PROFILED_COLUMNS,
    describe_core_columns,
    for_each_feed,
    run_profile,
    run_sparse_column_removal,
)
from homefeed.queries.inputs import resolve_output_folder, rates
from homefeed.schema import LISTING_KEY, SOLD
from homefeed.sources.tables import read_feeds, read_table


def column_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each column."""
    return for_each_feed(
        read_feeds(spark, data_dir), lambda _, records: null_report(records)
    )


def mostly_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that are over 90% null, which the dashboard jobs drop."""
    feeds = read_feeds(spark, data_dir)
    return for_each_feed(feeds, lambda _, records: high_missing_report(records))


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each feed without its sparse columns, and report which were dropped."""
    feeds = read_feeds(spark, data_dir, keep_nan=True)
    return run_sparse_column_removal(feeds, resolve_output_folder(spark, output))


def completeness_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls per export and column, flagging where a normally populated column is empty."""
    feeds = read_feeds(spark, data_dir)
    return for_each_feed(
        feeds, lambda _, records: completeness_by(records, "source_file")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each feed's core columns."""
    return for_each_feed(read_feeds(spark, data_dir), describe_core_columns)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the profiled columns."""
    return for_each_feed(
        read_feeds(spark, data_dir),
        lambda _, records: Distributions(records, PROFILED_COLUMNS).histograms(),
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 200-point density curves to overlay on the histograms."""
    return for_each_feed(
        read_feeds(spark, data_dir),
        lambda _, records: Distributions(records, PROFILED_COLUMNS).density_curves(),
    )


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value outside its column's box plot whiskers, with its record identifiers."""
    return for_each_feed(
        read_feeds(spark, data_dir),
        lambda _, records: Distributions(records, PROFILED_COLUMNS).fliers(
            ["feed_pos", LISTING_KEY]
        ),
    ).select("feed", "feed_pos", "column_name", LISTING_KEY, "flier_value", "side")


def feed_distribution_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full profiling job: write all chart data and return the box plot statistics."""
    feeds = read_feeds(spark, data_dir)
    return run_profile(
        feeds, rates(spark, data_dir), resolve_output_folder(spark, output)
    )


def export_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each profiled column between exports, to catch unit changes or bad files."""
    feeds = read_feeds(spark, data_dir)
    feeds[SOLD] = union_by_name(
        [feeds[SOLD], read_table(spark, data_dir, "sold_delta")]
    )
    records = union_feeds(feeds).where(is_residential())
    drift = compute_value_drift(records, ["feed"], "export_month", PROFILED_COLUMNS)
    return drift.withColumnRenamed("prior_period", "prior_month")
