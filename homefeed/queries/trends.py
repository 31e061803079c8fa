"""Queries on market trends over time, per county."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.metrics import distinct_months
from homefeed.plans import trends
from homefeed.queries.inputs import (
    load_clean_sales,
    load_market,
    load_latest_records,
    rates,
)
from homefeed.schema import LISTING, SOLD
from homefeed.sources.tables import read_feed


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, prices and mortgage rate, with MoM and YoY changes."""
    return trends.compute_market_trend(
        load_clean_sales(spark, data_dir), rates(spark, data_dir)
    )


def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new listings with closed sales, per month and over a three-month window."""
    listings, sales = (
        load_latest_records(spark, data_dir, feed) for feed in (LISTING, SOLD)
    )
    return trends.compare_listings_to_sales(listings, sales)


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active inventory and its list price at the end of each export month."""
    months = distinct_months("export_month", read_feed(spark, data_dir, LISTING))
    return trends.compute_month_end_inventory(load_market(spark, data_dir), months)


def negotiation_and_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negotiating strength, time to offer and escrow duration by year."""
    return trends.summarize_negotiation_by_year(load_clean_sales(spark, data_dir))


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales count, prices and selling speed with the mortgage rate."""
    return trends.compute_rate_correlations(
        load_clean_sales(spark, data_dir), rates(spark, data_dir)
    )
