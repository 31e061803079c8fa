"""Queries that summarize the market by subtype, location and office. All include outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.distributions import percentile_table
from homefeed.operators.metrics import with_price_ratios
from homefeed.operators.segments import SegmentSpec, preview_records
from homefeed.operators.summaries import Measure
from homefeed.plans.estimates import estimate_distinct_listings, estimate_price_ranges
from homefeed.plans.geography import find_comparables, build_price_map
from homefeed.plans.offices import rank_top_offices
from homefeed.plans.segments import (
    LISTING_SEGMENTS,
    MARKET_SEGMENTS,
    SALE_MEASURES,
    SALE_SEGMENTS,
    run_summary,
)
from homefeed.queries.inputs import (
    load_clean_listings,
    load_clean_sales,
    load_market,
    resolve_output_folder,
)
from homefeed.schema import AREA, COUNTY, LISTING_KEY, LISTING, SUBTYPE
from homefeed.sources.tables import read_feed
from homefeed.storage.scratch import stage_with_count


def sold_by_subtype(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate clean sales by property subtype: median prices, mean days on market and count."""
    sales = load_clean_sales(spark, data_dir)
    return run_summary(
        sales,
        SALE_SEGMENTS["by_subtype"],
        resolve_output_folder(spark, output),
        first=5,
    )


def sold_by_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate clean sales by county and area: median prices, mean days on market and count."""
    sales = load_clean_sales(spark, data_dir)
    return run_summary(
        sales, SALE_SEGMENTS["by_area"], resolve_output_folder(spark, output), first=5
    )


def sold_by_office_pair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate clean sales by listing office and buyer office."""
    sales = load_clean_sales(spark, data_dir)
    segment_spec = SALE_SEGMENTS["by_office_pair"]
    return run_summary(
        sales, segment_spec, resolve_output_folder(spark, output), first=5
    )


def listings_by_subtype(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate clean listings by subtype: median list prices, mean days on market and count."""
    listings = load_clean_listings(spark, data_dir)
    return run_summary(
        listings, LISTING_SEGMENTS["by_subtype"], resolve_output_folder(spark, output)
    )


def listings_by_county(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate clean listings by county: median list price, mean days on market and count."""
    listings = load_clean_listings(spark, data_dir)
    return run_summary(
        listings, LISTING_SEGMENTS["by_county"], resolve_output_folder(spark, output)
    )


def market_by_subtype(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate prices and days on market by subtype, across both listings and sales."""
    records = load_market(spark, data_dir)
    return run_summary(
        records, MARKET_SEGMENTS["by_subtype"], resolve_output_folder(spark, output)
    )


def market_by_county(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate prices and days on market by county, across both listings and sales."""
    records = load_market(spark, data_dir)
    return run_summary(
        records, MARKET_SEGMENTS["by_county"], resolve_output_folder(spark, output)
    )


def market_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of the combined market table, with their metrics."""
    price_columns = ("list_price", "close_price", "price_ratio", "ppsf")
    preview_columns = (
        LISTING_KEY,
        SUBTYPE,
        COUNTY,
        *price_columns,
        "days_on_market",
        "yr_mo",
    )
    return preview_records(load_market(spark, data_dir), preview_columns)


def sold_segment_drilldown(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (COUNTY, AREA, SUBTYPE),
    measures: Mapping[str, Measure] = SALE_MEASURES,
) -> DataFrame:
    """Roll up clean sales by ``keys``: by default the whole market, county, area and subtype."""
    return SegmentSpec(keys, measures).drilldown(load_clean_sales(spark, data_dir))


def exact_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of price per square foot and close-to-original-list ratio."""
    ratio_columns = ["price_per_sq_ft", "price_ratio"]
    ratios, row_count = stage_with_count(
        with_price_ratios(load_clean_sales(spark, data_dir)).select(ratio_columns)
    )
    return percentile_table(
        ratios, ratio_columns, (1, 5, 25, 50, 75, 95, 99), row_count
    )


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price per square foot by county and subtype."""
    return estimate_price_ranges(load_clean_sales(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and office counts per county and period from the raw feed."""
    return estimate_distinct_listings(read_feed(spark, data_dir, LISTING))


def top_offices_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's top ten listing offices by dollar volume, with their market share."""
    return rank_top_offices(load_clean_sales(spark, data_dir))


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean sales into 1/32-degree grid cells for a heat map."""
    return build_price_map(load_clean_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each clean sale's five nearest comparables in the same city in the prior 180 days."""
    return find_comparables(load_clean_sales(spark, data_dir))
