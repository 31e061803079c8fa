"""Queries on outliers in price, size and days on market."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.outliers import (
    OUTLIER_COLUMNS,
    compute_approx_fences,
    build_fence_report,
)
from homefeed.plans.screening import (
    flag_segment_outliers,
    run_screening,
    compute_screening_impact,
    trim_county_prices,
)
from homefeed.queries.inputs import (
    load_clean_listings,
    load_clean_sales,
    resolve_output_folder,
)
from homefeed.schema import CLOSE_DATE, COUNTY, LISTING_KEY
from homefeed.storage.scratch import stage


def sold_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IQR fences for clean sales and how outlier removal affects counts and medians."""
    return compute_screening_impact(load_clean_sales(spark, data_dir))


def listing_outlier_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report IQR fences for clean listings and the effect of dropping outliers and unsold ones."""
    listings = load_clean_listings(spark, data_dir)
    return run_screening(
        listings, resolve_output_folder(spark, output), with_flagged=False
    )["impact"]


def sold_without_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean sales with outlier flags and with outliers removed; return the latter."""
    inliers = run_screening(
        load_clean_sales(spark, data_dir), resolve_output_folder(spark, output)
    )["kept"]
    return inliers.select(
        LISTING_KEY, COUNTY, CLOSE_DATE, *OUTLIER_COLUMNS, "price_per_sq_ft"
    )


def listings_without_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return clean, closed listings that are not outliers in price, size or days on market."""
    inliers = run_screening(
        load_clean_listings(spark, data_dir), resolve_output_folder(spark, output)
    )["kept"]
    return inliers.select(
        LISTING_KEY, COUNTY, "list_price", *OUTLIER_COLUMNS, "list_price_per_sq_ft"
    )


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sale price outliers within each county and subtype, and across the whole market."""
    return flag_segment_outliers(load_clean_sales(spark, data_dir))


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim each county's price outliers until its fences converge."""
    return trim_county_prices(load_clean_sales(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fences from approximate quartiles, with exact counts of clean sales outside them."""
    sales = stage(load_clean_sales(spark, data_dir).select(*OUTLIER_COLUMNS))
    return build_fence_report(sales, compute_approx_fences(sales)).where(
        "value_count > 0"
    )
