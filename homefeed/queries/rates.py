"""Queries on mortgage rates and their coverage of the feeds."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.parsing import parse_dates
from homefeed.operators.rates import rate_coverage_by_month, compute_monthly_rates
from homefeed.plans.financing import compute_mortgage_payments
from homefeed.plans.profiling import for_each_feed, run_rate_enrichment
from homefeed.queries.inputs import (
    load_clean_sales,
    resolve_output_folder,
    prepare_rate_file,
    rates,
)
from homefeed.schema import (
    FEED_DATE_COLUMNS,
    FEED_PRICE_COLUMNS,
    LISTING_KEY,
    RATE,
    column_for_feed,
)
from homefeed.sources.rates import read_rate_series
from homefeed.sources.tables import read_feeds, read_table


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly rate file and average the rates by calendar month."""
    return compute_monthly_rates(
        read_rate_series(spark, prepare_rate_file(spark, data_dir))
    )


def feeds_with_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every residential sale and listing, enriched with the mean rate for its month."""
    feeds = read_feeds(spark, data_dir, keep_nan=True)
    enriched = run_rate_enrichment(
        feeds, rates(spark, data_dir), resolve_output_folder(spark, output)
    )
    price = column_for_feed(FEED_PRICE_COLUMNS).alias("price")
    return enriched.select("feed", "feed_pos", LISTING_KEY, price, "year_month", RATE)


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with no matching rate per feed and month, and report the reason."""
    rates_by_month = rates(spark, data_dir)
    return for_each_feed(
        read_feeds(spark, data_dir),
        lambda feed, records: rate_coverage_by_month(
            parse_dates(records), rates_by_month, FEED_DATE_COLUMNS[feed]
        ),
    )


def buyer_mortgage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's monthly mortgage payment at the weekly rates as of offer and close."""
    weekly_rates = read_table(spark, data_dir, "weekly_rates")
    return compute_mortgage_payments(load_clean_sales(spark, data_dir), weekly_rates)
