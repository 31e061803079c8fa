"""Queries that track listings and properties across exports and feeds."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.metrics import DURATIONS, with_durations
from homefeed.plans import lifecycle
from homefeed.queries.inputs import (
    load_clean_sales,
    load_market,
    load_latest_records,
    resolve_output_folder,
)
from homefeed.schema import (
    CLOSE_DATE,
    CONTRACT_DATE,
    LISTING_KEY,
    LISTING_DATE,
    LISTING,
    SOLD,
)
from homefeed.sources.tables import read_feed
from homefeed.storage.outputs import write_table


def listing_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list price history of each listing, reconstructed from successive exports."""
    history = lifecycle.build_price_history(read_feed(spark, data_dir, LISTING))
    return write_table(history, f"{resolve_output_folder(spark, output)}/price_history")


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting lag and price revision frequency of sales per close month."""
    return lifecycle.compute_reporting_lags(read_feed(spark, data_dir, SOLD))


def listing_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing-to-sale conversion and time to sale per county and listing month."""
    listings, sales = (
        load_latest_records(spark, data_dir, feed) for feed in (LISTING, SOLD)
    )
    return lifecycle.compute_conversion(listings, sales)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with mismatches between the listing feed and the sales feed."""
    listings, sales = (
        load_latest_records(spark, data_dir, feed) for feed in (LISTING, SOLD)
    )
    return lifecycle.reconcile_feeds(listings, sales)


def property_listing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link a property's relistings by parcel or address to get its cumulative time on market."""
    return lifecycle.link_relistings(load_market(spark, data_dir))


def sale_durations_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean sale's time to offer and in escrow as signed intervals, to the second."""
    sales = with_durations(load_clean_sales(spark, data_dir), as_interval=True)
    interval_exprs = (f"{name} AS {name.removesuffix('_days')}" for name in DURATIONS)
    return sales.selectExpr(
        LISTING_KEY, LISTING_DATE, CONTRACT_DATE, CLOSE_DATE, *interval_exprs
    )


def time_to_offer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves per county: the share of homes without an offer by days on market."""
    return lifecycle.compute_time_to_offer_curves(load_market(spark, data_dir))
