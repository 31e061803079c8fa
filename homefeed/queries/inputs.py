"""Shared input loaders and output path helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import union_feeds
from homefeed.operators.filters import all_not_null
from homefeed.operators.metrics import with_list_price_per_sq_ft, with_price_per_sq_ft
from homefeed.operators.rates import compute_monthly_rates
from homefeed.plans.cleaning import LISTINGS, SALES, current_records
from homefeed.plans.market import build_market_records
from homefeed.schema import LISTING_KEY, LISTING, SOLD
from homefeed.sources.archive import restore_drop_folder
from homefeed.sources.exports import Exports
from homefeed.sources.tables import read_feed, read_feeds, read_table
from homefeed.storage.outputs import write_csv
from homefeed.storage.scratch import new_scratch_path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a scratch folder that lasts until the application exits."""
    return output or new_scratch_path(spark, "output")


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales and add the price per square foot."""
    return with_price_per_sq_ft(SALES.clean(read_feed(spark, data_dir, SOLD)))


def load_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned listings and add the list price per square foot."""
    return with_list_price_per_sq_ft(
        LISTINGS.clean(read_feed(spark, data_dir, LISTING))
    )


def load_latest_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load the latest residential record for each non-null key, without further cleaning."""
    return current_records(
        read_feed(spark, data_dir, feed).where(all_not_null(LISTING_KEY))
    )


def load_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the combined records of both feeds with their derived metrics."""
    return build_market_records(union_feeds(read_feeds(spark, data_dir)))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean mortgage rate for each month."""
    return compute_monthly_rates(read_table(spark, data_dir, "weekly_rates"))


def prepare_rate_file(spark: SparkSession, data_dir: str) -> str:
    """Write the weekly rates to a scratch CSV for the raw-file jobs, and return its path."""
    path = new_scratch_path(spark, "rates")
    write_csv(read_table(spark, data_dir, "weekly_rates"), path)
    return path


def prepare_drop_folder(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> str:
    """Restore the archived export files to ``path`` or a new scratch folder; return that path."""
    path = path or new_scratch_path(spark, "drop")
    restore_drop_folder(read_table(spark, data_dir, "export_files"), path)
    return path


def load_checked_exports(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> Exports:
    """Restore the drop folder and load the exports of ``feed``, or of both feeds by default."""
    return Exports.under(spark, prepare_drop_folder(spark, data_dir), feed=feed)
