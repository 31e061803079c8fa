"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.models.area_tiers import run_area_tiers
from homefeed.models.price_index import compute_price_index
from homefeed.models.propensity import label_listings, run_propensity_model
from homefeed.models.sale_price import run_price_model
from homefeed.queries.inputs import load_clean_sales, resolve_output_folder, rates
from homefeed.schema import LISTING, SOLD
from homefeed.sources.tables import read_feeds


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from properties that sold more than once."""
    return compute_price_index(load_clean_sales(spark, data_dir))


def sale_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a price model on sales before 2025, and predict the price of each later sale."""
    sales = load_clean_sales(spark, data_dir)
    return run_price_model(
        sales, rates(spark, data_dir), resolve_output_folder(spark, output)
    )


def listing_sale_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sale propensity model on listings before 2025, and score each later listing."""
    feeds = read_feeds(spark, data_dir)
    listings = label_listings(feeds[LISTING], feeds[SOLD])
    return run_propensity_model(
        listings, rates(spark, data_dir), resolve_output_folder(spark, output)
    )


def area_market_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the market areas into five tiers by price level and selling speed."""
    return run_area_tiers(
        load_clean_sales(spark, data_dir), resolve_output_folder(spark, output)
    )
