"""Incrementally maintain the combined market table from the listings and sales streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.expressions import null_as_false
from homefeed.operators.columns import union_feeds
from homefeed.operators.filters import is_residential
from homefeed.operators.parsing import parse_dates
from homefeed.plans.market import has_valid_price_and_area, add_market_metrics
from homefeed.schema import (
    CLOSE_DATE,
    CONTRACT_DATE,
    COUNTY,
    LISTING_KEY,
    LISTING_DATE,
    LISTING,
    SOLD,
    SUBTYPE,
)
from homefeed.storage.store import TableStore
from homefeed.streaming.runner import KeyedTable, start_store_updates

MARKET_TABLE = KeyedTable("market", [LISTING_KEY])

# Columns required by the market metrics and summaries. Any other input columns are stored too.
MARKET_COLUMNS = (
    "feed_pos",
    LISTING_KEY,
    "property_type",
    SUBTYPE,
    COUNTY,
    "mls_status",
    "list_price",
    "original_list_price",
    "close_price",
    "living_area",
    "days_on_market",
    LISTING_DATE,
    CONTRACT_DATE,
    CLOSE_DATE,
)


def start_market_upsert(
    listings_df: DataFrame, sales_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies inserts, updates and deletes to the market table.

    A sale supersedes its listing regardless of arrival order. An invalid record is stored as a
    tombstone, which prevents an older, late-arriving record from restoring the key.
    """
    records_df = parse_dates(
        union_feeds({LISTING: listings_df, SOLD: sales_df}).where(is_residential())
    )
    changes_df = add_market_metrics(records_df).withColumn(
        "is_removed", ~null_as_false(has_valid_price_and_area())
    )
    return start_store_updates(changes_df, output, MARKET_TABLE.upsert, every)


def read_current_market(store: TableStore) -> DataFrame:
    """Read the market table as of the last committed batch, excluding tombstones."""
    return MARKET_TABLE.read(store).where("NOT is_removed").drop("is_removed")
