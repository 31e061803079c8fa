"""Listing lifecycle analysis: track listings across exports and feeds, and link relisted homes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.dates import month_index, month_start
from homefeed.functions.expressions import first_matching_name, null_as_false
from homefeed.operators.components import merge_connected_components
from homefeed.operators.filters import all_not_null
from homefeed.operators.metrics import with_month_key
from homefeed.operators.parsing import parse_dates
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.skew import HotGroups
from homefeed.operators.summaries import count, count_true, mean, median
from homefeed.operators.survival import compute_survival_curves
from homefeed.operators.windows import GroupWindow
from homefeed.plans.cleaning import filter_residential_with_key
from homefeed.schema import (
    CLOSE_DATE,
    CONTRACT_DATE,
    COUNTY,
    LISTING_KEY,
    LISTING_DATE,
    SOLD,
)
from homefeed.storage.scratch import stage_with_count

LISTING_COHORTS = SegmentSpec(
    [COUNTY, "year_month"],
    {
        "listing_count": count(),
        "sold_count": count("sold_on"),
        "sold_share": mean("sales"),
        "sold_within_90_count": count_true("sold_within_90"),
        "median_days_to_close": median("days_to_close"),
    },
)


def has_valid_parcel() -> Column:
    """Check that the parcel number has a non-zero digit. All-zero values are placeholders."""
    return F.col("parcel_number").rlike("[1-9]")


def build_price_history(listing_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history from a materialized feed.

    Each row covers a run of a listing's consecutive records with the same price.
    """
    priced_df = filter_residential_with_key(listing_feed).where("list_price > 0")
    records = priced_df.select(LISTING_KEY, "feed_pos", "list_price", "export_month")
    hot_keys = HotGroups.find(records, [LISTING_KEY])
    record_window = GroupWindow(
        [LISTING_KEY],
        ["feed_pos"],
        running={"record_no": F.lit(1)},
        previous={"previous_price": "list_price"},
        overall={"records": F.count("*")},
    )
    change_window = GroupWindow(
        [LISTING_KEY],
        ["feed_pos"],
        running={"version_no": F.lit(1)},
        following={"valid_to": "export_month", "next_change": "record_no"},
    )
    numbered_df = record_window.apply(records, hot_keys)
    changes_df = numbered_df.where("list_price IS DISTINCT FROM previous_price")
    return change_window.apply(changes_df, hot_keys).selectExpr(
        LISTING_KEY,
        "int(version_no) AS version_no",
        "list_price",
        "export_month AS valid_from",
        "valid_to",
        "list_price - previous_price AS price_change",
        "coalesce(next_change, records + 1) - record_no AS record_count",
    )


def compute_reporting_lags(sold_feed: DataFrame) -> DataFrame:
    """Count sales and repriced sales by close month and the lag in months until first reported.

    ``reported_share`` is the cumulative share of the month's sales reported within that lag.
    """
    sales = (
        parse_dates(filter_residential_with_key(sold_feed), [CLOSE_DATE])
        .groupBy(LISTING_KEY)
        .agg(
            F.max_by(month_start(CLOSE_DATE), "feed_pos").alias("year_month"),
            F.min("export_month").alias("first_export"),
            (F.min("close_price") < F.max("close_price")).alias("repriced"),
        )
    )
    lag_months = month_index("first_export") - month_index("year_month")
    lags_df = (
        sales.where(all_not_null("year_month"))
        .groupBy("year_month", lag_months.alias("lag_months"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if("repriced").alias("repriced_count"),
        )
    )
    month_window = Window.partitionBy("year_month")
    cumulative_count = F.sum("sale_count").over(month_window.orderBy("lag_months"))
    return lags_df.withColumn(
        "reported_share", cumulative_count / F.sum("sale_count").over(month_window)
    )


def compute_conversion(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute listing-to-sale conversion and days to close per county and listing month.

    Both inputs must be deduplicated by listing key.
    """
    close_dates_df = sales.select(LISTING_KEY, F.col(CLOSE_DATE).alias("sold_on"))
    days_to_close = F.datediff("sold_on", LISTING_DATE)
    outcome_exprs = {
        "sales": all_not_null("sold_on").cast("int"),
        "days_to_close": days_to_close,
        "sold_within_90": days_to_close.between(0, 90),
    }
    joined_df = with_month_key(listings, LISTING_DATE).join(
        close_dates_df, LISTING_KEY, "left"
    )
    return LISTING_COHORTS.summary(joined_df.withColumns(outcome_exprs))


def reconcile_feeds(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the keys on which the feeds disagree, each with its first matching ``issue``.

    Both inputs must be deduplicated by listing key.
    """
    listing_df = listings.select(
        LISTING_KEY,
        F.lit(True).alias("has_listing"),
        F.col("mls_status").alias("listing_status"),
        F.col("close_price").alias("listing_close_price"),
        F.to_date(CLOSE_DATE).alias("listing_close_day"),
    )
    sold_df = sales.select(
        LISTING_KEY,
        F.lit(True).alias("has_sale"),
        F.col("close_price").alias("sold_close_price"),
        F.to_date(CLOSE_DATE).alias("sold_close_day"),
    )
    is_closed = null_as_false(F.col("listing_status") == "Closed")
    issue_conditions = {
        "sale_without_listing": F.isnull("has_listing"),
        "closed_without_sale": F.isnull("has_sale"),
        "listing_not_closed": ~is_closed,
        "price_differs": ~F.equal_null("listing_close_price", "sold_close_price"),
        "date_differs": ~F.equal_null("listing_close_day", "sold_close_day"),
    }
    closed_or_sold_df = listing_df.join(sold_df, LISTING_KEY, "full").where(
        is_closed | F.col("has_sale")
    )
    return closed_or_sold_df.select(
        LISTING_KEY,
        first_matching_name(issue_conditions).alias("issue"),
        "listing_status",
        "listing_close_price",
        "sold_close_price",
        "listing_close_day",
        "sold_close_day",
    ).where(all_not_null("issue"))


def link_relistings(market_df: DataFrame) -> DataFrame:
    """Resolve each record to a property, with its listing count and total days on market.

    Properties are the connected components of records that share a parcel or an address. Each
    parcel starts as one node, and the nodes at an address are linked only to the one with the
    minimum ID, so the number of edges never exceeds the number of records.
    """
    parcel_node_id = F.concat(F.lit("parcel "), "parcel_number")
    listing_node_id = F.concat(F.lit("listing "), LISTING_KEY)
    records, row_count = stage_with_count(
        market_df.where(all_not_null(LISTING_KEY)).select(
            LISTING_KEY,
            F.when(has_valid_parcel(), parcel_node_id)
            .otherwise(listing_node_id)
            .alias("home"),
            F.lower(F.trim("unparsed_address")).alias("street"),
            F.substring("postal_code", 1, 5).alias("zip"),
            F.greatest("days_on_market", F.lit(0.0)).alias("days"),
        )
    )

    def add_group_aggregates(
        df: DataFrame, keys: list[str], **aggregates: Column
    ) -> DataFrame:
        return GroupWindow(keys, overall=aggregates).apply(
            df, HotGroups.find(df, keys, row_count)
        )

    addresses_df = records.where("street != '' AND zip != ''").select(
        "street", "zip", "home"
    )
    edges_df = add_group_aggregates(
        addresses_df, ["street", "zip"], least_home=F.min("home")
    )
    components_df = merge_connected_components(
        records.drop("street", "zip"), "home", edges_df.drop("street", "zip")
    )
    return add_group_aggregates(
        components_df,
        ["home"],
        property_key=F.min(LISTING_KEY),
        listing_count=F.count("*"),
        total_days_on_market=F.sum("days"),
    ).drop("home", "days")


def compute_time_to_offer_curves(market_df: DataFrame) -> DataFrame:
    """Compute time-to-offer survival curves per county. Listings with no offer are right-censored."""
    days_on_market = F.col("days_on_market")
    valid_df = market_df.where(
        F.isnotnull(COUNTY) & (days_on_market >= 0) & (days_on_market < 2.0**63)
    )
    has_offer = (F.col("feed") == SOLD) | F.isnotnull(CONTRACT_DATE)
    durations_df = valid_df.withColumn("market_day", F.floor(days_on_market))
    curves_df = compute_survival_curves(durations_df, [COUNTY], "market_day", has_offer)
    return curves_df.withColumnRenamed("event_count", "offer_count")
