"""Market trends by county: prices, supply, inventory and the mortgage rate.

All windows run over monthly aggregates per county, so the number of months bounds partition size.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homefeed.functions.dates import month_index, month_start
from homefeed.operators.columns import union_feeds
from homefeed.operators.filters import all_not_null
from homefeed.operators.metrics import with_durations, with_month_key
from homefeed.operators.rates import with_monthly_rate
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.summaries import count, mean, median, total
from homefeed.plans.segments import SALE_MEASURES
from homefeed.schema import (
    CLOSE_DATE,
    COUNTY,
    FEED_DATE_COLUMNS,
    LISTING_DATE,
    LISTING,
    RATE,
    SOLD,
)

# Minimum number of months needed for a meaningful correlation.
MIN_CORRELATED_MONTHS = 3

# About 10,000 years: beyond any valid date range, but keeps sentinel values from overflowing a date.
_MAX_DAYS_ON_MARKET = 3_660_000

MONTHLY_MEASURES = {
    "sale_count": count(),
    "dollar_volume": total("close_price"),
    **SALE_MEASURES,
}

# Maps each output column to the monthly measure that is correlated with the mortgage rate.
CORRELATIONS = {
    "corr_sale_count": "sale_count",
    "corr_price_per_sq_ft": "median_price_per_sq_ft",
    "corr_days_on_market": "mean_days_on_market",
}

NEGOTIATION_SEGMENTS = SegmentSpec(
    [COUNTY, "close_year"],
    {
        "sale_count": count(),
        "median_price_ratio": median("price_ratio"),
        "over_ask_share": mean("over_ask"),
        "median_listing_to_contract_days": median("listing_to_contract_days"),
        "median_contract_to_close_days": median("contract_to_close_days"),
    },
)

INVENTORY_SEGMENTS = SegmentSpec(
    [COUNTY, "month_end"],
    {
        "on_market_count": count(),
        "median_list_price": median("list_price"),
        "mean_days_listed": mean("days_listed"),
    },
)


def _trailing_months_window(start_months_ago: int, end_months_ago: int) -> WindowSpec:
    """Return a per-county range window over trailing calendar months; missing months are gaps."""
    return (
        Window.partitionBy(COUNTY)
        .orderBy("month_no")
        .rangeBetween(-start_months_ago, -end_months_ago)
    )


def _with_monthly_windows(monthly_stats: DataFrame, **columns: Column) -> DataFrame:
    indexed = monthly_stats.withColumn("month_no", month_index("year_month"))
    return indexed.withColumns(columns).drop("month_no")


def _summarize_months_with_rates(
    sales: DataFrame, monthly_rates: DataFrame, measure_names: Iterable[str]
) -> DataFrame:
    """Aggregate the given :data:`MONTHLY_MEASURES` by county and month, and join the monthly rate."""
    segment_spec = SegmentSpec(
        [COUNTY, "year_month"], {name: MONTHLY_MEASURES[name] for name in measure_names}
    )
    monthly_stats = segment_spec.summary(with_month_key(sales, CLOSE_DATE))
    return with_monthly_rate(monthly_stats, monthly_rates, "year_month")


def compute_market_trend(sales: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Return monthly sales, prices and rates by county, with prior-month and prior-year price ratios."""

    def lagged_price_ratio(months_ago: int) -> Column:
        prior_price = F.max("median_close_price").over(
            _trailing_months_window(months_ago, months_ago)
        )
        return F.try_divide("median_close_price", prior_price)

    return _with_monthly_windows(
        _summarize_months_with_rates(sales, monthly_rates, MONTHLY_MEASURES),
        price_vs_prior_month=lagged_price_ratio(1),
        price_vs_prior_year=lagged_price_ratio(12),
    )


def compute_rate_correlations(sales: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each county's monthly measures with the mortgage rate."""

    def correlate_with_rate(measure: str) -> Column:
        # Computed manually because ``corr`` raises an error when either column is constant.
        both_vary = (F.min(measure) < F.max(measure)) & (F.min(RATE) < F.max(RATE))
        pearson = F.try_divide(
            F.covar_pop(measure, RATE), F.stddev_pop(measure) * F.stddev_pop(RATE)
        )
        return F.when((F.count("*") >= MIN_CORRELATED_MONTHS) & both_vary, pearson)

    return (
        _summarize_months_with_rates(sales, monthly_rates, CORRELATIONS.values())
        .where(all_not_null(RATE))
        .groupBy(COUNTY)
        .agg(
            F.count("*").alias("month_count"),
            *(
                correlate_with_rate(measure).alias(name)
                for name, measure in CORRELATIONS.items()
            ),
        )
    )


def summarize_negotiation_by_year(sales: DataFrame) -> DataFrame:
    """Summarize close vs. original list price, days to contract and days to close by county and year."""
    close_price = F.col("close_price")
    original_price = F.col("original_list_price")
    asking_price = F.when(original_price > 0, original_price)
    derived_columns = {
        "close_year": F.year(CLOSE_DATE),
        "price_ratio": F.try_divide(close_price, asking_price),
        "over_ask": (close_price > asking_price).cast("int"),
    }
    return NEGOTIATION_SEGMENTS.summary(
        with_durations(sales).withColumns(derived_columns)
    )


def compare_listings_to_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Count new listings and closed sales by county and month, with one- and three-month ratios.

    Both inputs must already be deduplicated by key.
    """
    events = {
        feed: records.select(
            COUNTY, month_start(FEED_DATE_COLUMNS[feed]).alias("year_month")
        )
        for feed, records in ((LISTING, listings), (SOLD, sales))
    }
    monthly_counts = (
        union_feeds(events)
        .dropna()
        .groupBy(COUNTY, "year_month")
        .agg(
            F.count_if(F.col("feed") == LISTING).alias("new_listings"),
            F.count_if(F.col("feed") == SOLD).alias("closed_sales"),
        )
    )
    rolling_sales = F.sum("closed_sales").over(_trailing_months_window(2, 0))
    rolling_listings = F.sum("new_listings").over(_trailing_months_window(2, 0))
    return _with_monthly_windows(
        monthly_counts,
        sales_per_listing=F.try_divide("closed_sales", "new_listings"),
        sales_per_listing_3m=F.try_divide(rolling_sales, rolling_listings),
    )


def compute_month_end_inventory(
    market: DataFrame, months: Collection[date]
) -> DataFrame:
    """Summarize inventory count, list price and days listed by county at the end of each of ``months``.

    A home is on the market for ``days_on_market`` days from its listing date. Each row is exploded
    only to the month ends in that range, which avoids a cross join with every month.
    """
    target_months = sorted({month.year * 12 + month.month for month in months}) or [0]
    listing_date = F.to_date(LISTING_DATE)
    capped_days = F.least("days_on_market", F.lit(_MAX_DAYS_ON_MARKET)).try_cast("int")
    first_month = F.greatest(month_index(listing_date), F.lit(target_months[0]))
    last_month = F.least(
        month_index(F.date_add(listing_date, capped_days + 1)) - 1,
        F.lit(target_months[-1]),
    )
    month_end = F.last_day(
        F.add_months(listing_date, F.col("month_no") - month_index(listing_date))
    )
    on_market = (
        market.where(all_not_null(LISTING_DATE) & (F.col("days_on_market") >= 0))
        .withColumn(
            "month_no",
            F.explode(
                F.when(first_month <= last_month, F.sequence(first_month, last_month))
            ),
        )
        .where(F.col("month_no").isin(target_months))
        .withColumns(
            {"month_end": month_end, "days_listed": F.datediff(month_end, listing_date)}
        )
    )
    return INVENTORY_SEGMENTS.summary(on_market)
