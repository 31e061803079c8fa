"""Jobs that profile the residential records of each feed before cleaning."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import DATE_FORMATS
from homefeed.operators.columns import union_feeds
from homefeed.operators.completeness import (
    drop_sparse_columns,
    null_report,
    get_sparse_columns,
)
from homefeed.operators.distributions import Distributions, describe_numeric
from homefeed.operators.extras import drop_columns, expand_extra_columns
from homefeed.operators.filters import is_residential
from homefeed.operators.rates import (
    summarize_unmatched_rates,
    with_monthly_rate_from_raw_date,
)
from homefeed.schema import FEED_DATE_COLUMNS, LISTING, SOLD, record_columns
from homefeed.session import run_named_concurrently, run_concurrently
from homefeed.storage.outputs import write_outputs, write_table

# The numeric columns whose distributions are charted.
PROFILED_COLUMNS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
    "year_built",
)

# The three most important numeric columns in each feed.
CORE_COLUMNS = {
    SOLD: ("close_price", "list_price", "days_on_market"),
    LISTING: ("close_price", "living_area", "days_on_market"),
}


def for_each_feed(
    feeds: Mapping[str, DataFrame], transform: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``transform(feed, residential_records)`` on all feeds concurrently and union the results."""
    spark = next(iter(feeds.values())).sparkSession
    tasks = {
        feed: partial(transform, feed, df.where(is_residential()))
        for feed, df in feeds.items()
    }
    return union_feeds(run_named_concurrently(spark, tasks))


def describe_core_columns(feed: str, records: DataFrame) -> DataFrame:
    """Return summary statistics for the feed's :data:`CORE_COLUMNS`."""
    return describe_numeric(records, CORE_COLUMNS[feed])


def get_chart_table_builders(
    records: DataFrame, columns: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the columns' distribution chart tables, keyed by output name."""
    distributions = Distributions(records, columns)
    return {
        "histograms": distributions.histograms,
        "density_curves": distributions.density_curves,
        "boxes": distributions.box_summary,
    }


def run_profile(
    feeds: Mapping[str, DataFrame],
    monthly_rates: DataFrame,
    output: str,
    columns: Sequence[str] = PROFILED_COLUMNS,
    date_forms: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Write per-feed null reports and chart data, plus listings with rates; return box plot stats."""

    def write_completeness(feed: str, records: DataFrame) -> None:
        null_stats = write_table(null_report(records), f"{output}/{feed}/null_report")
        if feed == LISTING:
            enriched = with_monthly_rate_from_raw_date(
                records, monthly_rates, FEED_DATE_COLUMNS[feed], date_forms
            )
            pruned = expand_extra_columns(
                drop_columns(enriched, get_sparse_columns(null_stats))
            )
            write_table(pruned, f"{output}/{feed}/with_rates")

    def profile_feed(feed: str, records: DataFrame) -> DataFrame:
        spark = records.sparkSession
        chart_tables, _ = run_concurrently(
            spark,
            lambda: write_outputs(
                spark, f"{output}/{feed}", get_chart_table_builders(records, columns)
            ),
            lambda: write_completeness(feed, records),
        )
        return chart_tables["boxes"]

    return for_each_feed(feeds, profile_feed)


def run_sparse_column_removal(feeds: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each feed without its sparse columns; return row counts and the columns dropped."""

    def prune_feed(feed: str, records: DataFrame) -> DataFrame:
        written = write_table(drop_sparse_columns(records), f"{output}/{feed}")
        columns_before = record_columns(records)
        columns_after = record_columns(written)
        return written.agg(
            F.count("*").alias("row_count"),
            F.lit(len(columns_before)).alias("columns_before"),
            F.lit(len(columns_after)).alias("columns_after"),
            F.lit(",".join(sorted(set(columns_before) - set(columns_after)))).alias(
                "dropped_columns"
            ),
        )

    return for_each_feed(feeds, prune_feed)


def run_rate_enrichment(
    feeds: Mapping[str, DataFrame], monthly_rates: DataFrame, output: str
) -> DataFrame:
    """Write each feed with only the monthly rate added, plus counts of rows with no matching rate."""

    def enrich_feed(feed: str, records: DataFrame) -> DataFrame:
        enriched = with_monthly_rate_from_raw_date(
            records, monthly_rates, FEED_DATE_COLUMNS[feed]
        )
        written = write_table(enriched, f"{output}/{feed}")
        write_table(
            summarize_unmatched_rates(written), f"{output}/{feed}_unmatched_rates"
        )
        return written

    return for_each_feed(feeds, enrich_feed)
