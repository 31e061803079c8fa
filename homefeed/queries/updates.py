"""Queries that incrementally update stored tables from the next monthly export or from a stream.

The streaming queries replay the stored tables in several batches and return the final state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import add_absent_columns
from homefeed.operators.dedup import VERSION_COUNT
from homefeed.plans import incremental
from homefeed.queries.inputs import resolve_output_folder, rates
from homefeed.schema import CLOSE_DATE, FEED_TYPES, LISTING_KEY, LISTING, SOLD
from homefeed.sources.archive import (
    split_by_arrival_time,
    write_feed_to_landing,
    restore_drop_folder,
)
from homefeed.sources.tables import read_feed, read_table
from homefeed.storage.store import TableStore
from homefeed.streaming.export_ingest import ExportIngest
from homefeed.streaming.market import (
    MARKET_COLUMNS,
    read_current_market,
    start_market_upsert,
)
from homefeed.streaming.monthly_sales import (
    SALES_COLUMNS,
    read_monthly_sales,
    start_monthly_sales,
)
from homefeed.streaming.quality import ERROR_COUNTS_TABLE, start_quality_monitor
from homefeed.streaming.runner import read_feed_stream

REPLAY_BATCHES = 3


def _replay_as_stream(
    spark: SparkSession, data_dir: str, feed: str, columns: Sequence[str], output: str
) -> DataFrame:
    """Replay the given columns of a stored feed as a streaming DataFrame."""
    landing_dir = f"{output}/landing/{feed}"
    records = read_feed(spark, data_dir, feed, keep_nan=True).select(*columns)
    return read_feed_stream(
        spark,
        landing_dir,
        write_feed_to_landing(records, landing_dir, REPLAY_BATCHES),
        columns,
    )


def upsert_sold_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the current sales table, upsert the next export, and return the merged table."""
    store = TableStore(spark, resolve_output_folder(spark, output))
    incremental.init_current_sales(
        store, read_feed(spark, data_dir, SOLD, keep_nan=True)
    )
    incremental.merge_sales_delta(
        store, read_table(spark, data_dir, "sold_delta", keep_nan=True)
    )
    merged = add_absent_columns(
        incremental.read_current_sales(store), {"concessions_amount": "double"}
    )
    return merged.select(
        LISTING_KEY,
        "merge_action",
        "source_file",
        CLOSE_DATE,
        "close_price",
        "living_area",
        "city",
        "buyer_office_name",
        "builder_name",
        "concessions_amount",
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the county-by-month summary, then recompute the months the next export affects."""
    store = TableStore(spark, resolve_output_folder(spark, output))
    incremental.init_monthly_summary(store, read_feed(spark, data_dir, SOLD))
    previous_summary = store.read(incremental.MONTHLY_SUMMARY)
    incremental.refresh_summary(store, read_table(spark, data_dir, "sold_delta"))
    return incremental.compare_summaries(
        store.read(incremental.MONTHLY_SUMMARY), previous_summary
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the export files in arrival order, maintaining each feed's current records."""
    output = resolve_output_folder(spark, output)
    ingest = ExportIngest(spark, f"{output}/landing", output)
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "export_files"), REPLAY_BATCHES
    ):
        restore_drop_folder(batch, ingest.export_dir)
        ingest.run()
    return ingest.current_records().select(
        "feed",
        LISTING_KEY,
        "file_path",
        "record_no",
        "mls_status",
        "list_price",
        "close_price",
        VERSION_COUNT,
    )


def stream_market_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert both feeds into the market table; sales supersede listings in any arrival order."""
    output = resolve_output_folder(spark, output)
    listings = _replay_as_stream(spark, data_dir, LISTING, MARKET_COLUMNS, output)
    sales = _replay_as_stream(spark, data_dir, SOLD, MARKET_COLUMNS, output)
    start_market_upsert(listings, sales, output).awaitTermination()
    return read_current_market(TableStore(spark, output)).select(
        LISTING_KEY,
        "feed",
        "feed_pos",
        "mls_status",
        "list_price",
        "close_price",
        "ppsf",
        "yr_mo",
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the sales feed into monthly totals per county, applying corrections as they arrive."""
    output = resolve_output_folder(spark, output)
    sales = _replay_as_stream(spark, data_dir, SOLD, SALES_COLUMNS, output)
    start_monthly_sales(sales, output).awaitTermination()
    return read_monthly_sales(TableStore(spark, output), rates(spark, data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the listing feed into running error counts per export month and a quarantine table."""
    output = resolve_output_folder(spark, output)
    listings = _replay_as_stream(spark, data_dir, LISTING, list(FEED_TYPES), output)
    for query in start_quality_monitor(listings, output):
        query.awaitTermination()
    return TableStore(spark, output).read(ERROR_COUNTS_TABLE)
