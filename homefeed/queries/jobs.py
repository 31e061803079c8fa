"""End-to-end jobs. Each writes its full tables and returns the main columns of the first one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.cells import try_cast_text
from homefeed.operators.columns import add_absent_columns, union_feeds
from homefeed.operators.extras import describe_extra_columns
from homefeed.operators.flags import COORDINATE_FLAGS
from homefeed.operators.metrics import DURATIONS
from homefeed.operators.outliers import OUTLIER_FLAGS
from homefeed.plans import dashboards
from homefeed.plans.consolidate import run_consolidation
from homefeed.plans.market import run_market, run_market_on_exports
from homefeed.plans.refresh import publish_tables, run_refresh
from homefeed.queries.inputs import (
    load_checked_exports,
    prepare_drop_folder,
    resolve_output_folder,
    prepare_rate_file,
    rates,
)
from homefeed.schema import (
    CLOSE_DATE,
    COUNTY,
    EXTRA_CELLS,
    LISTING_KEY,
    LISTING_DATE,
    LISTING,
    RATE,
    RECORD_TYPES,
    SOLD,
    SUBTYPE,
)
from homefeed.session import run_concurrently
from homefeed.sources.tables import has_table, read_feed, read_feeds
from homefeed.storage.store import TableStore

_OUTLIER_FLAGS = tuple(OUTLIER_FLAGS.values())
_SALE_METRIC_COLUMNS = ("yr_mo", RATE, "price_ratio", "price_per_sq_ft")
_LISTING_MONTH_COLUMNS = ("year", "month", "yr_mo", RATE)

# The market job omits columns it cannot derive from the input; its queries add them as nulls.
_MARKET_TYPES = {
    **RECORD_TYPES,
    **dict.fromkeys([RATE, "price_ratio", "close_to_original_list_ratio"], "double"),
    **dict.fromkeys(DURATIONS, "bigint"),
    "yr_mo": "string",
}


def _run_feed_job(
    job: dashboards.FeedJob, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    records = read_feed(spark, data_dir, job.rules.feed)
    return job.run(
        records, rates(spark, data_dir), resolve_output_folder(spark, output)
    )


def _prepare_raw_paths(
    spark: SparkSession, data_dir: str, output: str | None, resumes: bool = False
) -> tuple[str, str, str]:
    """Prepare and return the drop folder, rate file and output paths for a raw-file job.

    If ``resumes`` is set, the exports go under the output folder so a restart finds the same files.
    """
    output = resolve_output_folder(spark, output)
    landing_dir = f"{output}/landing" if resumes else None
    export_dir, rate_file = run_concurrently(
        spark,
        lambda: prepare_drop_folder(spark, data_dir, landing_dir),
        lambda: prepare_rate_file(spark, data_dir),
    )
    return export_dir, rate_file, output


def consolidate_sold_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all sales export files, regardless of schema, into one residential CSV export."""
    exports = load_checked_exports(spark, data_dir, SOLD)
    records = run_consolidation(exports, SOLD, resolve_output_folder(spark, output))
    return add_absent_columns(records, RECORD_TYPES).select(
        "file_path",
        "record_no",
        LISTING_KEY,
        "city",
        "postal_code",
        "list_office_name",
        CLOSE_DATE,
        "close_price",
        "original_list_price",
        "living_area",
        "cooling_yn",
        "architecture_style",
        "public_remarks",
    )


def consolidate_listing_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all listing export files, including duplicate columns, into one residential export."""
    exports = load_checked_exports(spark, data_dir, LISTING)
    records = run_consolidation(exports, LISTING, resolve_output_folder(spark, output))
    return add_absent_columns(records, RECORD_TYPES).select(
        "file_path",
        "record_no",
        LISTING_KEY,
        "mls_status",
        "city",
        "postal_code",
        LISTING_DATE,
        "list_price",
        try_cast_text(F.col(EXTRA_CELLS)["list_price.1"], "double").alias(
            "list_price_1"
        ),
        "living_area",
        "heating_yn",
        "public_remarks",
    )


def sold_final_from_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table from raw sales files and the rate file, flagging outliers."""
    dashboard_df = dashboards.SALES_FLAGGED.run_on_exports(
        spark, *_prepare_raw_paths(spark, data_dir, output)
    )
    return dashboard_df.select(
        LISTING_KEY,
        "file_path",
        CLOSE_DATE,
        "close_price",
        *_SALE_METRIC_COLUMNS,
        *_OUTLIER_FLAGS,
    )


def listing_final_from_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table from raw listing files and the rate file, flagging outliers."""
    dashboard_df = dashboards.LISTINGS_FLAGGED.run_on_exports(
        spark, *_prepare_raw_paths(spark, data_dir, output)
    )
    return dashboard_df.select(
        LISTING_KEY,
        "file_path",
        "list_price",
        "yr_mo",
        RATE,
        "list_price_per_sq_ft",
        *_OUTLIER_FLAGS,
    )


def market_from_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the market table from the raw files of both feeds, tolerating malformed files."""
    market = run_market_on_exports(spark, *_prepare_raw_paths(spark, data_dir, output))
    return add_absent_columns(market, _MARKET_TYPES).select(
        LISTING_KEY,
        "file_path",
        "list_price",
        "close_price",
        RATE,
        "price_ratio",
        "ppsf",
        "yr_mo",
        *DURATIONS,
    )


def monthly_refresh_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all five tables from raw files in a resumable run; return their control totals."""
    return run_refresh(
        spark, *_prepare_raw_paths(spark, data_dir, output, resumes=True)
    )


def publish_extra_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the sales, listing and market tables, and describe their undeclared columns."""
    export_dir, rate_file, output = _prepare_raw_paths(
        spark, data_dir, output, resumes=True
    )
    store = TableStore(spark, output)
    table_names = ("sold_final", "listing_final", "market")
    publish_tables(store, export_dir, rate_file, table_names)
    report = union_feeds(
        {name: describe_extra_columns(store.read(name)) for name in table_names}
    )
    return report.withColumnRenamed("feed", "table_name")


def sold_final_flagged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the clean sales dashboard table with rates and metrics; flag but keep outliers."""
    return _run_feed_job(dashboards.SALES_FLAGGED, spark, data_dir, output).select(
        LISTING_KEY,
        CLOSE_DATE,
        "close_price",
        "living_area",
        "days_on_market",
        *_SALE_METRIC_COLUMNS,
        *DURATIONS,
        *_OUTLIER_FLAGS,
    )


def sold_final_trimmed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table of sales listed before their offer, excluding price outliers."""
    return _run_feed_job(dashboards.SALES_TRIMMED, spark, data_dir, output).select(
        LISTING_KEY,
        CLOSE_DATE,
        "close_price",
        "living_area",
        *_SALE_METRIC_COLUMNS,
        *DURATIONS,
    )


def sold_flag_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag timeline and coordinate errors in sales for review, dropping only price outliers."""
    return _run_feed_job(dashboards.SALES_FLAG_ONLY, spark, data_dir, output).select(
        LISTING_KEY,
        "close_price",
        "listing_after_close_flag",
        "purchase_after_close_flag",
        *COORDINATE_FLAGS,
        "yr_mo",
        RATE,
        "price_per_sq_ft",
    )


def listing_final_flagged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the clean listings dashboard table, flagging outliers and all unsold listings."""
    return _run_feed_job(dashboards.LISTINGS_FLAGGED, spark, data_dir, output).select(
        LISTING_KEY,
        "list_price",
        "close_price",
        "living_area",
        "days_on_market",
        *_LISTING_MONTH_COLUMNS,
        "list_price_per_sq_ft",
        *_OUTLIER_FLAGS,
    )


def listing_final_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard table of listings that also pass the numeric range checks for sales."""
    return _run_feed_job(dashboards.LISTINGS_STRICT, spark, data_dir, output).select(
        LISTING_KEY,
        "mls_status",
        LISTING_DATE,
        "list_price",
        "living_area",
        "days_on_market",
        *_LISTING_MONTH_COLUMNS,
        "list_price_per_sq_ft",
    )


def listing_flag_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag listings with timeline or coordinate errors for review instead of dropping them."""
    return _run_feed_job(dashboards.LISTINGS_FLAG_ONLY, spark, data_dir, output).select(
        LISTING_KEY,
        "list_price",
        "contract_before_listing_flag",
        *COORDINATE_FLAGS,
        *_LISTING_MONTH_COLUMNS,
    )


def market_combined(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine both feeds into one lightly cleaned table, where a sale supersedes its listing."""
    monthly_rates = (
        rates(spark, data_dir) if has_table(spark, data_dir, "weekly_rates") else None
    )
    records = union_feeds(read_feeds(spark, data_dir))
    market = run_market(records, monthly_rates, resolve_output_folder(spark, output))
    return add_absent_columns(market, _MARKET_TYPES).select(
        LISTING_KEY,
        "feed",
        SUBTYPE,
        COUNTY,
        "list_price",
        "close_price",
        "days_on_market",
        "garage_spaces",
        RATE,
        "price_ratio",
        "close_to_original_list_ratio",
        "ppsf",
        "yr_mo",
        *DURATIONS,
    )
