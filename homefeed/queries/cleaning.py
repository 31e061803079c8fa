"""Queries for individual cleaning steps and the records that each step removes."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import select_existing
from homefeed.operators.dedup import (
    VERSION_COUNT,
    find_duplicates,
    keep_last_with_count,
)
from homefeed.operators.filters import is_residential, all_not_null
from homefeed.operators.impute import IMPUTED_COLUMNS, impute_missing
from homefeed.operators.metrics import with_month_key
from homefeed.operators.parsing import parse_dates_with_error_count
from homefeed.plans.cleaning import LISTINGS, SALES, CleaningRules
from homefeed.plans.profiling import for_each_feed
from homefeed.plans.repairs import run_coordinate_repair, run_label_standardization
from homefeed.plans.validation import run_date_check, run_quarantine
from homefeed.queries.inputs import load_latest_records, resolve_output_folder
from homefeed.schema import (
    CLOSE_DATE,
    CONTRACT_DATE,
    LISTING_KEY,
    LISTING_DATE,
    LISTING,
    SOLD,
)
from homefeed.sources.tables import read_feed, read_feeds
from homefeed.storage.outputs import write_table
from homefeed.storage.scratch import stage_with_count


def sold_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales records retained and removed at each cleaning stage."""
    return SALES.funnel_without_outliers(read_feed(spark, data_dir, SOLD))


def listing_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing records retained and removed at each cleaning stage."""
    return LISTINGS.funnel_without_outliers(read_feed(spark, data_dir, LISTING))


def validity_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that fail each timeline and location rule, before those filters apply."""
    return LISTINGS.flag_counts(LISTINGS.flag(read_feed(spark, data_dir, LISTING)))


def sold_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that fail each timeline and location rule, before those filters apply."""
    return SALES.flag_counts(SALES.flag(read_feed(spark, data_dir, SOLD)))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate of a listing key and whether deduplication keeps it."""

    def find_feed_duplicates(_feed: str, records: DataFrame) -> DataFrame:
        id_columns = ("feed_pos", LISTING_KEY, "source_file")
        return find_duplicates(records.select(*id_columns)).selectExpr(
            *id_columns,
            "occurrence",
            "first_record.feed_pos AS first_feed_pos",
            "is_last",
        )

    return for_each_feed(read_feeds(spark, data_dir), find_feed_duplicates)


def latest_listing_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each residential listing, with its version count."""
    records = read_feed(spark, data_dir, LISTING, keep_nan=True)
    latest = keep_last_with_count(records.where(is_residential()))
    return write_table(latest, f"{resolve_output_folder(spark, output)}/latest").select(
        "feed_pos",
        LISTING_KEY,
        "source_file",
        "mls_status",
        "list_price",
        "close_price",
        "city",
        CLOSE_DATE,
        VERSION_COUNT,
    )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four date columns of each sales record as timestamps and count parse failures."""
    parsed = parse_dates_with_error_count(read_feed(spark, data_dir, SOLD))
    return with_month_key(parsed, CLOSE_DATE).select(
        "feed_pos",
        LISTING_DATE,
        CONTRACT_DATE,
        CLOSE_DATE,
        "contract_status_change_date",
        "year_month",
        "unreadable_count",
    )


def strict_date_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Quarantine export files with unparseable dates and report the first error in each."""
    feeds = read_feeds(spark, data_dir, keep_nan=True)
    return run_date_check(feeds, resolve_output_folder(spark, output), stop_on_failure)


def impute_sold_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attributes of sold homes with zero, false, ``Unknown`` or the median."""
    valid_sales = load_latest_records(spark, data_dir, SOLD).where(
        all_not_null(*SALES.essential)
    )
    attributes, row_count = stage_with_count(
        select_existing(valid_sales, [LISTING_KEY, *IMPUTED_COLUMNS])
    )
    return impute_missing(attributes, row_count)


def _quarantine_rejects(
    rules: CleaningRules, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    records = read_feed(spark, data_dir, rules.feed, keep_nan=True)
    rejects = run_quarantine(records, rules, resolve_output_folder(spark, output))
    return rejects.select("feed_pos", "source_file", LISTING_KEY, "reason")


def sold_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each sales record that cleaning removes, with the first rule it fails."""
    return _quarantine_rejects(SALES, spark, data_dir, output)


def listing_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each listing record that cleaning removes, with the first rule it fails."""
    return _quarantine_rejects(LISTINGS, spark, data_dir, output)


def repair_coordinates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the coordinates that cleaning would reject and report the strategy used."""
    located = run_coordinate_repair(
        read_feeds(spark, data_dir), resolve_output_folder(spark, output)
    )
    return located.where(all_not_null("repair")).selectExpr(
        "feed",
        LISTING_KEY,
        "repair",
        "repaired_latitude AS latitude",
        "repaired_longitude AS longitude",
    )


def standardize_segment_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize inconsistent spellings of office, location and subtype labels."""
    feeds = read_feeds(spark, data_dir, keep_nan=True)
    return run_label_standardization(feeds, resolve_output_folder(spark, output))
