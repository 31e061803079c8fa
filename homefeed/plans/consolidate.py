"""Consolidate export files with differing schemas into unified tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import month_start
from homefeed.operators.columns import add_absent_columns
from homefeed.operators.extras import expand_extra_columns
from homefeed.operators.filters import is_residential
from homefeed.operators.funnel import initial_stages, build_stage_funnel
from homefeed.operators.parsing import parse_dates
from homefeed.schema import (
    FEED_DATE_COLUMNS,
    LISTING_KEY,
    RECORD_TYPES,
    column_for_feed,
)
from homefeed.sources.exports import Exports
from homefeed.storage.outputs import write_outputs, write_table


def run_consolidation(exports: Exports, feed: str, output_dir: str) -> DataFrame:
    """Write a feed's residential records to ``residential``, with the union of all files' columns.

    Also reports per-file record counts, skipped files, and row counts before and after filtering.
    """
    records = add_absent_columns(exports.records(feed), {"property_type": "string"})
    residential_df = records.where(is_residential())
    outputs = {
        "residential": exports.form.as_export(residential_df),
        "stage_counts": build_stage_funnel(initial_stages(records)),
        **exports.reports(feed),
    }
    write_outputs(records.sparkSession, output_dir, outputs, as_csv=["residential"])
    return residential_df


def run_staging(exports: Exports, output_dir: str) -> DataFrame:
    """Write all records to the typed Parquet table ``records``, so they are parsed only once.

    The table is partitioned by feed and month (close month for sales, listing month for listings).
    """
    records = add_absent_columns(
        exports.records(), dict.fromkeys(FEED_DATE_COLUMNS.values(), "string")
    )
    parsed_df = parse_dates(records, forms=exports.form.date_forms)
    output_df = expand_extra_columns(
        parsed_df.withColumn(
            "year_month", month_start(column_for_feed(FEED_DATE_COLUMNS))
        )
    )
    write_outputs(records.sparkSession, output_dir, exports.reports())
    return write_table(
        output_df, f"{output_dir}/records", partition_by=["feed", "year_month"]
    )


def compute_partition_totals(staged_df: DataFrame) -> DataFrame:
    """Compute control totals for each partition of the table written by :func:`run_staging`."""
    return (
        add_absent_columns(staged_df, RECORD_TYPES)
        .groupBy("feed", "year_month")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.count_distinct(LISTING_KEY).alias("key_count"),
            F.sum("list_price").alias("list_price_total"),
        )
    )
