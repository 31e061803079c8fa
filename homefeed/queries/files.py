"""Queries that audit the raw export files and the outgoing CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homefeed.plans import export_audit
from homefeed.plans.consolidate import compute_partition_totals, run_staging
from homefeed.queries.inputs import (
    load_checked_exports,
    prepare_drop_folder,
    resolve_output_folder,
)
from homefeed.schema import CLOSE_DATE, LISTING_KEY, LISTING
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.exports import Exports, discover_exports, with_file_order
from homefeed.sources.tables import read_feed
from homefeed.storage.outputs import read_csv, write_csv

# Date formats to try on files of unknown origin: the usual ones, plus T-separated and day-first.
_CANDIDATE_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
)


def discover_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files in the drop folder with their feed, size and ordinal position."""
    files = with_file_order(
        discover_exports(spark, prepare_drop_folder(spark, data_dir))
    )
    return files.select("file_path", "feed", "file_ord", "size_bytes")


def export_load_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the load status, failure reason and record count of each export file."""
    exports = load_checked_exports(spark, data_dir)
    return export_audit.run_load_report(exports, resolve_output_folder(spark, output))


def stage_exports_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the exports as Parquet partitioned by feed and month, and return partition totals."""
    exports = load_checked_exports(spark, data_dir)
    return compute_partition_totals(
        run_staging(exports, resolve_output_folder(spark, output))
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or reordered across the export files of each feed."""
    return export_audit.detect_header_drift(load_checked_exports(spark, data_dir))


def infer_export_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a common type for each export column across all files of its feed."""
    exports = load_checked_exports(spark, data_dir)
    return export_audit.run_type_inference(
        exports, resolve_output_folder(spark, output)
    )


def drop_repeated_header_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listings without duplicate columns, and report what the dropped columns held."""
    exports = load_checked_exports(spark, data_dir, LISTING)
    return export_audit.run_duplicate_column_removal(
        exports, LISTING, resolve_output_folder(spark, output)
    )


def unreadable_export_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cells that fail to parse as their column's type, and quarantine their records."""
    exports = load_checked_exports(spark, data_dir)
    return export_audit.run_cell_validation(
        exports, resolve_output_folder(spark, output)
    )


def standardize_export_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_forms: Sequence[str] = _CANDIDATE_DATE_FORMATS,
) -> DataFrame:
    """Write all records with parsed dates, and report the date formats each file uses."""
    export_format = ExportFormat(date_forms=date_forms)
    exports = Exports.under(spark, prepare_drop_folder(spark, data_dir), export_format)
    return export_audit.run_date_standardization(
        exports, resolve_output_folder(spark, output)
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full listing feed to CSV and read it back as a dashboard tool would."""
    listings = read_feed(spark, data_dir, LISTING)
    path = f"{resolve_output_folder(spark, output)}/listings"
    write_csv(listings, path)
    return read_csv(spark, path, listings.schema).select(
        "feed_pos",
        "export_month",
        LISTING_KEY,
        "list_office_name",
        "city",
        "postal_code",
        "latitude",
        "list_price",
        "pool_private_yn",
        CLOSE_DATE,
        "public_remarks",
    )
