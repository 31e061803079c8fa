"""Data quality audits for raw export files: load status, schema drift and type validation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import parse_with_format
from homefeed.functions.expressions import explode_rows, quote_identifier
from homefeed.operators.columns import add_absent_columns, union_feeds
from homefeed.operators.extras import drop_duplicate_headers, expand_extra_columns
from homefeed.operators.filters import is_residential
from homefeed.operators.parsing import (
    cast_columns,
    infer_column_types,
    parse_dates,
    with_invalid_cells,
)
from homefeed.schema import DATE_COLUMNS, LISTING_KEY, LISTING, SOLD, column_names
from homefeed.session import run_named_concurrently
from homefeed.sources.exports import Exports
from homefeed.storage.outputs import write_outputs, write_table
from homefeed.storage.scratch import stage


def run_load_report(exports: Exports, output_dir: str) -> DataFrame:
    """Report each file's load status, failure reason, and column, record and residential counts."""
    residential_counts_df = (
        exports.text(names=["property_type"])
        .where(is_residential())
        .groupBy("file_path")
        .count()
    )
    count_if_loaded = F.when(F.col("status") == "loaded", F.coalesce("count", F.lit(0)))
    report_df = (
        exports.files()
        .join(residential_counts_df, "file_path", "left")
        .withColumn("residential_count", count_if_loaded)
        .drop("header", "count")
    )
    tables = {
        "load_report": report_df,
        "skipped_files": exports.reports()["skipped_files"],
    }
    return write_outputs(exports.spark, output_dir, tables)["load_report"]


def detect_header_drift(exports: Exports) -> DataFrame:
    """Report schema drift across the loaded files, per feed and column.

    Includes the number of files with and without the column, its range of header positions, and
    the first and last file that contain it.
    """
    loaded_files_df = exports.files().where("status = 'loaded'")
    header_columns_df = loaded_files_df.select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    file_counts_df = loaded_files_df.groupBy("feed").agg(
        F.count("*").alias("file_count")
    )
    position = F.col("index") + 1
    # The file counts have one row per feed, so they are safe to broadcast.
    return (
        header_columns_df.join(F.broadcast(file_counts_df), "feed")
        .groupBy("feed", "column_name")
        .agg(
            F.count("*").alias("files_with"),
            (F.max("file_count") - F.count("*")).alias("files_without"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
    )


def run_duplicate_column_removal(
    exports: Exports, feed: str, output_dir: str
) -> DataFrame:
    """Write a feed's ``records`` with duplicate columns (``.1`` suffix) dropped.

    Returns one row per dropped column, counting its non-null values and the values that differ
    from the original column, across the files that contain it.
    """
    write_table(
        expand_extra_columns(drop_duplicate_headers(exports.records(feed))),
        f"{output_dir}/records",
    )
    duplicate_columns_df = (
        exports.files(feed)
        .select("file_path", "record_count", F.explode("header").alias("column_name"))
        .where(F.col("column_name").endswith(".1"))
    )
    return (
        duplicate_columns_df.join(
            _compare_duplicate_columns(exports, feed),
            ["file_path", "column_name"],
            "left",
        )
        .fillna(0)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
            F.sum("present_count").alias("present_count"),
            F.sum("differing_count").alias("differing_count"),
        )
    )


def _compare_duplicate_columns(exports: Exports, feed: str) -> DataFrame:
    """Count non-null values and mismatches with the original, per file and duplicate column."""
    duplicate_to_original = {
        n: n.removesuffix(".1") for n in exports.columns(feed) if n.endswith(".1")
    }
    header_names = list(
        dict.fromkeys(
            [LISTING_KEY, *duplicate_to_original, *duplicate_to_original.values()]
        )
    )
    quoted_cols = {
        name: quote_identifier(column)
        for name, column in column_names(header_names).items()
    }
    column_pairs = [
        {
            "column_name": F.lit(duplicate),
            "copy": quoted_cols[duplicate],
            "original": quoted_cols[original],
        }
        for duplicate, original in duplicate_to_original.items()
    ]
    null_pair = dict.fromkeys(
        ["column_name", "copy", "original"], F.lit(None).cast("string")
    )
    return (
        exports.text(feed, header_names)
        .select("file_path", explode_rows(column_pairs or [null_pair]))
        .groupBy("file_path", "column_name")
        .agg(
            F.count("copy").alias("present_count"),
            F.count_if(~F.equal_null("copy", "original")).alias("differing_count"),
        )
    )


def run_type_inference(exports: Exports, output_dir: str) -> DataFrame:
    """Infer column types across each feed's files, and write each feed cast to those types."""

    def infer_and_write_feed(feed: str) -> DataFrame:
        header_to_column = exports.columns(feed)
        raw_df = stage(exports.text(feed, list(header_to_column) or [LISTING_KEY]))
        report_df = write_table(
            infer_column_types(raw_df), f"{output_dir}/{feed}_types"
        )
        inferred_types = dict(
            report_df.select("column_name", "inferred_type").collect()
        )
        write_table(cast_columns(raw_df, inferred_types), f"{output_dir}/{feed}")
        column_to_header = {
            column: name for name, column in header_to_column.items() if column != name
        }
        source_columns_df = report_df.where(
            F.col("column_name").isin(list(header_to_column.values()))
        )
        return source_columns_df.replace(column_to_header, subset=["column_name"])

    reports = run_named_concurrently(
        exports.spark,
        {feed: partial(infer_and_write_feed, feed) for feed in (SOLD, LISTING)},
    )
    return union_feeds(reports)


def run_cell_validation(exports: Exports, output_dir: str) -> DataFrame:
    """Return cells that do not match their declared type; write their records to ``quarantine``."""
    validated_df = with_invalid_cells(exports.text(), forms=exports.form.date_forms)
    quarantine_df = write_table(
        validated_df.where(F.size("unreadable") > 0), f"{output_dir}/quarantine"
    )
    invalid_cells_df = quarantine_df.select(
        "file_path", "record_no", "feed", F.inline("unreadable")
    )
    return invalid_cells_df.select(
        "file_path", "record_no", "column_name", "feed", "expected", "cell_text"
    )


def run_date_standardization(exports: Exports, output_dir: str) -> DataFrame:
    """Write all ``records`` with parsed dates, and report which date formats each file uses.

    For each file, column and format, the report counts the values that match the format and those
    for which it is the first match, and gives the earliest and latest date. If all of a file's
    values match a later format but only some match an earlier one, the file is being misparsed.
    Values that match no format are counted under ``unreadable``.
    """
    date_formats = list(exports.form.date_forms)
    records = add_absent_columns(
        exports.records(), dict.fromkeys(DATE_COLUMNS, "string")
    )
    write_table(
        expand_extra_columns(parse_dates(records, forms=date_formats)),
        f"{output_dir}/records",
    )

    raw_dates_df = records.unpivot(
        "file_path", list(DATE_COLUMNS), "column_name", "text"
    ).dropna()
    parse_results = F.array(
        *(parse_with_format(F.col("text"), fmt) for fmt in date_formats), F.lit(None)
    )
    match_flags = F.transform(
        "readings", lambda parsed, i: parsed.isNotNull() | (i == len(date_formats))
    )
    format_matches_df = (
        raw_dates_df.withColumn("readings", parse_results)
        .withColumn("first_fit", F.array_position(match_flags, True) - 1)
        .select("*", F.posexplode("readings").alias("form_no", "moment"))
        .where("moment IS NOT NULL OR form_no = first_fit")
    )
    format_label = F.get(F.lit([*date_formats, "unreadable"]), "form_no").alias(
        "date_form"
    )
    return format_matches_df.groupBy("file_path", "column_name", format_label).agg(
        F.count("*").alias("fit_count"),
        F.count_if(F.expr("moment IS NOT NULL AND form_no = first_fit")).alias(
            "read_count"
        ),
        F.min("moment").alias("earliest"),
        F.max("moment").alias("latest"),
    )
