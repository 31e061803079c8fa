"""Combined market job: builds a lightly cleaned table in which a sale supersedes its listing."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.dates import DATE_FORMATS
from homefeed.operators import metrics
from homefeed.operators.columns import add_absent_columns, require_columns
from homefeed.operators.extras import expand_extra_columns
from homefeed.operators.filters import within_numeric_bounds
from homefeed.operators.funnel import initial_stages, build_stage_funnel
from homefeed.operators.impute import ZERO_IF_MISSING, fill_constant
from homefeed.operators.rates import compute_monthly_rates, with_rate_if_available
from homefeed.operators.segments import preview_records
from homefeed.plans.cleaning import current_records
from homefeed.plans.segments import MARKET_SEGMENTS
from homefeed.schema import LISTING_KEY, LISTING_DATE, RECORD_TYPES
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.exports import Exports
from homefeed.sources.rates import try_read_rate_series
from homefeed.storage.outputs import write_outputs, write_table

log = logging.getLogger(__name__)

_POSITIVE_COLUMNS = ("list_price", "living_area")

# Columns shown in the preview: identifiers, prices and derived metrics.
PREVIEW_COLUMNS = (
    "listing_key",
    "property_sub_type",
    "county_or_parish",
    "list_price",
    "close_price",
    "price_ratio",
    "close_to_original_list_ratio",
    "ppsf",
    "days_on_market",
    "yr_mo",
    "listing_to_contract_days",
    "contract_to_close_days",
)


def has_valid_price_and_area() -> Column:
    """Check that list price and living area are positive, the only market validation rule."""
    return within_numeric_bounds(positive=_POSITIVE_COLUMNS)


def add_market_metrics(records: DataFrame) -> DataFrame:
    """Fill missing counts with zero and add every metric that the available columns support."""
    return (
        records.transform(fill_constant, ZERO_IF_MISSING, 0.0)
        .transform(metrics.with_price_ratios)
        .transform(metrics.with_ppsf)
        .transform(metrics.with_activity_month)
        .transform(metrics.with_durations)
    )


def with_market_columns(records: DataFrame) -> DataFrame:
    """Add null columns for any required market columns that are missing from all raw files."""
    required_columns = (LISTING_KEY, "property_type", *_POSITIVE_COLUMNS)
    return add_absent_columns(
        records, {name: RECORD_TYPES[name] for name in required_columns}
    )


def build_market_records(
    records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Build the market table, without rates, from the union of both feeds with a ``feed`` column."""
    require_columns(records, _POSITIVE_COLUMNS)
    return add_market_metrics(
        current_records(records, date_formats).where(has_valid_price_and_area())
    )


def market_table(
    records: DataFrame,
    monthly_rates: DataFrame | None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Build the market table. Rates are joined on the listing month, even for sales."""
    usable_rates = monthly_rates if LISTING_DATE in records.columns else None
    market = build_market_records(records, date_formats)
    return expand_extra_columns(
        with_rate_if_available(market, usable_rates, LISTING_DATE)
    )


def run_market(
    records: DataFrame,
    monthly_rates: DataFrame | None,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Write the ``market`` table, row counts, preview and summaries from stored ``records``."""
    market = write_table(
        market_table(records, monthly_rates, date_formats), f"{output}/market"
    )
    reports = {
        "stage_counts": partial(
            build_stage_funnel,
            initial_stages(records),
            (market, {"market": F.lit(True)}),
        ),
        "preview": partial(preview_records, market, PREVIEW_COLUMNS),
    }
    summary_input = add_absent_columns(market, {"days_on_market": "double"})
    row_count = market.count()
    for name, segment_spec in MARKET_SEGMENTS.items():
        reports[name] = partial(segment_spec.report, summary_input, row_count)
    write_outputs(records.sparkSession, output, reports)
    return market


def run_market_on_exports(
    spark: SparkSession,
    export_dir: str,
    rate_file: str | None,
    output: str,
    export_format: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Run :func:`run_market` on an export directory, tolerating corrupt files and missing rates.

    If no file can be loaded, only the file reports are written and the result is empty.
    """
    exports = Exports.under(spark, export_dir, export_format)
    write_outputs(spark, output, exports.reports())
    records = with_market_columns(exports.records())
    if not exports.loaded_count:
        log.warning(
            "no export file under %s could be loaded; there is nothing to do",
            export_dir,
        )
        return expand_extra_columns(build_market_records(records))
    weekly_rates = try_read_rate_series(spark, rate_file)
    monthly_rates = (
        None if weekly_rates is None else compute_monthly_rates(weekly_rates)
    )
    return run_market(records, monthly_rates, output, export_format.date_forms)
