"""Sales and listing jobs that transform raw feed records into denormalized dashboard tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.dates import DATE_FORMATS
from homefeed.operators import metrics
from homefeed.operators.columns import require_columns
from homefeed.operators.completeness import (
    null_report,
    non_null_counts,
    get_sparse_columns,
)
from homefeed.operators.dedup import find_duplicates
from homefeed.operators.extras import (
    drop_columns,
    drop_duplicate_headers,
    expand_extra_columns,
)
from homefeed.operators.filters import is_residential, all_not_null
from homefeed.operators.funnel import ROW_WEIGHT
from homefeed.operators.impute import impute_missing, median_measures
from homefeed.operators.outliers import (
    OUTLIER_COLUMNS,
    Fences,
    fence_measures,
    fences_from_quartiles,
    flag_outliers,
    outlier_impact,
    remove_outliers,
    is_within_fences,
)
from homefeed.operators.parsing import require_valid_dates
from homefeed.operators.rates import (
    compute_monthly_rates,
    count_unmatched,
    with_monthly_rate,
    with_monthly_rate_from_raw_date,
)
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.summaries import summarize_subsets
from homefeed.plans import cleaning
from homefeed.plans.profiling import (
    CORE_COLUMNS,
    get_chart_table_builders,
    describe_core_columns,
)
from homefeed.plans.segments import LISTING_SEGMENTS, SALE_SEGMENTS
from homefeed.schema import CLOSE_DATE, FEED_DATE_COLUMNS, LISTING_DATE, LISTING
from homefeed.session import run_concurrently
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.exports import Exports
from homefeed.sources.rates import read_rate_series
from homefeed.storage.outputs import write_outputs
from homefeed.storage.scratch import stage, stage_with_count


@dataclass(frozen=True)
class FeedTables:
    """The tables built by a :class:`FeedJob`. The first four all scan the same staged table.

    Attributes:
        current: the latest residential record per key, with flags and the monthly rate.
        clean: the valid rows of ``current``, with missing values imputed and metrics added.
            Includes outliers.
        final: ``clean`` with outliers flagged or removed.
        export: ``final`` without the columns that are sparse among the residential records.
        census: raw record counts, with one row for residential records and one for all others.
        null_report: per-column null counts for the residential records.
        fences: the IQR fences used for outlier detection, per column.
        current_count: the row count of ``current``, which is an upper bound for ``clean``,
            ``final`` and ``export``.
    """

    current: DataFrame
    clean: DataFrame
    final: DataFrame
    export: DataFrame
    census: DataFrame
    null_report: DataFrame
    fences: Mapping[str, Fences]
    current_count: int


@dataclass(frozen=True)
class FeedJob:
    """A job that cleans a feed, adds rates and metrics, handles outliers, and writes reports.

    Attributes:
        rules: the cleaning rules to apply.
        add_metrics: adds derived metric columns to the clean records.
        metric_inputs: input columns required only by the metrics.
        segments: the segment summaries to write, keyed by name. They include outliers.
        screened: the columns to check for outliers.
        outliers: whether outliers are flagged or removed.
        strict_dates: whether an unparseable date fails the job instead of being treated as null.
        full_report: whether to also write the diagnostic tables: statistics and chart data for
            the feed's core columns, duplicate records, and clean records without outliers.
    """

    rules: cleaning.CleaningRules
    add_metrics: Callable[[DataFrame], DataFrame]
    metric_inputs: tuple[str, ...]
    segments: Mapping[str, SegmentSpec]
    screened: tuple[str, ...] = OUTLIER_COLUMNS
    outliers: Literal["flag", "remove"] = "flag"
    strict_dates: bool = False
    full_report: bool = False

    @property
    def needed_columns(self) -> set[str]:
        """The required input columns. The job fails fast if any are missing."""
        return {*self.rules.needed_columns, *self.metric_inputs, *self.screened}

    def build(
        self,
        records: DataFrame,
        monthly_rates: DataFrame,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> FeedTables:
        """Build the tables from materialized ``records``, which are scanned twice and shuffled once."""
        require_columns(records, self.needed_columns)
        spark, rules = records.sparkSession, self.rules
        if rules.feed == LISTING:
            records = drop_duplicate_headers(records)
        residential_df = records.where(is_residential())
        if self.strict_dates:
            require_valid_dates(residential_df, date_formats)

        flagged_df = rules.flag(records, date_formats)
        (current_df, row_count), raw_counts_df = run_concurrently(
            spark,
            lambda: stage_with_count(
                with_monthly_rate(
                    flagged_df, monthly_rates, FEED_DATE_COLUMNS[rules.feed]
                )
            ),
            lambda: stage(self._census(records, monthly_rates, date_formats)),
        )
        null_report_df = null_report(
            residential_df, counted=raw_counts_df.where(is_residential())
        )
        subsets = [
            (all_not_null(*rules.essential), median_measures(current_df)),
            (rules.passes, fence_measures(self.screened)),
        ]
        (medians, quartiles), sparse_cols = run_concurrently(
            spark,
            lambda: summarize_subsets(current_df, subsets, row_count),
            lambda: get_sparse_columns(null_report_df),
        )
        fences = fences_from_quartiles(quartiles, self.screened)
        clean_df = self.add_metrics(
            impute_missing(current_df.where(rules.passes), medians=medians)
        )
        final_df = (flag_outliers if self.outliers == "flag" else remove_outliers)(
            clean_df, fences
        )
        derived_cols = set(final_df.columns) - set(records.columns)
        export_df = expand_extra_columns(
            drop_columns(final_df, set(sparse_cols) - derived_cols)
        )
        return FeedTables(
            current_df,
            clean_df,
            final_df,
            export_df,
            raw_counts_df,
            null_report_df,
            fences,
            row_count,
        )

    def _census(
        self, records: DataFrame, monthly_rates: DataFrame, date_formats: Sequence[str]
    ) -> DataFrame:
        """Compute row, non-null and unmatched-rate counts for the raw records in a single pass."""
        date_col = FEED_DATE_COLUMNS[self.rules.feed]
        with_rates_df = with_monthly_rate_from_raw_date(
            records, monthly_rates, date_col, date_formats
        )
        group_key = F.when(is_residential(), F.col("property_type")).alias(
            "property_type"
        )
        count_exprs = (
            *non_null_counts(records),
            count_unmatched(),
            F.count("*").alias(ROW_WEIGHT),
        )
        return with_rates_df.groupBy(group_key).agg(*count_exprs)

    def run(
        self,
        records: DataFrame,
        monthly_rates: DataFrame,
        output_dir: str,
        export_format: ExportFormat = ExportFormat(),
    ) -> DataFrame:
        """Write the ``final`` CSV export, summaries and reports, and return the final table."""
        tables = self.build(records, monthly_rates, export_format.date_forms)
        fences = tables.fences
        row_count = tables.current_count
        outlier_stage = {"no_outliers": is_within_fences(fences)} if fences else {}
        outputs = {
            "final": export_format.as_export(tables.export),
            "null_report": tables.null_report,
            "stage_counts": partial(
                self.rules.funnel, tables.census, tables.current, **outlier_stage
            ),
            "flag_counts": partial(self.rules.flag_counts, tables.current),
            "unmatched_rates": partial(_count_unmatched_rates, tables.census),
        }
        for name, segment_spec in self.segments.items():
            outputs[name] = partial(segment_spec.report, tables.clean, row_count)
        if fences and self.outliers == "flag":
            outputs["outlier_impact"] = partial(
                outlier_impact, tables.final, fences, row_count
            )
        if self.full_report:
            outputs |= self._closer_look(records.where(is_residential()), tables)
        write_outputs(records.sparkSession, output_dir, outputs, as_csv=["final"])
        return tables.final

    def _closer_look(
        self, residential_df: DataFrame, tables: FeedTables
    ) -> dict[str, Callable[[], DataFrame]]:
        feed = self.rules.feed
        outputs = get_chart_table_builders(residential_df, CORE_COLUMNS[feed])
        outputs["statistics"] = partial(describe_core_columns, feed, residential_df)
        outputs["duplicates"] = lambda: expand_extra_columns(
            find_duplicates(residential_df)
        )
        if fences := tables.fences:
            outputs["without_outliers"] = partial(
                remove_outliers, expand_extra_columns(tables.clean), fences
            )
        return outputs

    def run_on_exports(
        self,
        spark: SparkSession,
        export_dir: str,
        rate_file: str,
        output_dir: str,
        export_format: ExportFormat = ExportFormat(),
    ) -> DataFrame:
        """Call :meth:`run` on a directory of export files, and also write file-level reports."""
        monthly_rates = compute_monthly_rates(read_rate_series(spark, rate_file))
        exports = Exports.under(spark, export_dir, export_format, self.rules.feed)
        write_outputs(spark, output_dir, exports.reports())
        require_columns(exports.typed(), self.needed_columns)
        return self.run(exports.records(), monthly_rates, output_dir, export_format)


def _count_unmatched_rates(census: DataFrame) -> DataFrame:
    """Count all residential records and those with no matching rate, before any cleaning."""
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "unmatched_count")
    )
    return census.where(is_residential()).agg(*totals)


def add_sale_metrics(
    sales: DataFrame, durations_as_intervals: bool = False
) -> DataFrame:
    """Add the price ratios, the price per square foot, the close month and the durations."""
    return (
        sales.transform(metrics.with_price_ratios)
        .transform(metrics.with_price_per_sq_ft)
        .transform(metrics.with_calendar, CLOSE_DATE)
        .transform(metrics.with_durations, durations_as_intervals)
    )


def add_listing_metrics(listings: DataFrame) -> DataFrame:
    """Add the listing month and the list price per square foot."""
    return metrics.with_list_price_per_sq_ft(
        metrics.with_calendar(listings, LISTING_DATE)
    )


SALES_FLAGGED = FeedJob(
    cleaning.SALES, add_sale_metrics, ("original_list_price",), SALE_SEGMENTS
)
SALES_TRIMMED = replace(
    SALES_FLAGGED,
    rules=cleaning.SALES_LISTED_BEFORE_CONTRACT,
    screened=("close_price",),
    outliers="remove",
)
SALES_FLAG_ONLY = replace(
    SALES_TRIMMED, rules=cleaning.SALES_WITH_ERRORS_KEPT, segments={}
)

LISTINGS_FLAGGED = FeedJob(cleaning.LISTINGS, add_listing_metrics, (), LISTING_SEGMENTS)
LISTINGS_STRICT = replace(LISTINGS_FLAGGED, rules=cleaning.LISTINGS_STRICT, screened=())
LISTINGS_FLAG_ONLY = replace(
    LISTINGS_STRICT, rules=cleaning.LISTINGS_WITH_ERRORS_KEPT, segments={}
)
