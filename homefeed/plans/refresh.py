"""Monthly refresh: a restartable job that builds all published tables from the export directory."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.operators.columns import add_absent_columns, union_by_name
from homefeed.operators.extras import (
    get_extra_types,
    expand_extra_columns,
    with_inferred_types,
)
from homefeed.operators.filters import is_residential
from homefeed.operators.rates import compute_monthly_rates
from homefeed.plans.dashboards import LISTINGS_FLAGGED, SALES_FLAGGED
from homefeed.plans.market import market_table, with_market_columns
from homefeed.schema import LISTING_KEY, LISTING, SOLD
from homefeed.session import run_concurrently
from homefeed.sources.export_format import ExportFormat
from homefeed.sources.exports import Exports, discover_exports
from homefeed.sources.rates import read_rate_series
from homefeed.storage.scratch import scratch_scope
from homefeed.storage.store import TableStore

log = logging.getLogger(__name__)

# Maps each published table to the price column summed for its control total.
PUBLISHED_TABLES = {
    "sold_residential": "close_price",
    "listing_residential": "list_price",
    "sold_final": "close_price",
    "listing_final": "list_price",
    "market": "list_price",
}
SKIPPED_FILES_TABLE = "skipped_files"


def _compute_input_fingerprint(
    files: DataFrame, weekly_rates: DataFrame, form: ExportFormat
) -> str:
    """Hash the inputs to detect added, removed or rewritten files, and rate or format changes."""
    hashes = union_by_name(
        df.select(F.xxhash64("*").alias("hash")) for df in (files, weekly_rates)
    )
    checksum = F.sum(F.col("hash").cast("decimal(38, 0)"))
    return hashes.agg(
        F.hex(F.xxhash64(F.count("*"), checksum, F.lit(repr(form))))
    ).first()[0]


def run_refresh(
    spark: SparkSession,
    export_dir: str,
    rate_file: str,
    output: str,
    form: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Publish the five tables and the file report to the store at ``output``; return a manifest."""
    store = TableStore(spark, output)
    publish_tables(store, export_dir, rate_file, PUBLISHED_TABLES, form)
    return manifest(store)


def publish_tables(
    store: TableStore,
    export_dir: str,
    rate_file: str,
    names: Collection[str],
    form: ExportFormat = ExportFormat(),
) -> None:
    """Publish the tables in ``names`` and the skipped files report.

    Each table is committed independently with a fingerprint of its inputs, so a rerun skips
    the tables that are already up to date.
    """
    spark = store.spark
    with scratch_scope(spark):
        files = discover_exports(spark, export_dir, form)
        weekly_rates = read_rate_series(spark, rate_file)
        fingerprint = _compute_input_fingerprint(files, weekly_rates, form)
        stale_tables = [
            name
            for name in (SKIPPED_FILES_TABLE, *names)
            if store.marks.get(name) != fingerprint
        ]
        if not stale_tables:
            log.info("all tables are up to date")
            return
        builders = _get_table_builders(
            Exports(files, export_dir, form), compute_monthly_rates(weekly_rates)
        )

        def publish_table(name: str) -> None:
            with scratch_scope(spark):
                store.replace(name, builders[name]())
            store.commit(**{name: fingerprint})
            log.info("published %s", name)

        run_concurrently(
            spark, *(partial(publish_table, name) for name in stale_tables)
        )


def _get_table_builders(
    exports: Exports, rates: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    date_formats = exports.form.date_forms
    sold, listings = run_concurrently(
        exports.spark, *(partial(exports.records, feed) for feed in (SOLD, LISTING))
    )

    def build_market() -> DataFrame:
        combined = with_market_columns(union_by_name([listings, sold]))
        extra_columns = [*get_extra_types(listings), *get_extra_types(sold)]
        return market_table(
            with_inferred_types(combined, extra_columns), rates, date_formats
        )

    return {
        SKIPPED_FILES_TABLE: lambda: exports.reports()[SKIPPED_FILES_TABLE],
        "sold_residential": lambda: expand_extra_columns(sold.where(is_residential())),
        "listing_residential": lambda: expand_extra_columns(
            listings.where(is_residential())
        ),
        "sold_final": lambda: SALES_FLAGGED.build(sold, rates, date_formats).export,
        "listing_final": lambda: LISTINGS_FLAGGED.build(
            listings, rates, date_formats
        ).export,
        "market": build_market,
    }


def manifest(store: TableStore) -> DataFrame:
    """Compute control totals from the published tables."""

    def compute_totals(name: str, price_column: str) -> DataFrame:
        table = add_absent_columns(
            store.read(name), {LISTING_KEY: "string", price_column: "double"}
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(LISTING_KEY).alias("key_count"),
            F.coalesce(F.sum(price_column), F.lit(0.0)).alias("price_total"),
        )

    return union_by_name(
        compute_totals(name, price_column)
        for name, price_column in PUBLISHED_TABLES.items()
    )
