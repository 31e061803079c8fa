"""Command-line interface: run a job on a drop folder or a predefined query on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import MissingColumnError, select_existing
from homefeed.operators.parsing import DateParseError
from homefeed.operators.rates import compute_monthly_rates
from homefeed.plans import dashboards
from homefeed.plans.consolidate import (
    compute_partition_totals,
    run_consolidation,
    run_staging,
)
from homefeed.plans.export_audit import run_date_standardization, run_load_report
from homefeed.plans.market import PREVIEW_COLUMNS, run_market_on_exports
from homefeed.plans.profiling import describe_core_columns, for_each_feed, run_profile
from homefeed.plans.refresh import run_refresh
from homefeed.queries.catalogue import all_queries
from homefeed.schema import LISTING, SOLD
from homefeed.session import build_session
from homefeed.sources.export_format import CAMEL_CASE_HEADERS, ExportFormat
from homefeed.sources.exports import Exports
from homefeed.sources.rates import read_rate_series
from homefeed.storage.outputs import write_table
from homefeed.streaming.export_ingest import ExportIngest

Arguments = argparse.Namespace

_DASHBOARD_VARIANTS = {
    "sales": {
        "flagged": dashboards.SALES_FLAGGED,
        "trimmed": dashboards.SALES_TRIMMED,
        "flag-only": dashboards.SALES_FLAG_ONLY,
    },
    "listings": {
        "flagged": dashboards.LISTINGS_FLAGGED,
        "strict": dashboards.LISTINGS_STRICT,
        "flag-only": dashboards.LISTINGS_FLAG_ONLY,
    },
}


def _build_export_format(args: Arguments) -> ExportFormat:
    patterns = {SOLD: args.sold_files, LISTING: args.listing_files}
    headers = CAMEL_CASE_HEADERS if args.camel_case_headers else {}
    return ExportFormat(
        patterns, args.encoding, headers, date_forms=tuple(args.date_forms)
    )


def _load_exports(spark: SparkSession, args: Arguments) -> Exports:
    return Exports.under(spark, args.exports, _build_export_format(args))


def _run_check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the load status of every export file and show those that do not load."""
    return run_load_report(_load_exports(spark, args), args.output).where(
        "status != 'loaded'"
    )


def _run_consolidate(spark: SparkSession, args: Arguments) -> None:
    """Merge each feed's files into one residential CSV export."""
    exports = _load_exports(spark, args)
    for feed in (SOLD, LISTING):
        run_consolidation(exports, feed, f"{args.output}/{feed}")


def _run_dates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all records with parsed dates and report the date formats each file uses."""
    report = run_date_standardization(_load_exports(spark, args), args.output)
    return write_table(report, f"{args.output}/date_forms")


def _run_stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert the files to a typed Parquet table, partitioned by feed and month."""
    return compute_partition_totals(
        run_staging(_load_exports(spark, args), args.output)
    )


def _run_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile both feeds: missing values, statistics, histograms, density curves and box plots."""
    exports = _load_exports(spark, args)
    feeds = {feed: exports.records(feed) for feed in (SOLD, LISTING)}
    write_table(
        for_each_feed(feeds, describe_core_columns), f"{args.output}/statistics"
    )
    monthly_rates = compute_monthly_rates(read_rate_series(spark, args.rates))
    return run_profile(feeds, monthly_rates, args.output, date_forms=args.date_forms)


def _run_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the feed, and export its dashboard table with summaries and reports."""
    variant = _DASHBOARD_VARIANTS[args.command][args.variant]
    job = replace(variant, strict_dates=args.strict_dates, full_report=args.full_report)
    if args.command == "sales" and args.exact_durations:
        job = replace(
            job, add_metrics=partial(job.add_metrics, durations_as_intervals=True)
        )
    result = job.run_on_exports(
        spark, args.exports, args.rates, args.output, _build_export_format(args)
    )
    return select_existing(result, PREVIEW_COLUMNS)


def _run_market(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the combined table of listings and sales, with its summaries."""
    market = run_market_on_exports(
        spark, args.exports, args.rates, args.output, _build_export_format(args)
    )
    return select_existing(market, PREVIEW_COLUMNS)


def _run_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish all monthly tables, resuming with the unfinished ones after an interruption."""
    return run_refresh(
        spark, args.exports, args.rates, args.output, _build_export_format(args)
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally ingest newly arrived files into a table of current records."""
    ingest = ExportIngest(spark, args.exports, args.output, _build_export_format(args))
    ingest.run(args.every)
    return ingest.files().groupBy("feed", "status").count()


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a data folder."""
    query = all_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    return write_table(result, f"{args.output}/result") if args.output else result


def _build_export_options() -> argparse.ArgumentParser:
    defaults = ExportFormat()
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--exports", required=True, help="the drop folder")
    options.add_argument("--output", required=True, help="the folder for the results")
    options.add_argument(
        "--sold-files", default=defaults.patterns[SOLD], metavar="PATTERN"
    )
    options.add_argument(
        "--listing-files", default=defaults.patterns[LISTING], metavar="PATTERN"
    )
    options.add_argument("--encoding", default=defaults.encoding)
    options.add_argument(
        "--camel-case-headers",
        action="store_true",
        help="the files say ListingKey for listing_key",
    )
    options.add_argument(
        "--date-forms",
        nargs="+",
        default=defaults.date_forms,
        metavar="FORM",
        help="how dates are spelled, such as d/M/yyyy; the first form that fits a cell reads it",
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="homefeed", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, parents=parents, help=job.__doc__)
        command.set_defaults(job=job)
        return command

    export_options = _build_export_options()
    rate_options = argparse.ArgumentParser(add_help=False)
    rate_options.add_argument("--rates", required=True, help="the weekly rate CSV")

    add_command("check", _run_check, export_options)
    add_command("consolidate", _run_consolidate, export_options)
    add_command("dates", _run_dates, export_options)
    add_command("stage", _run_stage, export_options)
    add_command("profile", _run_profile, export_options, rate_options)
    for name, variants in _DASHBOARD_VARIANTS.items():
        dashboard = add_command(name, _run_dashboard, export_options, rate_options)
        dashboard.add_argument("--variant", choices=variants, default="flagged")
        dashboard.add_argument(
            "--strict-dates", action="store_true", help="stop at a bad date"
        )
        dashboard.add_argument(
            "--full-report", action="store_true", help="add charts and repeats"
        )
    commands.choices["sales"].add_argument(
        "--exact-durations",
        action="store_true",
        help="give durations to the second, not in days",
    )
    add_command("market", _run_market, export_options).add_argument(
        "--rates", help="the weekly rate CSV, if any"
    )
    add_command("refresh", _run_refresh, export_options, rate_options)
    ingest = add_command("ingest", _run_ingest, export_options)
    ingest.add_argument("--every", help="keep watching, for example '10 minutes'")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    query.add_argument(
        "--output", help="where to keep the result and the delivered tables"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("homefeed").setLevel(logging.INFO)
    try:
        result = args.job(build_session(f"homefeed {args.command}"), args)
    except (
        MissingColumnError,
        DateParseError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"homefeed: {error}") from error
    if result is not None:
        result.show(truncate=40)
