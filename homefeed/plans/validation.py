"""Jobs that quarantine invalid export files or rows instead of dropping them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.operators.columns import nan_as_null
from homefeed.operators.filters import is_residential, no_flags_set, all_not_null
from homefeed.operators.flags import COORDINATE_FLAGS
from homefeed.operators.funnel import first_failed_rule
from homefeed.operators.parsing import DateParseError, parse_dates, with_invalid_dates
from homefeed.operators.skew import LookupTable
from homefeed.plans.cleaning import CleaningRules
from homefeed.plans.profiling import for_each_feed
from homefeed.schema import LISTING_KEY
from homefeed.storage.outputs import write_outputs
from homefeed.storage.scratch import stage

# Maps each cleaning stage to the rejection reason for rows that fail it.
_STAGE_REASONS = {
    "required": "missing_required",
    "numeric": "bad_number",
    "timeline": "bad_timeline",
    "location": "outside_region",
    "bounds": "out_of_bounds",
}


def build_date_report(records: DataFrame) -> DataFrame:
    """Report the number of unparseable dates in each export file and the location of the first."""
    row_errors = F.when(F.size("unreadable") > 0, F.struct("feed_pos", "unreadable"))
    file_stats = (
        with_invalid_dates(records)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.size("unreadable")).alias("unreadable_count"),
            F.min(row_errors).alias("first_bad"),
        )
    )
    return file_stats.selectExpr(
        "source_file",
        "row_count",
        "unreadable_count",
        "unreadable_count = 0 AS file_passes",
        "first_bad.feed_pos AS first_bad_pos",
        "first_bad.unreadable[0].column_name AS first_bad_column",
        "first_bad.unreadable[0].cell_text AS first_bad_text",
    )


def run_date_check(
    feeds: Mapping[str, DataFrame], output: str, stop_on_failure: bool = False
) -> DataFrame:
    """Accept only the export files whose residential records have no unparseable dates.

    Writes ``<feed>_accepted`` with parsed dates and ``<feed>_held_back`` with the raw rows of the
    failed files. With ``stop_on_failure``, any unparseable date raises before output is written.
    """
    report = stage(for_each_feed(feeds, lambda _, records: build_date_report(records)))
    failed_files = report.where("NOT file_passes")
    if stop_on_failure and (
        failure := failed_files.orderBy("feed", "source_file").first()
    ):
        raise DateParseError(
            f"{failure.source_file}: {failure.first_bad_column} is {failure.first_bad_text!r}"
            f" at position {failure.first_bad_pos}"
        )
    tables = {}
    for feed, records in feeds.items():
        feed_failures = failed_files.where(F.col("feed") == feed).select("source_file")
        rejected_files = LookupTable(feed_failures, ["source_file"])
        accepted = rejected_files.join(records.where(is_residential()), "left_anti")
        tables[f"{feed}_accepted"] = parse_dates(accepted, strict=True)
        tables[f"{feed}_held_back"] = rejected_files.join(records, "left_semi")
    write_outputs(report.sparkSession, output, tables)
    return report


def _get_validation_checks(rules: CleaningRules) -> dict[str, Column]:
    """Return the ordered checks that a key's latest record must pass, keyed by rejection reason."""
    checks = {}
    for name, condition in rules.stages.items():
        if name == "location":
            checks["bad_coordinates"] = no_flags_set(COORDINATE_FLAGS)
        checks[_STAGE_REASONS[name]] = condition
    return checks


def run_quarantine(records: DataFrame, rules: CleaningRules, output: str) -> DataFrame:
    """Split a stored feed into ``clean`` and ``quarantine`` tables, preserving all original values.

    Returns the quarantine table, where ``reason`` is the first rule that the row fails.
    """
    latest = rules.flag(nan_as_null(records).where(all_not_null(LISTING_KEY)))
    check_results = latest.select(
        "feed_pos",
        F.lit(True).alias("_is_newest"),
        first_failed_rule(_get_validation_checks(rules)).alias("_flaw"),
    )
    eligibility_checks = {
        "not_residential": is_residential(),
        "missing_key": all_not_null(LISTING_KEY),
        "superseded": F.col("_is_newest"),
    }
    # Join the results back to the full rows on feed_pos, which is unique, to avoid key skew.
    validated = stage(
        records.join(stage(check_results), "feed_pos", "left")
        .withColumn(
            "reason", F.coalesce(first_failed_rule(eligibility_checks), "_flaw")
        )
        .drop("_is_newest", "_flaw")
    )
    tables = {
        "quarantine": validated.where("reason IS NOT NULL"),
        "clean": validated.where("reason IS NULL").drop("reason"),
    }
    return write_outputs(records.sparkSession, output, tables)["quarantine"]
