"""Enrich records with mortgage rates, using an exact-month join or an as-of join by day."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.cells import finite_or_null
from homefeed.functions.dates import DATE_FORMATS
from homefeed.operators.columns import nan_as_null
from homefeed.operators.metrics import with_month_key
from homefeed.operators.parsing import parse_dates
from homefeed.operators.skew import LookupTable
from homefeed.operators.windows import GroupWindow
from homefeed.schema import RATE

log = logging.getLogger(__name__)


def compute_monthly_rates(weekly_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean and the count of weekly rates for each month in the data."""
    return (
        with_month_key(nan_as_null(weekly_df), "observation_date")
        .groupBy("year_month")
        .agg(F.avg(RATE).alias(RATE), F.count(RATE).alias("week_count"))
    )


def _join_monthly_rates(df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Left join the monthly rates. Broadcasting is safe: years 1 to 9999 have under 120,000 months."""
    in_range_df = monthly_df.where("year(year_month) BETWEEN 1 AND 9999")
    rates_df = F.broadcast(in_range_df.withColumnRenamed("year_month", "_rate_month"))
    return df.join(rates_df, F.expr("year_month = _rate_month"), "left").drop(
        "_rate_month"
    )


def with_monthly_rate(df: DataFrame, monthly_df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year_month``, derived from ``date_col``, and that month's rate. All rows are kept."""
    return _join_monthly_rates(
        with_month_key(df, date_col).drop(RATE), monthly_df.select("year_month", RATE)
    )


def with_monthly_rate_from_raw_date(
    df: DataFrame,
    monthly_df: DataFrame,
    date_col: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Like :func:`with_monthly_rate`, but ``date_col`` may be a string and is left unchanged."""
    parsed_df = parse_dates(
        df.withColumn("_moment", F.col(date_col)), ["_moment"], forms=date_formats
    )
    return with_monthly_rate(parsed_df, monthly_df, "_moment").drop("_moment")


def with_rate_if_available(
    df: DataFrame, monthly_df: DataFrame | None, date_col: str
) -> DataFrame:
    """Add only the monthly rate column. If rates are unavailable, warn and return ``df`` as is."""
    if monthly_df is None:
        log.warning("no mortgage rates are available; carrying on without them")
        return df
    return with_monthly_rate(df, monthly_df, date_col).drop("year_month")


def with_rates_as_of(
    df: DataFrame, weekly_df: DataFrame, date_cols: Mapping[str, str]
) -> DataFrame:
    """For each ``name: date column`` of a materialized table, add the latest rate as of that day.

    Only finite, positive rates are used, with no limit on their age. The as-of join runs once per
    distinct day, against the rates in effect during that day's year; records are then joined by day.
    """
    valid_rates_df = weekly_df.where(finite_or_null(F.col(RATE)) > 0)
    series_df = valid_rates_df.selectExpr(
        "0 AS series", "observation_date AS since", RATE
    )
    validity_window = GroupWindow(["series"], ["since"], following={"until": "since"})
    years = F.expr(
        "sequence(year(since), greatest(coalesce(year(until), 9999), year(since)))"
    )
    intervals_df = validity_window.apply(series_df).withColumn("year", F.explode(years))
    exploded_days = F.explode(F.array(*map(F.to_date, date_cols.values())))
    days_df = df.select(exploded_days.alias("_day")).distinct()
    join_condition = F.expr(
        "year(_day) = year AND since <= _day AND (until IS NULL OR _day < until)"
    )
    daily_rates = LookupTable(
        days_df.join(intervals_df, join_condition).selectExpr(
            "_day", f"{RATE} AS _rate"
        ),
        ["_day"],
    )
    for name, date_col in date_cols.items():
        joined_df = daily_rates.join(df.withColumn("_day", F.to_date(date_col)), "left")
        df = joined_df.withColumnRenamed("_rate", name).drop("_day")
    return df


def count_unmatched() -> Column:
    """Return an aggregate expression that counts records without a rate."""
    return F.count_if(F.isnull(RATE)).alias("unmatched_count")


def summarize_unmatched_rates(enriched_df: DataFrame) -> DataFrame:
    """Return one row with the total record count and the number of records without a rate."""
    return enriched_df.agg(F.count("*").alias("row_count"), count_unmatched())


def rate_coverage_by_month(
    df: DataFrame, monthly_df: DataFrame, date_col: str
) -> DataFrame:
    """Report, for each month of ``date_col``, whether its records match a rate and, if not, why."""
    month_counts_df = (
        with_month_key(df, date_col)
        .groupBy("year_month")
        .agg(F.count("*").alias("row_count"))
    )
    status = (
        F.when(F.isnull("year_month"), "no_date")
        .when(F.isnull("week_count"), "month_absent")
        .when(F.isnull(RATE), "rate_missing")
        .otherwise("matched")
    )
    unmatched_count = F.when(F.isnull(RATE), F.col("row_count")).otherwise(0)
    return _join_monthly_rates(month_counts_df, monthly_df).select(
        "year_month",
        status.alias("status"),
        "row_count",
        unmatched_count.alias("unmatched_count"),
    )
