"""Price, calendar and duration metrics. A metric is skipped if its input columns are missing.

Ratios are null rather than infinite when the denominator is zero.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import elapsed_days, month_label, month_start
from homefeed.operators.columns import existing_columns, union_by_name
from homefeed.schema import CLOSE_DATE, CONTRACT_DATE, LISTING_DATE

# Maps each duration column to its (start, end) date columns.
DURATIONS = {
    "listing_to_contract_days": (LISTING_DATE, CONTRACT_DATE),
    "contract_to_close_days": (CONTRACT_DATE, CLOSE_DATE),
}


def _has_columns(df: DataFrame, *names: str) -> bool:
    return set(names) <= set(df.columns)


def _with_ratio(
    df: DataFrame, numerator: str, denominator: str, *output_cols: str
) -> DataFrame:
    if not _has_columns(df, numerator, denominator):
        return df
    return df.withColumns(
        dict.fromkeys(output_cols, F.try_divide(numerator, denominator))
    )


def with_price_ratios(df: DataFrame) -> DataFrame:
    """Add the ratio of close price to original list price, under both names used by dashboards."""
    output_cols = ("price_ratio", "close_to_original_list_ratio")
    return _with_ratio(df, "close_price", "original_list_price", *output_cols)


def with_price_per_sq_ft(df: DataFrame) -> DataFrame:
    """Add ``price_per_sq_ft``: close price divided by living area."""
    return _with_ratio(df, "close_price", "living_area", "price_per_sq_ft")


def with_list_price_per_sq_ft(df: DataFrame) -> DataFrame:
    """Add ``list_price_per_sq_ft``: list price divided by living area."""
    return _with_ratio(df, "list_price", "living_area", "list_price_per_sq_ft")


def with_ppsf(df: DataFrame, per_row: bool = False) -> DataFrame:
    """Add ``ppsf``: close price per square foot.

    Falls back to the list price if there is no ``close_price`` column. With ``per_row``, the
    fallback also applies to each record whose close price is null.
    """
    price_cols = existing_columns(df, ["close_price", "list_price"])
    if not price_cols or not _has_columns(df, "living_area"):
        return df
    price = F.coalesce(*price_cols) if per_row else price_cols[0]
    return df.withColumn("ppsf", F.try_divide(price, "living_area"))


def with_month_key(df: DataFrame, date: str) -> DataFrame:
    """Add ``year_month``: the ``date`` column truncated to the first day of the month."""
    return df.withColumn("year_month", month_start(date))


def distinct_months(month_col: str, *dfs: DataFrame) -> list[datetime.date]:
    """Collect the distinct values of a month column. Low cardinality makes this safe to collect."""
    months = union_by_name(df.select(month_col) for df in dfs).distinct()
    return [row[month_col] for row in months.collect()]


def with_calendar(df: DataFrame, date: str) -> DataFrame:
    """Add ``year``, ``month`` and the ``yr_mo`` label, derived from the ``date`` column."""
    if not _has_columns(df, date):
        return df
    date_parts = {
        "year": F.year(date),
        "month": F.month(date),
        "yr_mo": month_label(date),
    }
    return df.withColumns(date_parts)


def with_activity_month(df: DataFrame) -> DataFrame:
    """Add ``yr_mo``: the month of the close date, falling back to the listing date."""
    date_cols = existing_columns(df, [CLOSE_DATE, LISTING_DATE])
    return (
        df.withColumn("yr_mo", month_label(F.coalesce(*date_cols))) if date_cols else df
    )


def with_durations(df: DataFrame, as_interval: bool = False) -> DataFrame:
    """Add listing-to-contract and contract-to-close durations as floored days or exact intervals."""
    durations = {}
    for name, date_cols in DURATIONS.items():
        if _has_columns(df, *date_cols):
            start, end = map(F.col, date_cols)
            durations[name] = end - start if as_interval else elapsed_days(start, end)
    return df.withColumns(durations)
