"""Imputation of missing property attributes. Every step skips columns absent from the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import double_lit, quote_identifier
from homefeed.operators.columns import existing_columns
from homefeed.operators.summaries import Measure, median, summarize_subsets

# Columns by imputation strategy: counts left blank when zero, features left blank when absent,
# categoricals that get a placeholder, and numeric attributes that get the median.
ZERO_IF_MISSING = ("garage_spaces", "parking_total", "fireplaces_total")
FALSE_IF_MISSING = ("pool_private_yn", "view_yn", "cooling_yn", "heating_yn")
UNKNOWN_IF_MISSING = ("architecture_style", "heating", "cooling", "water_source")
MEDIAN_IF_MISSING = ("lot_size_area", "year_built")

IMPUTED_COLUMNS = (
    ZERO_IF_MISSING + FALSE_IF_MISSING + UNKNOWN_IF_MISSING + MEDIAN_IF_MISSING
)


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: str | float | bool
) -> DataFrame:
    """Replace nulls in ``columns`` with ``value``. Empty strings are left unchanged."""
    constant = F.lit(value)
    filled = {
        name: F.coalesce(quote_identifier(name), constant)
        for name in existing_columns(df, columns)
    }
    return df.withColumns(filled)


def median_measures(df: DataFrame) -> dict[str, Measure]:
    """Return the median measures required by :func:`impute_missing`, keyed by column."""
    return {name: median(name) for name in existing_columns(df, MEDIAN_IF_MISSING)}


def impute_missing(
    table: DataFrame,
    row_count: int | None = None,
    medians: Mapping[str, float] | None = None,
) -> DataFrame:
    """Impute missing attributes of a materialized table with the median, zero, false or ``Unknown``.

    ``medians`` are computed from the table unless provided. They are exact, so an imputed year can
    be fractional (e.g. 1999.5).
    """
    if medians is None:
        (medians,) = summarize_subsets(
            table, [(F.lit(True), median_measures(table))], row_count
        )
    median_fills = {
        name: F.coalesce(quote_identifier(name), double_lit(value))
        for name, value in medians.items()
    }
    return (
        table.withColumns(median_fills)
        .transform(fill_constant, ZERO_IF_MISSING, 0.0)
        .transform(fill_constant, FALSE_IF_MISSING, False)
        .transform(fill_constant, UNKNOWN_IF_MISSING, "Unknown")
    )
