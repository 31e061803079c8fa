"""Outlier screening for cleaned records, using market-wide or per-segment IQR fences."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from homefeed.operators.outliers import (
    OUTLIER_COLUMNS,
    Fences,
    flag_outliers,
    compute_iqr_fences,
    outlier_impact,
    quartile_measures,
    has_no_outlier_flags,
)
from homefeed.operators.skew import HotGroups, LookupTable
from homefeed.operators.summaries import count, summarize
from homefeed.operators.trimming import trim_until_stable
from homefeed.schema import COUNTY, LISTING_KEY, SUBTYPE
from homefeed.storage.outputs import write_outputs, write_table
from homefeed.storage.scratch import stage_with_count


def compute_screening_impact(clean_records: DataFrame) -> DataFrame:
    """Return the market-wide fences and the effect of outlier removal on counts and medians."""
    values, row_count = stage_with_count(clean_records.select(*OUTLIER_COLUMNS))
    fences = compute_iqr_fences(values, row_count=row_count)
    return outlier_impact(flag_outliers(values, fences), fences, row_count)


def run_screening(
    clean_records: DataFrame, output: str, with_flagged: bool = True
) -> dict[str, DataFrame]:
    """Write and return the non-outlier records (``kept``) and the ``impact`` of outlier removal.

    By default, all records are also written to ``flagged``, with flags from the same fences.
    The fences are fitted on the screened columns only, so full rows are computed just once.
    """
    values, row_count = stage_with_count(clean_records.select(*OUTLIER_COLUMNS))
    fences = compute_iqr_fences(values, row_count=row_count)
    flagged = flag_outliers(clean_records, fences)
    if with_flagged:
        flagged = write_table(flagged, f"{output}/flagged")
    tables = {
        "kept": flagged.where(has_no_outlier_flags()),
        "impact": partial(
            outlier_impact, flag_outliers(values, fences), fences, row_count
        ),
    }
    return write_outputs(clean_records.sparkSession, output, tables)


def flag_segment_outliers(
    sales: DataFrame, segment_keys: Sequence[str] = (COUNTY, SUBTYPE)
) -> DataFrame:
    """Flag close price outliers against both per-segment and market-wide fences.

    The flags can differ: in an expensive county, a low price may be only a local outlier and a
    high price only a global one.
    """
    prices, row_count = stage_with_count(
        sales.select(LISTING_KEY, *segment_keys, "close_price")
    )
    market_fences = compute_iqr_fences(prices, ["close_price"], row_count=row_count)[
        "close_price"
    ]
    measures = {"segment_count": count(), **quartile_measures("close_price")}
    segment_stats = summarize(
        prices, segment_keys, measures, HotGroups.find(prices, segment_keys, row_count)
    )
    segment_fences = Fences.of_row()
    outlier_columns = {
        "lower_fence": segment_fences.lower,
        "upper_fence": segment_fences.upper,
        "local_outlier": ~segment_fences.contain("close_price"),
        "global_outlier": ~market_fences.contain("close_price"),
    }
    return (
        LookupTable(segment_stats, segment_keys)
        .join(prices)
        .withColumns(outlier_columns)
        .drop("q1", "q3")
    )


def trim_county_prices(sales: DataFrame) -> DataFrame:
    """Trim price outliers per county until the fences converge, and summarize the remaining sales."""
    return trim_until_stable(sales, [COUNTY], "close_price").selectExpr(
        COUNTY,
        "value_count AS sale_count",
        "kept_count",
        "trims AS trim_rounds",
        "lower_fence",
        "upper_fence",
        "median_value AS median_close_price",
    )
