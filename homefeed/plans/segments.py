"""Standard segment summaries for sales, listings and the combined market."""

from pyspark.sql import DataFrame

from homefeed.operators.columns import add_absent_columns
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.summaries import count, mean, median
from homefeed.schema import AREA, COUNTY, SUBTYPE
from homefeed.storage.outputs import write_table

SALE_MEASURES = {
    "median_close_price": median("close_price"),
    "median_price_per_sq_ft": median("price_per_sq_ft"),
    "mean_days_on_market": mean("days_on_market"),
    "sale_count": count(),
}

SALE_SEGMENTS = {
    "by_subtype": SegmentSpec([SUBTYPE], SALE_MEASURES),
    "by_area": SegmentSpec([COUNTY, AREA], SALE_MEASURES),
    "by_office_pair": SegmentSpec(
        ["list_office_name", "buyer_office_name"], SALE_MEASURES
    ),
}

# Every cleaned listing counts as active, regardless of its status.
LISTING_SEGMENTS = {
    "by_subtype": SegmentSpec(
        [SUBTYPE],
        {
            "median_list_price": median("list_price"),
            "median_list_price_per_sq_ft": median("list_price_per_sq_ft"),
            "mean_days_on_market": mean("days_on_market"),
            "active_listings": count(),
        },
    ),
    "by_county": SegmentSpec(
        [COUNTY],
        {
            "median_list_price": median("list_price"),
            "mean_days_on_market": mean("days_on_market"),
            "active_listings": count(),
        },
    ),
}

_MARKET_MEASURES = {
    "median_list_price": median("list_price"),
    "median_ppsf": median("ppsf"),
    "mean_days_on_market": mean("days_on_market"),
}

MARKET_SEGMENTS = {
    "by_subtype": SegmentSpec([SUBTYPE], _MARKET_MEASURES),
    "by_county": SegmentSpec([COUNTY], _MARKET_MEASURES),
}


def run_summary(
    df: DataFrame, segment_spec: SegmentSpec, output: str, first: int = 0
) -> DataFrame:
    """Write a ``summary`` sorted by its keys and an optional ``first_groups`` preview of ``first`` rows.

    If a grouping column is missing, nothing is written and the result is empty.
    """
    report = segment_spec.report(df)
    if report is None:
        return segment_spec.summary(
            add_absent_columns(df, dict.fromkeys(segment_spec.keys, "string"))
        )
    summary = write_table(report, f"{output}/summary")
    if first:
        write_table(segment_spec.first(summary, first), f"{output}/first_groups")
    return summary.orderBy(*segment_spec.keys)
