"""Approximate aggregations using fixed-size, mergeable sketches that scale to any group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import month_label
from homefeed.operators.filters import is_residential, all_not_null
from homefeed.schema import COUNTY, LISTING_KEY, SUBTYPE

_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_price_ranges(sales: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p10, p50 and p90 of ``price_per_sq_ft`` per county and subtype.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    percentiles = F.percentile_approx(
        "price_per_sq_ft", list(_PRICE_QUANTILES.values()), accuracy
    )
    return (
        sales.where(all_not_null(COUNTY, SUBTYPE))
        .groupBy(COUNTY, SUBTYPE)
        .agg(
            F.count("*").alias("sale_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)),
        )
    )


def estimate_distinct_listings(
    listing_feed: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct listings and offices per county by export month, by year and for ``all``.

    HyperLogLog sketches are built once per month and then merged for the longer periods. The
    standard error is ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the value first, because the sketch treats empty strings as nulls.
        return F.hll_sketch_agg(
            F.when(all_not_null(col_name), F.xxhash64(col_name)), precision
        )

    monthly_sketches_df = (
        listing_feed.where(is_residential() & all_not_null(COUNTY))
        .groupBy(COUNTY, "export_month")
        .agg(
            F.count("*").alias("row_count"),
            build_hll_sketch(LISTING_KEY).alias("listings"),
            build_hll_sketch("list_office_name").alias("offices"),
        )
    )
    month = month_label("export_month")
    periods = F.array(month, F.substring(month, 1, 4), F.lit("all"))
    return (
        monthly_sketches_df.withColumn("export_period", F.explode(periods))
        .groupBy(COUNTY, "export_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("listings")).alias(
                "listing_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("offices")).alias("office_estimate"),
        )
    )
