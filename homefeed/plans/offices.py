"""Brokerage rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.operators.filters import all_not_null
from homefeed.operators.windows import top_n_per_group
from homefeed.schema import COUNTY
from homefeed.storage.scratch import stage

OFFICE = "list_office_name"


def rank_top_offices(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top listing offices in each county by dollar volume, breaking ties by name.

    ``volume_share`` is relative to all sales in the county, including those with a null office.
    ``in_house_count`` counts the sales in which the office also represented the buyer.
    """
    office_totals = stage(
        sales.where(all_not_null(COUNTY))
        .groupBy(COUNTY, OFFICE)
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("close_price").alias("dollar_volume"),
            F.count_if(F.col("buyer_office_name") == F.col(OFFICE)).alias(
                "in_house_count"
            ),
        )
    )
    sort_order = [F.desc("dollar_volume"), OFFICE]
    top_offices = top_n_per_group(
        office_totals.where(all_not_null(OFFICE)),
        [COUNTY],
        sort_order,
        top_n,
        "office_rank",
    )
    county_totals = office_totals.groupBy(COUNTY).agg(
        F.sum("dollar_volume").alias("county_volume")
    )
    return top_offices.join(county_totals, COUNTY).select(
        COUNTY,
        "office_rank",
        OFFICE,
        "sale_count",
        "dollar_volume",
        F.try_divide("dollar_volume", "county_volume").alias("volume_share"),
        "in_house_count",
    )
