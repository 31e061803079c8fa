"""Geospatial sales analysis: heat map grid aggregation and comparable sales search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.operators.filters import all_not_null
from homefeed.operators.neighbours import RecentNeighbourSearch
from homefeed.operators.segments import SegmentSpec
from homefeed.operators.summaries import count
from homefeed.plans.segments import SALE_MEASURES
from homefeed.schema import CLOSE_DATE, LISTING_KEY, SUBTYPE

MAP_CELLS = SegmentSpec(
    ["lat_cell", "lon_cell"], {"sale_count": count(), **SALE_MEASURES}
)


def build_price_map(sales: DataFrame, cells_per_degree: int = 32) -> DataFrame:
    """Aggregate prices, time on market and sale counts per grid cell, skipping invalid coordinates."""
    cell_exprs = {
        "lat_cell": F.floor(F.col("latitude") * cells_per_degree).try_cast("int"),
        "lon_cell": F.floor(F.col("longitude") * cells_per_degree).try_cast("int"),
    }
    valid_coords_df = sales.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return MAP_CELLS.summary(valid_coords_df.withColumns(cell_exprs))


def find_comparables(
    sales: DataFrame, k: int = 5, lookback_days: int = 180
) -> DataFrame:
    """Find the ``k`` nearest comparable sales for each sale.

    A comparable has the same city and subtype, and closed up to ``lookback_days`` earlier.
    """
    group_cols = ["city", SUBTYPE]
    points_df = sales.where(all_not_null(*group_cols)).select(
        *group_cols,
        F.col(LISTING_KEY).alias("id"),
        "latitude",
        "longitude",
        F.unix_date(F.to_date(CLOSE_DATE)).alias("day"),
        F.col("price_per_sq_ft").alias("payload"),
    )
    neighbours_df = RecentNeighbourSearch(group_cols, k, lookback_days).find(points_df)
    return neighbours_df.select(
        F.col("id").alias(LISTING_KEY),
        F.col("rank").alias("comp_rank"),
        F.col("neighbour_id").alias("comp_listing_key"),
        "distance_m",
        F.col("neighbour_payload").alias("comp_price_per_sq_ft"),
    )
