"""A quarterly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Each home is compared only with itself, so the index is unaffected by changes in the mix of homes
sold. Spark aggregates the sale pairs to one row per pair of quarters, which is all the regression
needs. It is solved with the conjugate gradient method, whose state is linear in the quarter count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.operators.windows import GroupWindow
from homefeed.plans.lifecycle import has_valid_parcel
from homefeed.schema import CLOSE_DATE, LISTING_KEY
from homefeed.session import MAX_GROUP_ROWS
from homefeed.storage.scratch import stage_with_count

# A price that more than halved or doubled implies a substantially changed home or a data entry error.
VALID_PRICE_RATIO_RANGE = (0.5, 2.0)

# The solver stops when the residual norm falls to this fraction of its initial value.
_TOLERANCE = 1e-14


def aggregate_quarter_pairs(sales: DataFrame) -> DataFrame:
    """Count resales and sum their log returns for each (``bought``, ``sold``) pair of quarters."""
    quarter = F.trunc(F.to_date(CLOSE_DATE), "quarter")
    parcel_sales = sales.where(has_valid_parcel()).select(
        "parcel_number", CLOSE_DATE, LISTING_KEY, "close_price", quarter.alias("sold")
    )
    lag_columns = {"bought": "sold", "bought_for": "close_price"}
    resales = GroupWindow(
        ["parcel_number"], [CLOSE_DATE, LISTING_KEY], previous=lag_columns
    ).apply(parcel_sales)
    price_ratio = F.try_divide("close_price", "bought_for")
    return (
        resales.where(
            (F.col("bought") != F.col("sold"))
            & price_ratio.between(*VALID_PRICE_RATIO_RANGE)
        )
        .groupBy("bought", "sold")
        .agg(
            F.count("*").alias("resales"), F.sum(F.ln(price_ratio)).alias("log_return")
        )
    )


def compute_price_index(sales: DataFrame) -> DataFrame:
    """Compute the quarterly price index, with the first quarter as base 100.

    The index is null for quarters that no chain of resales connects to the first.
    """
    pairs, pair_count = stage_with_count(aggregate_quarter_pairs(sales))
    endpoints = pairs.selectExpr(
        "resales", "stack(2, bought, -log_return, sold, log_return)"
    )
    # Safe to collect: the years 1 to 9999 have fewer than 40,000 quarters.
    quarters = (
        endpoints.toDF("resales", "quarter_start", "gain")
        .groupBy("quarter_start")
        .agg(F.sum("resales").alias("pair_count"), F.sum("gain").alias("gain"))
        .toArrow()
        .sort_by("quarter_start")
    )
    matrix = _ResaleMatrix(pairs, pair_count, quarters["quarter_start"].to_numpy())
    is_connected = matrix.chained_to_first()
    is_unknown = is_connected & (np.arange(len(is_connected)) > 0)
    net_log_returns = quarters["gain"].to_numpy()
    log_index = _solve_normal_equations(
        matrix, quarters["pair_count"].to_numpy(), net_log_returns, is_unknown
    )
    index = pa.array(100 * np.exp(log_index), mask=~is_connected)
    return sales.sparkSession.createDataFrame(
        quarters.drop_columns("gain").append_column("price_index", index),
        "quarter_start date, pair_count bigint, price_index double",
    )


def _index_quarter_pairs(
    quarters: np.ndarray, pairs: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    bought, sold, resale_counts = (
        column.to_numpy(zero_copy_only=False) for column in pairs.columns
    )
    return (
        np.searchsorted(quarters, bought),
        np.searchsorted(quarters, sold),
        resale_counts,
    )


def _adjacency_matvec(
    values: np.ndarray,
    bought_idx: np.ndarray,
    sold_idx: np.ndarray,
    resale_counts: np.ndarray,
) -> np.ndarray:
    forward_sums = np.bincount(
        sold_idx, resale_counts * values[bought_idx], len(values)
    )
    return forward_sums + np.bincount(
        bought_idx, resale_counts * values[sold_idx], len(values)
    )


def _partition_matvec(
    quarters: np.ndarray, values: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(len(values))
    for batch in batches:
        sums += _adjacency_matvec(values, *_index_quarter_pairs(quarters, batch))
    yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})


class _ResaleMatrix:
    """Sparse adjacency matrix of quarter pairs, collected to the driver only if it fits in one task."""

    def __init__(self, pairs: DataFrame, pair_count: int, quarters: np.ndarray):
        self._pairs = pairs.select("bought", "sold", "resales")
        self._quarters = quarters
        is_small = pair_count <= MAX_GROUP_ROWS.get(pairs.sparkSession)
        self._held = (
            _index_quarter_pairs(quarters, self._pairs.toArrow()) if is_small else None
        )

    def partner_sums(self, values: np.ndarray) -> np.ndarray:
        """Multiply the adjacency matrix, weighted by resale count, by the vector ``values``."""
        if self._held:
            return _adjacency_matvec(values, *self._held)
        matvec = partial(_partition_matvec, self._quarters, values)
        sums = (
            self._pairs.mapInArrow(matvec, "place long, part double")
            .groupBy("place")
            .sum()
        )
        return sums.toArrow().sort_by("place")["sum(part)"].to_numpy()

    def chained_to_first(self) -> np.ndarray:
        """Return a mask of the quarters reachable from the first, using breadth-first search."""
        visited = frontier = np.arange(len(self._quarters)) == 0
        while frontier.any():
            frontier = (self.partner_sums(frontier) > 0) & ~visited
            visited = visited | frontier
        return visited


def _solve_normal_equations(
    matrix: _ResaleMatrix,
    pair_counts: np.ndarray,
    net_log_returns: np.ndarray,
    is_unknown: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations for the log index, fixing it at zero where ``is_unknown`` is false."""
    log_index = np.zeros(len(net_log_returns))
    residual = net_log_returns * is_unknown
    direction = residual / pair_counts
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _TOLERANCE**2 * initial_norm_sq:
        matvec = (pair_counts * direction - matrix.partner_sums(direction)) * is_unknown
        step_size = norm_sq / (direction @ matvec)
        log_index = log_index + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / pair_counts)
        direction = residual / pair_counts + norm_sq / prev_norm_sq * direction
    return log_index
