"""Incrementally maintain sales totals per county and month, handling late sales and corrections.

Each batch adds the latest record per key to the totals and retracts the record it supersedes. Sums
are stored as decimals, so retractions are exact and leave no rounding error in any batch order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.expressions import null_as_false, alias_columns
from homefeed.operators.columns import union_by_name
from homefeed.operators.dedup import keep_last
from homefeed.operators.filters import all_not_null
from homefeed.operators.metrics import with_month_key
from homefeed.operators.rates import with_monthly_rate
from homefeed.plans.cleaning import SALES
from homefeed.schema import CLOSE_DATE, COUNTY, LISTING_KEY
from homefeed.session import run_concurrently
from homefeed.storage.scratch import stage
from homefeed.storage.store import TableStore
from homefeed.streaming.runner import KeyedTable, start_store_updates

LATEST_SALES = KeyedTable("sales", [LISTING_KEY])
TOTALS_TABLE = "monthly_totals"

# Columns the job reads from the sales feed.
SALES_COLUMNS = ("feed_pos", COUNTY, *SALES.needed_columns)

_GROUP_KEYS = (COUNTY, "year_month")
_SUM_COLUMNS = ("close_price", "days_on_market")
_DECIMAL_TYPE = "decimal(38, 12)"
# Values this large could overflow the decimal sums. Such sales are still counted, but their values
# are added at read time.
_OVERSIZED_THRESHOLD = 1e13


def _is_oversized() -> Column:
    return F.greatest(*_SUM_COLUMNS) >= _OVERSIZED_THRESHOLD


def _compute_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    """Return each valid sale's contribution to its group's totals. A ``sign`` of -1 retracts it."""
    is_oversized = _is_oversized()
    deltas = {
        "sale_count": F.lit(sign).cast("bigint"),
        "outsized_count": sign * is_oversized.cast("bigint"),
    }
    for name in _SUM_COLUMNS:
        deltas[name] = (
            F.when(is_oversized, 0.0).otherwise(sign * F.col(name)).cast(_DECIMAL_TYPE)
        )
    return sales_df.where("counts").select(*_GROUP_KEYS, *alias_columns(deltas))


def _sum_by_group(dfs: list[DataFrame]) -> DataFrame:
    union_df = union_by_name(dfs)
    sums = [
        F.sum(name).alias(name) for name in union_df.columns if name not in _GROUP_KEYS
    ]
    return union_df.groupBy(*_GROUP_KEYS).agg(*sums)


def update_totals(store: TableStore, batch: DataFrame) -> None:
    """Apply a batch of raw sales records to the stored sales and totals."""
    flagged_df = with_month_key(
        SALES.flag(batch.where(all_not_null(LISTING_KEY))), CLOSE_DATE
    )
    is_valid = null_as_false(SALES.passes & all_not_null(COUNTY)).alias("counts")
    incoming_df = stage(
        flagged_df.select(
            LISTING_KEY, "feed_pos", *_GROUP_KEYS, *_SUM_COLUMNS, is_valid
        )
    )
    if TOTALS_TABLE in store:
        existing_df = stage(LATEST_SALES.read(store, among=incoming_df))
        latest_df = keep_last(existing_df.unionByName(incoming_df))
        dfs_to_sum = [
            store.read(TOTALS_TABLE),
            _compute_deltas(existing_df, -1),
            _compute_deltas(latest_df, 1),
        ]
    else:
        dfs_to_sum = [_compute_deltas(incoming_df, 1)]
    run_concurrently(
        store.spark,
        lambda: store.replace(
            TOTALS_TABLE, _sum_by_group(dfs_to_sum).where("sale_count > 0")
        ),
        lambda: LATEST_SALES.upsert(store, incoming_df),
    )


def start_monthly_sales(
    sales_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the totals at ``output``. See :func:`read_monthly_sales`."""
    return start_store_updates(sales_df, output, update_totals, every)


def read_monthly_sales(store: TableStore, monthly_rates_df: DataFrame) -> DataFrame:
    """Read the totals as of the last committed batch, joined to the latest rate for each month."""
    stored_df = store.read(TOTALS_TABLE)
    totals_df = stored_df.withColumns(
        {name: F.col(name).cast("double") for name in _SUM_COLUMNS}
    )
    if not stored_df.where("outsized_count > 0").isEmpty():
        oversized_df = LATEST_SALES.read(store).where(F.col("counts") & _is_oversized())
        totals_df = _sum_by_group(
            [totals_df, oversized_df.select(*_GROUP_KEYS, *_SUM_COLUMNS)]
        )
    summary_df = totals_df.selectExpr(
        *_GROUP_KEYS,
        "sale_count",
        "close_price AS dollar_volume",
        "days_on_market / sale_count AS mean_days_on_market",
    )
    return with_monthly_rate(summary_df, monthly_rates_df, "year_month")
