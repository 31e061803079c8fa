"""Incrementally apply monthly sales exports to stored tables without rereading earlier exports.

The tables are partitioned by month, and an update overwrites only the affected partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import quote_identifier
from homefeed.operators.columns import union_by_name
from homefeed.operators.dedup import keep_last
from homefeed.operators.filters import all_not_null
from homefeed.operators.metrics import distinct_months, with_month_key
from homefeed.operators.summaries import count, median, summarize
from homefeed.plans.cleaning import SALES, filter_residential_with_key
from homefeed.schema import CLOSE_DATE, COUNTY, LISTING_KEY
from homefeed.session import run_concurrently
from homefeed.storage.scratch import stage, stage_with_metrics
from homefeed.storage.store import TableStore

CURRENT_SALES = "current_sales"
COUNTED_SALES = "counted_sales"
MONTHLY_SUMMARY = "monthly_summary"


def _get_latest_sales(records: DataFrame) -> DataFrame:
    return keep_last(filter_residential_with_key(records))


def init_current_sales(store: TableStore, sold_feed: DataFrame) -> None:
    """Overwrite the current sales table with the latest residential record per key."""
    initial_df = _get_latest_sales(sold_feed).withColumns(
        {"merge_no": F.lit(0), "merge_action": F.lit("kept")}
    )
    store.replace(CURRENT_SALES, initial_df, "export_month")
    store.commit(merged_deltas=[])


def merge_sales_delta(store: TableStore, delta: DataFrame) -> None:
    """Upsert the next export into the current sales table. Replaying a delta is a no-op.

    Matching rows are replaced in full. Columns are matched by name, and new columns are added to
    the table schema.
    """
    row_hash = F.xxhash64(*map(quote_identifier, sorted(delta.columns)))
    incoming_df, fingerprint = stage_with_metrics(
        _get_latest_sales(delta), rows=F.count("*"), digest=F.bit_xor(row_hash)
    )
    merged_fingerprints = store.marks["merged_deltas"]
    if fingerprint in merged_fingerprints:
        return
    delta_keys_df = incoming_df.select(LISTING_KEY)
    matched_df = stage(
        store.read(CURRENT_SALES)
        .select(LISTING_KEY, "export_month")
        .join(delta_keys_df, LISTING_KEY, "left_semi")
    )
    actions_df = matched_df.select(LISTING_KEY, F.lit("replaced").alias("merge_action"))
    upserts_df = (
        incoming_df.join(actions_df, LISTING_KEY, "left")
        .withColumn("merge_action", F.coalesce("merge_action", F.lit("inserted")))
        .withColumn("merge_no", F.lit(len(merged_fingerprints) + 1))
    )
    affected_months = distinct_months("export_month", matched_df, incoming_df)
    unchanged_df = store.read(CURRENT_SALES, affected_months).join(
        delta_keys_df, LISTING_KEY, "left_anti"
    )
    store.replace(
        CURRENT_SALES,
        union_by_name([unchanged_df, upserts_df]),
        "export_month",
        affected_months,
    )
    store.commit(merged_deltas=[*merged_fingerprints, fingerprint])


def read_current_sales(store: TableStore) -> DataFrame:
    """Read the current sales, with ``merge_action`` showing how the latest merge affected each row."""
    in_latest_merge = F.col("merge_no") == len(store.marks["merged_deltas"])
    action = F.when(in_latest_merge, F.col("merge_action")).otherwise("kept")
    return store.read(CURRENT_SALES).withColumn("merge_action", action).drop("merge_no")


def _select_summary_sales(records: DataFrame) -> DataFrame:
    """Return clean sales that have a county, projected to the columns the summary needs."""
    clean_df = SALES.clean(records).where(all_not_null(COUNTY))
    return with_month_key(clean_df, CLOSE_DATE).select(
        LISTING_KEY, COUNTY, "year_month", "close_price"
    )


def _overwrite_months(
    store: TableStore, sales: DataFrame, months: list[date] | None = None
) -> None:
    """Overwrite the sales and summary partitions for ``months``, or all partitions by default."""
    store.replace(COUNTED_SALES, sales, "year_month", months)
    measures = {"sale_count": count(), "median_close_price": median("close_price")}
    stored_df = store.read(COUNTED_SALES, months)
    summary_df = summarize(stored_df, [COUNTY, "year_month"], measures)
    store.replace(MONTHLY_SUMMARY, summary_df, "year_month", months)
    store.commit()


def init_monthly_summary(store: TableStore, sold_feed: DataFrame) -> None:
    """Rebuild the summary of clean sales by county and month from scratch."""
    _overwrite_months(store, _select_summary_sales(sold_feed))


def refresh_summary(store: TableStore, delta: DataFrame) -> list[date]:
    """Recompute and return the months in which the delta adds, removes or updates sales.

    A correction can move a sale to another month or invalidate it. Unchanged records trigger no
    recomputation.
    """
    delta_keys_df = filter_residential_with_key(delta).select(LISTING_KEY).distinct()
    old_df, new_df = run_concurrently(
        store.spark,
        lambda: stage(
            store.read(COUNTED_SALES).join(delta_keys_df, LISTING_KEY, "left_semi")
        ),
        lambda: stage(_select_summary_sales(delta)),
    )
    changed_df = (
        old_df.unionByName(new_df).groupBy(*new_df.columns).count().where("count = 1")
    )
    affected_months = distinct_months("year_month", changed_df)
    if affected_months:
        unchanged_df = store.read(COUNTED_SALES, affected_months).join(
            delta_keys_df, LISTING_KEY, "left_anti"
        )
        _overwrite_months(
            store,
            unchanged_df.unionByName(
                new_df.where(new_df.year_month.isin(affected_months))
            ),
            affected_months,
        )
    return sorted(affected_months)


def compare_summaries(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Left join the old summary's values onto the new summary by county and month."""
    join_keys = [COUNTY, "year_month"]
    old_values_df = old_df.selectExpr(
        *join_keys,
        "sale_count AS old_sale_count",
        "median_close_price AS old_median_close_price"
    )
    return new_df.join(old_values_df, join_keys, "left").fillna(0, ["old_sale_count"])
