"""Deduplicate records by listing key, ordering by feed position rather than by record dates.

Keys are compared exactly, and all null keys are treated as a single key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.operators.skew import HotGroups
from homefeed.operators.windows import GroupWindow, top_n_per_group
from homefeed.schema import LISTING_KEY, record_order

VERSION_COUNT = "version_count"


def keep_last(
    df: DataFrame,
    keys: Sequence[str] = (LISTING_KEY,),
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the latest record for each key. Its nulls are not filled from earlier records."""
    descending_order = [F.desc(column) for column in order or record_order(df)]
    return top_n_per_group(df, keys, descending_order, 1, "_rank").drop("_rank")


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = (LISTING_KEY,),
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the earliest record for each key."""
    return top_n_per_group(df, keys, order or record_order(df), 1, "_rank").drop(
        "_rank"
    )


def keep_last_with_count(
    df: DataFrame, keys: Sequence[str] = (LISTING_KEY,)
) -> DataFrame:
    """Return the latest record for each key, with the key's record count in ``version_count``.

    Existing ``version_count`` values are summed, so partial results for a feed can be
    unioned and deduplicated again, in any order.
    """
    record = F.struct("*")
    version_count = F.count("*")
    if VERSION_COUNT in df.columns:
        record = record.dropFields(VERSION_COUNT)
        version_count = F.sum(VERSION_COUNT)
    latest_record = F.max_by(record, F.struct(*record_order(df)))
    deduplicated = df.groupBy(*keys).agg(
        latest_record.alias("newest"), version_count.alias(VERSION_COUNT)
    )
    return deduplicated.select("newest.*", VERSION_COUNT)


def find_duplicates(df: DataFrame, keys: Sequence[str] = (LISTING_KEY,)) -> DataFrame:
    """Return every record of a materialized table except the first for each key.

    Adds ``occurrence`` (1-based), ``first_record`` (the position of the key's first record) and
    ``is_last``, which flags the record that :func:`keep_last` keeps.
    """
    order = record_order(df)
    occurrence_window = GroupWindow(
        keys,
        order,
        running={"occurrence": F.lit(1)},
        overall={"first_record": F.min(F.struct(*order)), "_records": F.count("*")},
    )
    duplicates = occurrence_window.apply(df, HotGroups.find(df, keys)).where(
        "occurrence > 1"
    )
    return duplicates.withColumn("is_last", F.expr("occurrence = _records")).drop(
        "_records"
    )
