"""Kaplan-Meier survival curves for right-censored time-to-event data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.operators.windows import GroupWindow


def compute_survival_curves(
    df: DataFrame, keys: Sequence[str], time_col: str, is_event: Column
) -> DataFrame:
    """Compute the at-risk, event and censored counts and survival probability per group and time.

    The survival probability is returned as ``waiting_share``. A censored row counts as at risk up
    to and including its time.
    """
    counts_df = df.groupBy(*keys, time_col).agg(
        F.count("*").alias("leaving"), F.count_if(is_event).alias("event_count")
    )
    totals_window = GroupWindow(
        keys, [time_col], {"gone": "leaving"}, overall={"size": F.sum("leaving")}
    )
    at_risk_df = totals_window.apply(counts_df).withColumn(
        "at_risk_count", F.expr("size - gone + leaving")
    )
    # The logarithm is null when all at-risk rows have the event, which can only be a group's last row.
    log_factor = F.log1p(-F.col("event_count") / F.col("at_risk_count"))
    curves_df = GroupWindow(keys, [time_col], {"log_share": log_factor}).apply(
        at_risk_df
    )
    return curves_df.select(
        *keys,
        time_col,
        "at_risk_count",
        "event_count",
        F.expr("leaving - event_count").alias("censored_count"),
        F.when(log_factor.isNull(), 0.0)
        .otherwise(F.exp("log_share"))
        .alias("waiting_share"),
    )
