"""Distribution drift of numeric columns between consecutive deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.cells import finite_or_null
from homefeed.functions.expressions import explode_rows
from homefeed.operators.quantiles import rank_range_columns, value_at_rank
from homefeed.operators.skew import LookupTable
from homefeed.operators.windows import GroupWindow
from homefeed.storage.scratch import stage


def compute_value_drift(
    df: DataFrame, keys: Sequence[str], period: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, median and drift of finite values per group, column and period.

    ``distance`` is the exact Kolmogorov-Smirnov statistic against ``prior_period``, the most recent
    earlier period with values. Rows are aggregated into counts per distinct value, and each count
    is used twice: for its own period and as the baseline for the next.
    """
    series_keys = [*keys, "column_name"]
    sample_keys = [*series_keys, period]
    unpivoted = df.unpivot([*keys, period], list(columns), "column_name", "value")
    finite_values = unpivoted.where(finite_or_null(F.col("value")).isNotNull())
    value_counts = stage(finite_values.groupBy(*sample_keys, "value").count())

    period_window = Window.partitionBy(*series_keys).orderBy(period)
    sample_size = F.sum("count")
    periods = value_counts.groupBy(*sample_keys).agg(
        sample_size.alias("value_count"),
        F.lag(sample_size).over(period_window).alias("prior_count"),
        F.lag(period).over(period_window).alias("prior_period"),
        F.lead(period).over(period_window).alias("next_period"),
    )
    periods = LookupTable(periods, sample_keys)
    current_and_prior = explode_rows(
        [
            {period: period, "own": "count", "prior": F.lit(0).cast("long")},
            {period: "next_period", "own": F.lit(0).cast("long"), "prior": "count"},
        ]
    )
    paired = (
        periods.join(value_counts)
        .select(*series_keys, "value", current_and_prior)
        .dropna(subset=period)
    )
    paired = paired.groupBy(*sample_keys, "value").agg(
        *(F.sum(n).alias(n) for n in ("own", "prior"))
    )

    cumulative_window = GroupWindow(
        sample_keys, ["value"], {"own_so_far": "own", "prior_so_far": "prior"}
    )
    ranked = cumulative_window.apply(periods.join(stage(paired)))
    cdf_diff = F.abs(F.expr("own_so_far / value_count - prior_so_far / prior_count"))
    return (
        ranked.withColumns(rank_range_columns("own_so_far", "own"))
        .groupBy(*sample_keys)
        .agg(
            F.max("value_count").alias("value_count"),
            value_at_rank((F.col("value_count") - 1) / 2).alias("median_value"),
            F.max("prior_period").alias("prior_period"),
            F.max(cdf_diff).alias("distance"),
        )
    )
