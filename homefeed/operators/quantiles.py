"""Exact, linearly interpolated quantiles for groups of any size.

Groups that fit in one task are sorted. Larger groups are never collected into one task: a histogram
of ordered buckets locates each target rank, and only the buckets containing those ranks are
subdivided and counted again. Every pass aggregates before it shuffles.

Both methods give bit-identical results. :mod:`homefeed.operators.summaries` chooses between them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.expressions import any_of, alias_columns, quote_identifier
from homefeed.operators.skew import LookupTable

# The initial buckets are 0.4% wide and order-preserving. All doubles fit in 364,000 buckets, which
# bounds the histogram size regardless of row count; prices occupy about a thousand.
_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 256)"
# Number of equal-width sub-buckets that a bucket is split into on each refinement pass.
_NUM_SUB_BUCKETS = 2**18


@dataclass(frozen=True)
class Quantile:
    """The exact, linearly interpolated quantile of a column. Nulls and NaN are skipped."""

    column: str
    fraction: float


def _distinct_columns_and_fractions(
    quantiles: Mapping[str, Quantile],
) -> tuple[list[str], list[float]]:
    """Deduplicate the columns and fractions so that quantiles of the same column share work."""
    specs = quantiles.values()
    return sorted({q.column for q in specs}), sorted({float(q.fraction) for q in specs})


def _interpolate(rank: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate at a fractional rank between the values at its floor and ceiling."""
    interpolated = (F.ceil(rank) - rank) * lower + (rank - F.floor(rank)) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)


def rank_range_columns(
    cumulative_col: str, count_col: str = "copies"
) -> dict[str, Column]:
    """Build the rank columns for :func:`value_at_rank` from value counts and their running sum."""
    return {
        "first_rank": F.col(cumulative_col) - F.col(count_col),
        "last_rank": F.col(cumulative_col) - 1,
    }


def value_at_rank(rank: Column, offset: Column | int = 0) -> Column:
    """Return an aggregate expression for the value at a fractional ``rank`` relative to ``offset``.

    Each input row holds a ``value`` and the rank range it covers, ``first_rank`` to ``last_rank``.
    """
    value = F.col("value")
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    lower = F.max(
        F.when((F.floor(rank) + offset).between(first_rank, last_rank), value)
    )
    upper = F.max(F.when((F.ceil(rank) + offset).between(first_rank, last_rank), value))
    return _interpolate(F.max(rank), lower, upper)


def quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute quantiles, and any other ``aggregates``, for groups known to fit in one task.

    Sorting an array of values is several times faster than Spark's ``percentile``.
    """
    columns, fractions = _distinct_columns_and_fractions(quantiles)

    def compute_quantile(values: Column, fraction: Column) -> Column:
        rank = (F.size(values) - 1) * fraction
        lower, upper = (
            F.get(values, round_fn(rank).cast("int")) for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(rank, lower, upper)

    def compute_all_quantiles(values: Column) -> Column:
        return F.transform(
            F.lit(fractions), lambda fraction: compute_quantile(values, fraction)
        )

    null = F.lit(None).cast("double")
    sorted_arrays = [
        F.sort_array(F.collect_list(F.nanvl(quote_identifier(name), null)))
        for name in columns
    ]
    by_column_and_fraction = F.flatten(
        F.transform(F.array(*sorted_arrays), compute_all_quantiles)
    )
    summary_df = rows.groupBy(*keys).agg(
        *aggregates, by_column_and_fraction.alias("_picked")
    )
    quantile_cols = {}
    for name, quantile in quantiles.items():
        start = columns.index(quantile.column) * len(fractions)
        quantile_cols[name] = F.get(
            "_picked", start + fractions.index(quantile.fraction)
        )
    return summary_df.withColumns(quantile_cols).drop("_picked")


def quantiles_by_histogram(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles for groups of any size in a materialized table, by histogram refinement.

    Groups without values are omitted. Refinement stops when each target bucket holds one distinct
    value. Prices take two passes, and a trillion distinct ratios take three or four.
    """
    columns, fractions = _distinct_columns_and_fractions(quantiles)
    group_keys = [f"key_{position}" for position in range(len(keys))]
    series_keys = [*group_keys, "column_no"]
    value_array = F.array(*map(quote_identifier, columns)).cast("array<double>")
    values_df = (
        rows.select(*keys, F.posexplode(value_array))
        .toDF(*series_keys, "value")
        .dropna(subset="value")
        .withColumn("bucket", F.expr(_BUCKET_EXPR))
    )
    ranks = [F.col("top_rank") * fraction for fraction in fractions]
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    is_target = any_of(
        (F.ceil(rank) >= first_rank) & (F.floor(rank) <= last_rank) for rank in ranks
    )

    target_buckets = LookupTable(
        _build_initial_histogram(values_df, series_keys).where(is_target),
        [*series_keys, "bucket"],
    )
    while not target_buckets.table.where("low < high").isEmpty():
        candidates_df = target_buckets.join(values_df).where(
            "value BETWEEN low AND high"
        )
        target_buckets = LookupTable(
            _refine_histogram(candidates_df, series_keys).where(is_target),
            [*series_keys, "bucket"],
        )

    per_column_df = (
        target_buckets.table.withColumnRenamed("low", "value")
        .groupBy(*series_keys)
        .agg(F.array(*map(value_at_rank, ranks)).alias("picked"))
    )
    quantile_cols = {}
    for name, quantile in quantiles.items():
        matches_column = F.col("column_no") == columns.index(quantile.column)
        quantile_cols[name] = F.max(
            F.when(matches_column, F.get("picked", fractions.index(quantile.fraction)))
        )
    return (
        per_column_df.groupBy(*group_keys)
        .agg(*alias_columns(quantile_cols))
        .toDF(*keys, *quantile_cols)
    )


def _aggregate_buckets(values_df: DataFrame, *keys: Column | str) -> DataFrame:
    return values_df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _bucket_rank_ranges(
    partition_keys: Sequence[str], offset: Column | int
) -> dict[str, Column]:
    """Build each bucket's rank range, with ranks in each window partition starting at ``offset``."""
    cumulative_count = (
        F.sum("size").over(Window.partitionBy(*partition_keys).orderBy("low")) + offset
    )
    return {
        "first_rank": cumulative_count - F.col("size"),
        "last_rank": cumulative_count - 1,
    }


def _build_initial_histogram(
    values_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return each non-empty bucket's min, max and rank range, and its series' ``top_rank``."""
    top_rank = F.sum("size").over(Window.partitionBy(*series_keys)) - 1
    buckets_df = _aggregate_buckets(values_df, *series_keys, "bucket")
    return buckets_df.withColumns(
        {"top_rank": top_rank, **_bucket_rank_ranges(series_keys, 0)}
    )


def _refine_histogram(
    candidates_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Build the histogram of sub-buckets from values joined to their parent bucket's row."""
    sub_bucket = F.floor(
        F.expr("try_divide(value - low, high - low)") * _NUM_SUB_BUCKETS
    ).alias("part")
    start_rank = F.col("first_rank").alias("start")
    sub_buckets_df = _aggregate_buckets(
        candidates_df, *series_keys, "bucket", "top_rank", start_rank, sub_bucket
    )
    ranked_df = sub_buckets_df.withColumns(
        _bucket_rank_ranges([*series_keys, "start"], F.col("start"))
    )
    return ranked_df.drop("start", "part")
