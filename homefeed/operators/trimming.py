"""Iterative per-group outlier trimming, repeated until no values fall outside the IQR fences.

A group's retained values always form a contiguous range of its sorted values. Rows are therefore
aggregated once into distinct values and counts, and each iteration only narrows that range.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.functions.expressions import column, alias_columns
from homefeed.operators.columns import union_by_name
from homefeed.operators.outliers import IQR_FACTOR, Fences
from homefeed.operators.quantiles import rank_range_columns, value_at_rank
from homefeed.operators.skew import HotGroups, LookupTable, stage_with_hot_groups
from homefeed.operators.windows import GroupWindow
from homefeed.storage.scratch import iteration_scratch_scope, stage

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_RESULT_SCHEMA = "value_count bigint, kept_count bigint, trims int, q1 double, median_value double, q3 double"


def trim_until_stable(
    df: DataFrame, keys: Sequence[str], value_col: str, factor: float = IQR_FACTOR
) -> DataFrame:
    """Trim each group's outliers until convergence and return one summary row per group.

    Each row has the total and retained value counts, the number of iterations that removed values
    (``trims``), and the quartiles and fences of the retained values. Rows with a null key are
    excluded.
    """
    values_df = df.select(
        *keys, column(value_col).cast("double").alias("value")
    ).dropna()
    value_counts_df = values_df.groupBy(*keys, "value").agg(
        F.count("*").alias("copies")
    )
    value_counts_df, hot_groups = stage_with_hot_groups(value_counts_df, keys)
    trimmed_df = _trim_small_groups(
        hot_groups.ordinary_rows(value_counts_df), keys, factor
    )
    if hot_groups:
        trimmed_df = trimmed_df.unionByName(
            _trim_hot_groups(
                _rank_hot_group_values(value_counts_df, hot_groups), keys, factor
            )
        )
    return trimmed_df.withColumns(Fences.of_row(factor).as_columns())


def _trim_small_groups(
    value_counts_df: DataFrame, keys: Sequence[str], factor: float
) -> DataFrame:
    """Trim groups with few enough distinct values to run all iterations in one task."""

    def trim_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        retained_pdf = pdf.sort_values("value")
        trim_count = 0
        while True:
            q1, median, q3 = _weighted_quartiles(
                retained_pdf["value"].values, retained_pdf["copies"].values
            )
            margin = factor * (q3 - q1)
            is_outlier = (retained_pdf["value"] < q1 - margin) | (
                retained_pdf["value"] > q3 + margin
            )
            if not is_outlier.any():
                counts = (pdf["copies"].sum(), retained_pdf["copies"].sum(), trim_count)
                return pd.DataFrame([(*key, *counts, q1, median, q3)])
            retained_pdf = retained_pdf[~is_outlier]
            trim_count = trim_count + 1

    schema = StructType(
        [*value_counts_df.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return value_counts_df.groupBy(*keys).applyInPandas(trim_group, schema)


def _weighted_quartiles(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    last_ranks = counts.cumsum() - 1
    rank = last_ranks[-1] * np.array(list(_QUARTILES.values()))
    floor_rank = np.floor(rank)
    ceil_rank = np.ceil(rank)
    lower = values[last_ranks.searchsorted(floor_rank)]
    upper = values[last_ranks.searchsorted(ceil_rank)]
    return np.where(
        lower == upper, lower, (ceil_rank - rank) * lower + (rank - floor_rank) * upper
    )


def _rank_hot_group_values(
    value_counts_df: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    """Return the distinct values of the hot groups, each with the zero-based rank range it covers."""
    cumulative_window = GroupWindow(
        hot_groups.keys, ["value"], running={"through": "copies"}
    )
    rank_cols = rank_range_columns("through")
    return stage(
        cumulative_window.apply(
            hot_groups.hot_rows(value_counts_df), hot_groups
        ).withColumns(rank_cols)
    )


def _trim_hot_groups(
    ranked_df: DataFrame, keys: Sequence[str], factor: float
) -> DataFrame:
    """Trim with two aggregations per iteration; ``low`` and ``high`` bound the retained ranks."""
    low, high = F.col("low"), F.col("high")
    quartiles = {
        name: value_at_rank((high - low) * fraction, low)
        for name, fraction in _QUARTILES.items()
    }
    fences = Fences.of_row(factor)
    # The IQR is undefined between two infinite quartiles, so no value is an outlier.
    is_inlier = fences.contain("value") | F.isnan(fences.lower)
    is_retained = F.col("first_rank").between(low, high) & is_inlier
    initial_bounds_df = ranked_df.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        F.lit(0).alias("trims"),
        F.min("first_rank").alias("low"),
        F.max("last_rank").alias("high"),
    )
    new_bounds = F.min("first_rank").alias("new_low"), F.max("last_rank").alias(
        "new_high"
    )
    with iteration_scratch_scope(ranked_df.sparkSession) as scratch:
        active_groups, converged_dfs = LookupTable(initial_bounds_df, keys), []
        while not active_groups.is_empty:
            scratch.begin()
            quartiles_df = (
                active_groups.join(ranked_df)
                .groupBy(*active_groups.table.columns)
                .agg(*alias_columns(quartiles))
            )
            quartile_lookup = LookupTable(quartiles_df, keys)
            trimmed_df = (
                quartile_lookup.join(ranked_df)
                .where(is_retained)
                .groupBy(*quartile_lookup.table.columns)
                .agg(*new_bounds)
            )
            with scratch.lasting():
                trimmed_df = stage(trimmed_df)
            converged_dfs.append(trimmed_df.where("new_low = low AND new_high = high"))
            narrowed_df = trimmed_df.where(
                "new_low > low OR new_high < high"
            ).selectExpr(
                *keys,
                "value_count",
                "trims + 1 AS trims",
                "new_low AS low",
                "new_high AS high"
            )
            active_groups = LookupTable(narrowed_df, keys)
    kept_count = (high - low + 1).alias("kept_count")
    return union_by_name(converged_dfs).select(
        *keys, "value_count", kept_count, "trims", *_QUARTILES
    )
