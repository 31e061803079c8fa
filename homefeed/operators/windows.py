"""Skew-safe window functions for groups of any size.

Spark sorts all the rows of a window partition in one task, so only non-skewed groups use a plain
window. Hot groups are range-partitioned into consecutive slices that are windowed independently,
and a small lookup table carries running sums and boundary values between slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.expressions import alias_columns
from homefeed.operators.skew import HotGroups, LookupTable, stage_with_hot_groups
from homefeed.storage.scratch import stage

# Slices are hash-partitioned across tasks, so using several per task balances the load.
_SLICES_PER_TASK = 4


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each group
    shuffles at most ``n`` rows per input partition, regardless of its size.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= n)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


@dataclass(frozen=True)
class GroupWindow:
    """Window columns computed within each group of ``keys``. Each mapping is ``name: expression``.

    Attributes:
        order: the ascending sort keys within a group; they must not produce ties.
        running: cumulative sums including the current row; ``F.lit(1)`` gives row numbers.
        previous: values from the previous row (``lag``), null for the first row.
        following: values from the next row (``lead``), null for the last row.
        overall: aggregates over the whole group, such as ``F.max("feed_pos")``.
    """

    keys: Sequence[str]
    order: Sequence[Column | str] = ()
    running: Mapping[str, Column | str] = field(default_factory=dict)
    previous: Mapping[str, Column | str] = field(default_factory=dict)
    following: Mapping[str, Column | str] = field(default_factory=dict)
    overall: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame, hot_groups: HotGroups | None = None) -> DataFrame:
        """Add the window columns to ``df``.

        ``df`` is staged and checked for hot groups, unless it is already materialized and its
        ``hot_groups`` are passed in.
        """
        if hot_groups is None:
            df, hot_groups = stage_with_hot_groups(df, self.keys)
        ordered_cols = self._ordered_columns(self.keys)
        group_window = Window.partitionBy(*self.keys)
        overall_cols = {
            name: value.over(group_window) for name, value in self.overall.items()
        }
        non_skewed_df = hot_groups.ordinary_rows(df).withColumns(
            ordered_cols | overall_cols
        )
        if not hot_groups:
            return non_skewed_df

        hot_df = hot_groups.hot_rows(df)
        if overall_cols:
            hot_df = LookupTable(
                hot_df.groupBy(*self.keys).agg(*alias_columns(self.overall)), self.keys
            ).join(hot_df)
        if ordered_cols:
            hot_df = self._apply_by_slices(hot_df, hot_groups.share_count)
        return non_skewed_df.unionByName(hot_df)

    def _ordered_columns(self, partition_keys: Sequence[str]) -> dict[str, Column]:
        """Build the order-dependent columns as plain windows partitioned by ``partition_keys``."""
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in self.running.items()
            }
            | {name: F.lag(value).over(window) for name, value in self.previous.items()}
            | {
                name: F.lead(value).over(window)
                for name, value in self.following.items()
            }
        )

    def _apply_by_slices(self, hot_df: DataFrame, required_tasks: int) -> DataFrame:
        shuffle_partitions = int(
            hot_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slice_count = _SLICES_PER_TASK * min(required_tasks, shuffle_partitions)
        repartitioned_df = hot_df.repartitionByRange(
            slice_count, *self.keys, *self.order
        )
        # Stage to keep the slices stable; otherwise Spark would resample range bounds on every pass.
        sliced_df = stage(repartitioned_df.withColumn("_slice", F.spark_partition_id()))

        partition_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        columns = self._ordered_columns(partition_keys)
        for name in self.running:
            local_sum = columns[name]
            carried_sum = F.col(_carry_column_name(name))
            columns[name] = F.coalesce(local_sum + carried_sum, local_sum, carried_sum)
        for names, offset_fn in ((self.previous, F.lag), (self.following, F.lead)):
            is_boundary = offset_fn("_slice").over(window).isNull()
            for name in names:
                columns[name] = F.when(
                    is_boundary, F.col(_carry_column_name(name))
                ).otherwise(columns[name])
        joined_df = LookupTable(self._across_slices(sliced_df), partition_keys).join(
            sliced_df
        )
        return joined_df.withColumns(columns).drop(
            "_slice", *map(_carry_column_name, columns)
        )

    def _across_slices(self, sliced_df: DataFrame) -> DataFrame:
        """Per group and slice, compute the sums of earlier slices and the adjacent boundary values."""
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {}
        for name, value in self.running.items():
            carry_cols[_carry_column_name(name)] = F.sum(F.sum(value)).over(
                preceding_window
            )
        for name, value in self.previous.items():
            carry_cols[_carry_column_name(name)] = F.lag(
                F.max_by(value, sort_key)
            ).over(slice_window)
        for name, value in self.following.items():
            carry_cols[_carry_column_name(name)] = F.lead(
                F.min_by(value, sort_key)
            ).over(slice_window)
        return sliced_df.groupBy(*self.keys, "_slice").agg(*alias_columns(carry_cols))
