"""Data for distribution charts: summary statistics, histograms, density curves and box plots.

Null, NaN and infinite values are ignored throughout. All charts for a table derive from one scan
that computes each column's value counts. The few per-column statistics are inlined as literals in
later passes over those counts, which avoids joins.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from homefeed.functions.cells import finite_or_null
from homefeed.functions.expressions import explode_rows, column, quote_identifier
from homefeed.operators.columns import existing_columns, nan_as_null
from homefeed.operators.completeness import MAX_MISSING_PCT
from homefeed.operators.outliers import IQR_FACTOR, Fences
from homefeed.operators.quantiles import Quantile, rank_range_columns, value_at_rank
from homefeed.operators.skew import HotGroups
from homefeed.operators.summaries import (
    Aggregate,
    Measure,
    count,
    mean,
    median,
    summarize_table,
)
from homefeed.operators.windows import GroupWindow
from homefeed.storage.scratch import stage_with_count

HISTOGRAM_BINS = 50
CURVE_POINTS = 200

# Values are binned at 1/256 of the bandwidth and merged at their mean, and kernels are truncated
# ten bandwidths from their centre. The combined error is under 0.03% of the curve's peak.
_CELLS_PER_BANDWIDTH = 256
_KERNEL_CUTOFF_BANDWIDTHS = 10

_STATISTICS: dict[str, Callable[[str], Measure]] = {
    "value_count": count,
    "mean_value": mean,
    "std_dev": lambda name: Aggregate(F.stddev_samp, name),
    "min_value": lambda name: Aggregate(F.min, name),
    "q1": lambda name: Quantile(name, 0.25),
    "median_value": median,
    "q3": lambda name: Quantile(name, 0.75),
    "max_value": lambda name: Aggregate(F.max, name),
}
_BASIC_STATISTICS = ("value_count", "mean_value", "min_value", "max_value")
_BOX_PLOT_QUANTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def _build_measures(
    statistics: Sequence[str], columns: Sequence[str]
) -> dict[str, Measure]:
    """Build a measure for each statistic and column, keyed by ``<statistic>_<column>``."""
    return {
        f"{stat}_{name}": _STATISTICS[stat](name)
        for name in columns
        for stat in statistics
    }


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(column(name).cast("double")) for name in columns}
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    summary = summarize_table(
        _nullify_non_finite(df, columns), _build_measures(list(_STATISTICS), columns)
    )
    rows = [
        {
            "column_name": F.lit(name),
            **{stat: quote_identifier(f"{stat}_{name}") for stat in _STATISTICS},
        }
        for name in columns
    ]
    return summary.select(explode_rows(rows))


def percentile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    row_count: int | None = None,
) -> DataFrame:
    """Compute exact percentiles, one row per column and percentile. Empty columns are omitted."""
    measures: dict[str, Measure] = {}
    rows = []
    for name in columns:
        measures[f"count_{name}"] = count(name)
        for percentile in percentiles:
            measures[f"p{percentile}_{name}"] = Quantile(name, percentile / 100)
            rows.append(
                {
                    "measure": F.lit(name),
                    "pct": F.lit(percentile),
                    "pct_value": quote_identifier(f"p{percentile}_{name}"),
                    "value_count": quote_identifier(f"count_{name}"),
                }
            )
    summary = summarize_table(nan_as_null(df), measures, row_count)
    return summary.select(explode_rows(rows)).where("value_count > 0")


def _lookup_by_column_no(constants: list, data_type: str = "double") -> Column:
    return F.get(F.lit(constants).cast(f"array<{data_type}>"), "column_no")


class Distributions:
    """Chart data for the numeric columns of a materialized table.

    Missing, sparse and empty columns are skipped. Internally, each row holds a ``column_no``, a
    ``value`` and its frequency (``copies``); ``_figures`` holds the per-column statistics.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        max_missing_pct: float = MAX_MISSING_PCT,
    ):
        self._columns = existing_columns(df, columns)
        self._table = _nullify_non_finite(df, self._columns)
        counts = (
            self._cells()
            .groupBy("column_no", "value")
            .agg(F.count("*").alias("copies"))
        )
        counts, self._distinct_count = stage_with_count(counts)
        value_count = F.sum(F.when(F.isnotnull("value"), F.col("copies")))
        column_stats = counts.groupBy("column_no").agg(
            value_count.alias("value_count"),
            (F.sum(F.col("value") * F.col("copies")) / value_count).alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (100 * value_count >= (100 - max_missing_pct) * F.sum("copies")).alias(
                "is_dense"
            ),
        )
        column_stats = [row for row in column_stats.collect() if row.is_dense]
        self._is_charted = F.col("column_no").isin(
            [row.column_no for row in column_stats]
        )
        self._counts = counts.where(self._is_charted & F.isnotnull("value"))
        self._figures = self._as_figures(column_stats, _BASIC_STATISTICS)
        self._figures["column_name"] = _lookup_by_column_no(self._columns, "string")

    def _cells(self, passthrough_columns: Sequence[str] = ()) -> DataFrame:
        values = F.array(*map(quote_identifier, self._columns)).cast("array<double>")
        return self._table.select(
            *passthrough_columns, F.posexplode(values).alias("column_no", "value")
        )

    def _as_figures(
        self, rows: Sequence[Row], statistics: Sequence[str]
    ) -> dict[str, Column]:
        stats_by_column_no = {row.column_no: row.asDict() for row in rows}
        column_stats = [
            stats_by_column_no.get(column_no, {})
            for column_no in range(len(self._columns))
        ]
        return {
            stat: _lookup_by_column_no([stats.get(stat) for stats in column_stats])
            for stat in statistics
        }

    @cached_property
    def _box_figures(self) -> dict[str, Column]:
        hot_groups = HotGroups.find(self._counts, ["column_no"], self._distinct_count)
        cumulative_window = GroupWindow(
            ["column_no"], ["value"], running={"through": "copies"}
        )
        ranked = cumulative_window.apply(self._counts, hot_groups).withColumns(
            rank_range_columns("through")
        )
        max_rank = self._figures["value_count"] - 1
        quartiles = [
            value_at_rank(max_rank * q).alias(name)
            for name, q in _BOX_PLOT_QUANTILES.items()
        ]
        quartile_rows = ranked.groupBy("column_no").agg(*quartiles).collect()
        return self._figures | self._as_figures(
            quartile_rows, list(_BOX_PLOT_QUANTILES)
        )

    def _values(self, stats: Mapping[str, Column]) -> DataFrame:
        return self._counts.withColumns(dict(stats))

    def _totals(self, terms: DataFrame, num_positions: int) -> DataFrame:
        """Sum the terms into a ``total`` per column and 0-based ``position``, filling gaps with zero."""
        zero_terms = terms.sparkSession.range(
            len(self._columns), numPartitions=1
        ).select(
            F.col("id").cast("int").alias("column_no"),
            F.explode(F.sequence(F.lit(0), F.lit(num_positions - 1))).alias("position"),
            F.lit(0).alias("term"),
        )
        return (
            terms.select("column_no", "position", "term")
            .union(zero_terms.where(self._is_charted))
            .groupBy("column_no", "position")
            .agg(F.sum("term").alias("total"))
        )

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count values in equal-width bins from min to max, including empty bins.

        The last bin includes its upper edge. A constant column's range is padded by 0.5 on each side.
        """
        margin = F.expr("if(min_value = max_value, 0.5D, 0D)")
        low = F.col("min_value") - margin
        span = F.col("max_value") + margin - low
        bin_no = F.floor(F.try_divide(bins * (F.col("value") - low), span))
        terms = self._values(self._figures).withColumns(
            {
                "position": F.least(bin_no, F.lit(bins - 1)).cast("int"),
                "term": F.col("copies"),
            }
        )
        counts = self._totals(terms, bins).withColumns(self._figures)
        position = F.col("position")
        return counts.select(
            "column_name",
            position.alias("bin_no"),
            (low + position * span / bins).alias("bin_low"),
            (low + (position + 1) * span / bins).alias("bin_high"),
            F.col("total").alias("value_count"),
        )

    def density_curves(
        self, num_points: int = CURVE_POINTS, bins: int = HISTOGRAM_BINS
    ) -> DataFrame:
        """Compute Gaussian kernel density estimates from min to max, using Scott's bandwidth.

        ``scaled_count`` scales the curve to overlay a histogram with ``bins`` bins. Each value
        contributes only to points within the kernel cutoff. Constant columns have no curve.
        """
        sample_size = F.sum("copies")
        variance = F.try_divide(
            F.expr("sum(copies * pow(value - mean_value, 2))"), sample_size - 1
        )
        scott_bandwidth = (F.sqrt(variance) * F.pow(sample_size, -0.2)).alias(
            "bandwidth"
        )
        bandwidths = (
            self._values(self._figures)
            .groupBy("column_no")
            .agg(scott_bandwidth)
            .collect()
        )
        stats = self._figures | self._as_figures(bandwidths, ["bandwidth"])
        has_variance = "max_value > min_value AND bandwidth > 0"
        low = F.col("min_value")
        high = F.col("max_value")
        bandwidth = F.col("bandwidth")
        step = (high - low) / (num_points - 1)

        offset = F.col("value") - low
        binned = (
            self._values(stats)
            .where(has_variance)
            .groupBy(
                "column_no",
                F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH).alias("cell"),
            )
            .agg(
                (F.sum(offset * F.col("copies")) / sample_size).alias("centre"),
                sample_size.alias("weight"),
            )
        )
        centre = F.col("centre")
        position = F.col("position")
        cutoff = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth
        first_point = F.greatest(F.floor((centre - cutoff) / step), F.lit(0)).cast(
            "int"
        )
        last_point = F.least(
            F.ceil((centre + cutoff) / step), F.lit(num_points - 1)
        ).cast("int")
        kernel = F.exp(F.pow((position * step - centre) / bandwidth, 2) / -2)
        terms = (
            binned.withColumns(stats)
            .withColumn("position", F.explode(F.sequence(first_point, last_point)))
            .withColumn("term", F.col("weight") * kernel)
        )

        curves = self._totals(terms, num_points).withColumns(stats).where(has_variance)
        count_density = F.col("total") / (bandwidth * math.sqrt(2 * math.pi))
        return curves.select(
            "column_name",
            position.alias("point_no"),
            F.when(position == num_points - 1, high)
            .otherwise(low + position * step)
            .alias("x"),
            (count_density / F.col("value_count")).alias("density"),
            (count_density * (high - low) / bins).alias("scaled_count"),
        )

    def box_summary(self, iqr_factor: float = IQR_FACTOR) -> DataFrame:
        """Compute box plot quartiles, whiskers and outlier counts. Whiskers never end inside the box."""
        inlier_value = F.when(
            Fences.of_row(iqr_factor).contain("value"), F.col("value")
        )
        boxes = (
            self._values(self._box_figures)
            .select("column_no", "copies", inlier_value.alias("inside"))
            .groupBy("column_no")
            .agg(
                F.min("inside").alias("lowest"),
                F.max("inside").alias("highest"),
                F.expr("sum(if(inside IS NULL, copies, 0))").alias("flier_count"),
            )
        )
        return boxes.withColumns(self._box_figures).select(
            "column_name",
            F.col("value_count").cast("bigint"),
            "min_value",
            F.least("lowest", "q1").alias("whisker_low"),
            "q1",
            "median_value",
            "q3",
            F.greatest("highest", "q3").alias("whisker_high"),
            "max_value",
            "flier_count",
        )

    def fliers(
        self, passthrough_columns: Sequence[str], iqr_factor: float = IQR_FACTOR
    ) -> DataFrame:
        """Return every value strictly outside the IQR fences, with its record's ``passthrough_columns``."""
        value = F.col("value")
        side = F.when(value < F.col("q1"), "low").otherwise("high")
        return (
            self._cells(passthrough_columns)
            .withColumns(self._box_figures)
            .where(~Fences.of_row(iqr_factor).contain("value"))
            .select(
                *passthrough_columns,
                "column_name",
                value.alias("flier_value"),
                side.alias("side"),
            )
        )
