"""Outlier detection using the interquartile range (IQR) rule.

Fences are fitted and applied in separate passes, so inputs should be materialized tables.
``row_count`` has the same meaning as in :func:`homefeed.operators.summaries.summarize_table`.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import (
    all_of,
    explode_rows,
    column,
    double_lit,
    quote_identifier,
)
from homefeed.operators.filters import no_flags_set
from homefeed.operators.quantiles import Quantile
from homefeed.operators.summaries import count, count_true, median, summarize_table

# Distance from each quartile to its fence, as a multiple of the IQR.
IQR_FACTOR = 1.5

# Maps each column checked for outliers to its flag column.
OUTLIER_FLAGS = {
    "close_price": "closeprice_outlier_flag",
    "living_area": "livingarea_outlier_flag",
    "days_on_market": "dom_outlier_flag",
}
OUTLIER_COLUMNS = tuple(OUTLIER_FLAGS)


class Fences:
    """Lower and upper IQR fences, derived from literal or per-row quartiles."""

    def __init__(self, q1: Column, q3: Column, factor: float = IQR_FACTOR):
        margin = factor * (q3 - q1)
        self.q1, self.q3 = q1, q3
        self.lower, self.upper = q1 - margin, q3 + margin

    @classmethod
    def of_row(cls, factor: float = IQR_FACTOR) -> "Fences":
        """Create fences from each row's ``q1`` and ``q3`` columns."""
        return cls(F.col("q1"), F.col("q3"), factor)

    def contain(self, name: str) -> Column:
        """Return whether the column's value is within the fences (inclusive); null if missing."""
        return column(name).between(self.lower, self.upper)

    def as_columns(self) -> dict[str, Column]:
        """Return the quartiles and fences, keyed by report column name."""
        return {
            "q1": self.q1,
            "q3": self.q3,
            "lower_fence": self.lower,
            "upper_fence": self.upper,
        }


def quartile_measures(name: str) -> dict[str, Quantile]:
    """Return the ``q1`` and ``q3`` measures for a column."""
    return {"q1": Quantile(name, 0.25), "q3": Quantile(name, 0.75)}


def fence_measures(columns: Collection[str]) -> dict[str, Quantile]:
    """Return the quartile measures required by :func:`fences_from_quartiles`."""
    return {
        f"{q}_{name}": measure
        for name in columns
        for q, measure in quartile_measures(name).items()
    }


def fences_from_quartiles(
    quartiles: Mapping[str, float], columns: Collection[str], factor: float = IQR_FACTOR
) -> dict[str, Fences]:
    """Build each column's fences from the computed values of :func:`fence_measures`."""
    return {
        name: Fences(
            double_lit(quartiles[f"q1_{name}"]),
            double_lit(quartiles[f"q3_{name}"]),
            factor,
        )
        for name in columns
    }


def compute_iqr_fences(
    table: DataFrame,
    columns: Collection[str] = OUTLIER_COLUMNS,
    factor: float = IQR_FACTOR,
    row_count: int | None = None,
) -> dict[str, Fences]:
    """Compute each column's fences from exact quartiles, all fitted on the same rows."""
    if not columns:
        return {}
    (quartiles,) = summarize_table(table, fence_measures(columns), row_count).collect()
    return fences_from_quartiles(quartiles.asDict(), columns, factor)


def compute_approx_fences(
    table: DataFrame,
    columns: Collection[str] = OUTLIER_COLUMNS,
    factor: float = IQR_FACTOR,
    accuracy: int = 2_000,
) -> dict[str, Fences]:
    """Compute approximate fences in one pass, with relative rank error at most ``1 / accuracy``."""
    quartile_exprs = [
        F.percentile_approx(quote_identifier(name), [0.25, 0.75], accuracy)
        for name in columns
    ]
    (quartiles,) = table.agg(*quartile_exprs).collect()
    fences = {}
    for name, estimates in zip(columns, quartiles):
        q1, q3 = estimates or (None, None)
        fences[name] = Fences(double_lit(q1), double_lit(q3), factor)
    return fences


def is_within_fences(fences: Mapping[str, Fences]) -> Column:
    """Match rows where every checked column is non-null and within its fences."""
    return all_of(fences[name].contain(name) for name in fences)


def outlier_flag_name(name: str) -> str:
    """Return the name of a column's outlier flag."""
    return OUTLIER_FLAGS.get(name, f"{name}_outlier_flag")


def flag_outliers(
    df: DataFrame, fences: Mapping[str, Fences], null_is_outlier: bool = True
) -> DataFrame:
    """Add an outlier flag per column. By default nulls are flagged, including unsold listings."""
    flag_if_null = F.lit(null_is_outlier)
    return df.withColumns(
        {
            outlier_flag_name(name): F.coalesce(
                ~fences[name].contain(name), flag_if_null
            )
            for name in fences
        }
    )


def has_no_outlier_flags(columns: Collection[str] = OUTLIER_COLUMNS) -> Column:
    """Match rows where none of the columns' outlier flags is set."""
    return no_flags_set(map(outlier_flag_name, columns))


def remove_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Keep only the rows within all fences, without adding flag columns."""
    return df.where(is_within_fences(fences))


def build_fence_report(table: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Report each column's fences, non-null count and outlier count."""
    count_exprs, rows = [], []
    for i, name in enumerate(fences):
        count_exprs.append(F.count(quote_identifier(name)).alias(f"values_{i}"))
        count_exprs.append(
            F.count_if(~fences[name].contain(name)).alias(f"outside_{i}")
        )
        rows.append(
            {
                "column_name": F.lit(name),
                "value_count": f"values_{i}",
                **fences[name].as_columns(),
                "flagged_count": f"outside_{i}",
            }
        )
    return table.agg(*count_exprs).select(explode_rows(rows))


def outlier_impact(
    flagged: DataFrame, fences: Mapping[str, Fences], row_count: int | None = None
) -> DataFrame:
    """Report each column's fences, with counts and medians before and after outlier removal."""
    is_inlier = has_no_outlier_flags(fences)
    helper_cols = {"_is_kept": is_inlier}
    measures = {"full_count": count(), "kept_count": count_true("_is_kept")}
    rows = []
    for i, name in enumerate(fences):
        helper_cols[f"_kept_{i}"] = F.when(is_inlier, column(name))
        measures[f"flagged_{i}"] = count_true(outlier_flag_name(name))
        measures[f"before_{i}"] = median(name)
        measures[f"after_{i}"] = median(f"_kept_{i}")
        rows.append(
            {
                "column_name": F.lit(name),
                **fences[name].as_columns(),
                "flagged_count": f"flagged_{i}",
                "full_count": "full_count",
                "kept_count": "kept_count",
                "removed_count": F.expr("full_count - kept_count"),
                "median_before": f"before_{i}",
                "median_after": f"after_{i}",
            }
        )
    return summarize_table(
        flagged.withColumns(helper_cols), measures, row_count
    ).select(explode_rows(rows))
