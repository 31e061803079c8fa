"""Grouped and whole-table statistics, with exact medians and quantiles at any size.

Rows are counted first. Only groups within ``spark.homefeed.maxGroupRows`` are sorted in a single
task; see :mod:`homefeed.operators.quantiles` for how larger groups are handled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import quote_identifier
from homefeed.operators.columns import union_by_name
from homefeed.operators.quantiles import (
    Quantile,
    quantiles_by_histogram,
    quantiles_by_sorting,
)
from homefeed.operators.skew import HotGroups, stage_with_hot_groups
from homefeed.session import MAX_GROUP_ROWS


@dataclass(frozen=True)
class Aggregate:
    """A built-in aggregate of a column, such as ``Aggregate(F.max, "list_price")``, or of rows."""

    function: Callable[[str], Column]
    column: str | None


Measure = Aggregate | Quantile


def median(column: str) -> Quantile:
    """The exact median; for an even number of values, the mean of the middle two."""
    return Quantile(column, 0.5)


def mean(column: str) -> Aggregate:
    """The mean of the non-null values."""
    return Aggregate(F.avg, column)


def total(column: str) -> Aggregate:
    """The sum of the non-null values."""
    return Aggregate(F.sum, column)


def count(column: str | None = None) -> Aggregate:
    """The number of non-null values, or the row count if no column is given."""
    return Aggregate(F.count, column)


def count_true(column: str) -> Aggregate:
    """The number of rows in which a boolean column is true."""
    return Aggregate(F.count_if, column)


def get_input_columns(
    keys: Sequence[str], measures: Mapping[str, Measure]
) -> list[str]:
    """Return the distinct key and measure columns that a summary reads, quoted for ``select``."""
    measure_cols = [measure.column for measure in measures.values() if measure.column]
    return [quote_identifier(name) for name in dict.fromkeys([*keys, *measure_cols])]


def _split_measures(
    measures: Mapping[str, Measure],
) -> tuple[list[Column], dict[str, Quantile]]:
    aggregates, quantiles = [], {}
    for name, measure in measures.items():
        if isinstance(measure, Quantile):
            quantiles[name] = measure
        else:
            argument = quote_identifier(measure.column) if measure.column else "*"
            aggregates.append(measure.function(argument).alias(name))
    return aggregates, quantiles


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Return one row per group with the named measures. Null keys are grouped like any other value.

    For quantiles, the required columns are staged and checked for hot groups, unless ``df`` is
    already materialized and its ``hot_groups`` are passed in.
    """
    aggregates, quantiles = _split_measures(measures)
    if not quantiles:
        return df.groupBy(*keys).agg(*aggregates)
    if hot_groups is None:
        df, hot_groups = stage_with_hot_groups(
            df.select(get_input_columns(keys, measures)), keys
        )

    summary_df = quantiles_by_sorting(
        hot_groups.ordinary_rows(df), keys, quantiles, aggregates
    )
    if hot_groups:
        hot_summary_df = _summarize_large_groups(
            hot_groups.hot_rows(df), keys, quantiles, aggregates
        )
        summary_df = summary_df.unionByName(hot_summary_df)
    return summary_df.select(*keys, *map(quote_identifier, measures))


def summarize_table(
    df: DataFrame, measures: Mapping[str, Measure], row_count: int | None = None
) -> DataFrame:
    """Return one row with the named measures of a materialized table, which may be read repeatedly.

    Pass ``row_count``, or any upper bound on it, to avoid counting the rows.
    """
    aggregates, quantiles = _split_measures(measures)
    if not quantiles:
        return df.agg(*aggregates)
    if row_count is None:
        row_count = df.count()
    fits_one_task = row_count <= MAX_GROUP_ROWS.get(df.sparkSession)
    summarize_fn = quantiles_by_sorting if fits_one_task else _summarize_large_groups
    return summarize_fn(df, [], quantiles, aggregates).select(
        *map(quote_identifier, measures)
    )


def summarize_subsets(
    df: DataFrame,
    subsets: Sequence[tuple[Column, Mapping[str, Measure]]],
    row_count: int | None = None,
) -> list[dict]:
    """Compute each subset's measures over the rows matching its condition, as one dict per subset.

    Every measure must specify a column. All subsets share each pass over the table.
    """
    masked_cols, measures = {}, {}
    for index, (condition, subset_measures) in enumerate(subsets):
        for name, measure in subset_measures.items():
            masked_name = f"_{index}_{measure.column}"
            masked_cols[masked_name] = F.when(
                condition, F.col(quote_identifier(measure.column))
            )
            measures[f"{index}_{name}"] = replace(measure, column=masked_name)
    if not measures:
        return [{} for _ in subsets]
    (row,) = summarize_table(df.withColumns(masked_cols), measures, row_count).collect()
    return [
        {name: row[f"{i}_{name}"] for name in names}
        for i, (_, names) in enumerate(subsets)
    ]


def _summarize_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column],
) -> DataFrame:
    # Counting rows ensures an output row even for groups that have no values to rank.
    aggregates_df = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *aggregates).drop("_rows")
    )
    combined_df = union_by_name(
        [aggregates_df, quantiles_by_histogram(rows, keys, quantiles)]
    )
    merge_exprs = [
        F.max(quote_identifier(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*merge_exprs)
