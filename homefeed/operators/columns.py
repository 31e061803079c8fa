"""Select, validate and align columns for feeds with month-to-month schema drift."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import quote_identifier


class MissingColumnError(ValueError):
    """Raised when a required column is missing from the input."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with :class:`MissingColumnError` if any required column is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnError(
            f"the data lacks the needed column(s) {', '.join(missing)}"
        )


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist in ``df``, deduplicated and in the order given."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in available]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping any that are missing from ``df``."""
    return df.select(*map(quote_identifier, existing_columns(df, names)))


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using an ``old: new`` mapping."""
    return (
        df.withColumnsRenamed(dict(names))
        if isinstance(names, Mapping)
        else df.toDF(*names)
    )


def add_absent_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given types."""
    available = set(df.columns)
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in available
    }
    return df.withColumns(missing) if missing else df


def drop_suffix_columns(df: DataFrame, suffix: str = ".1") -> DataFrame:
    """Drop duplicate-header columns, identified by ``suffix`` regardless of their contents."""
    return df.drop(*(name for name in df.columns if name.endswith(suffix)))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    null = F.lit(None)
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: F.nanvl(quote_identifier(name), null) for name in float_columns}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per feed, adding the feed name as a leading ``feed`` column."""
    return union_by_name(
        df.drop("feed").select(F.lit(feed).alias("feed"), "*")
        for feed, df in feeds.items()
    )
