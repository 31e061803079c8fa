"""Handling of extra columns: those present in export files but not declared in the schema.

Their number is unbounded, and most appear in only a few files. Their non-empty values are therefore
stored as strings in a single map column, ``extra_cells``, whose metadata lists their names and
types. This keeps intermediate schemas narrow; they are expanded into typed columns only on publish.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import explode_rows, column
from homefeed.operators.columns import drop_suffix_columns
from homefeed.operators.parsing import infer_cell_types
from homefeed.schema import EXTRA_CELLS, column_names, record_columns


def get_extra_types(df: DataFrame) -> dict[str, str]:
    """Return the data type of each extra column, keyed by header name."""
    has_extras = EXTRA_CELLS in df.columns
    metadata = df.schema[EXTRA_CELLS].metadata if has_extras else {}
    return dict(zip(metadata.get("names", ()), metadata.get("types", ())))


def with_extra_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Record the extra columns and their types in metadata. Unlisted map entries are ignored."""
    if EXTRA_CELLS not in df.columns:
        return df
    return df.withMetadata(
        EXTRA_CELLS, {"names": list(types), "types": list(types.values())}
    )


def extra_cells(df: DataFrame) -> DataFrame:
    """Explode the extras map into one (``column_name``, ``cell``) row per non-empty value."""
    return df.select(F.explode(EXTRA_CELLS).alias("column_name", "cell"))


def with_inferred_types(df: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type for each extra column. ``names`` without values default to double."""
    inferred = infer_cell_types(extra_cells(df)).select("column_name", "inferred_type")
    types = dict.fromkeys(names, "double") | dict(sorted(inferred.collect()))
    return with_extra_types(df, types)


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the named columns, whether declared or extra."""
    to_drop = set(names)
    remaining_types = {
        name: dtype
        for name, dtype in get_extra_types(df).items()
        if name not in to_drop
    }
    return with_extra_types(
        df.drop(*to_drop.intersection(record_columns(df))), remaining_types
    )


def drop_duplicate_headers(df: DataFrame) -> DataFrame:
    """Drop the second copy of each duplicated header, whether a top-level or an extra column."""
    return drop_columns(
        drop_suffix_columns(df), [n for n in get_extra_types(df) if n.endswith(".1")]
    )


def expand_extra_columns(df: DataFrame) -> DataFrame:
    """Expand the extras map into typed columns, each with its original ``header`` in metadata.

    A column added by a job takes precedence over an extra column of the same name.
    """
    existing_names = set(record_columns(df))
    types = {
        name: dtype
        for name, dtype in get_extra_types(df).items()
        if name not in existing_names
    }
    extra_cols = [
        F.col(EXTRA_CELLS)[header]
        .cast(types[header])
        .alias(name, metadata={"header": header})
        for header, name in column_names(types, beside=existing_names).items()
    ]
    return df.select("*", *extra_cols).drop(EXTRA_CELLS)


def describe_extra_columns(expanded_df: DataFrame) -> DataFrame:
    """Profile each column added by :func:`expand_extra_columns`: type, counts, min and max."""
    fields = [field for field in expanded_df.schema if "header" in field.metadata]
    null_values = {
        "text": F.lit(None).cast("string"),
        "number": F.lit(None).cast("double"),
    }
    rows = [
        {
            "column_name": null_values["text"],
            "data_type": null_values["text"],
            **null_values,
        }
    ]
    for field in fields:
        dtype = field.dataType.simpleString()
        value = column(field.name)
        typed_value = (
            {"number": value} if dtype == "double" else {"text": value.cast("string")}
        )
        labels = {
            "column_name": F.lit(field.metadata["header"]),
            "data_type": F.lit(dtype),
        }
        rows.append(labels | null_values | typed_value)
    # Append an all-null row so that the columns of an empty table are still reported.
    null_row = expanded_df.sparkSession.range(1, numPartitions=1).select()
    unpivoted = expanded_df.unionByName(null_row, allowMissingColumns=True).select(
        explode_rows(rows)
    )
    value_counts = (
        unpivoted.dropna(subset="column_name").groupBy(*unpivoted.columns).count()
    )
    is_present = F.isnotnull("text") | F.isnotnull("number")
    return value_counts.groupBy("column_name", "data_type").agg(
        F.sum(F.when(is_present, F.col("count")).otherwise(0)).alias("present_count"),
        F.count_if(is_present).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
