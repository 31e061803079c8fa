"""Parse and cast string columns, infer column types, and flag invalid values."""

from collections.abc import Collection, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.cells import try_cast_text, is_boolean, is_number
from homefeed.functions.dates import DATE_FORMATS, parse_timestamp, is_unparseable_date
from homefeed.functions.expressions import column, quote_identifier
from homefeed.schema import (
    DATE_COLUMNS,
    EXTRA_CELLS,
    LISTING_KEY,
    RECORD_TYPES,
    record_columns,
    record_order,
)

# Numeric-looking identifiers that would lose their leading zeros if cast to numbers.
ALWAYS_STRING_COLUMNS = (LISTING_KEY, "postal_code")

_INVALID_CELL_TYPE = "struct<column_name: string, expected: string, cell_text: string>"


class DateParseError(ValueError):
    """Raised when a date cannot be parsed and the job is configured to fail on invalid dates."""


def _string_columns(df: DataFrame, names: Collection[str]) -> list[str]:
    types = dict(df.dtypes)
    return [name for name in names if types.get(name) == "string"]


@cache
def _parse_date_column(
    name: str, data_type: str, strict: bool, forms: tuple[str, ...]
) -> Column:
    raw_value = column(name)
    if data_type != "string":
        return raw_value.cast("timestamp_ntz")
    timestamp = parse_timestamp(raw_value, forms)
    if not strict:
        return timestamp
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable date in {name}: "), raw_value)
    )
    return F.when(raw_value.isNotNull(), F.coalesce(timestamp, parse_error))


@cache
def _cast_column(name: str, data_type: str) -> Column:
    return try_cast_text(column(name), data_type)


def parse_dates(
    df: DataFrame,
    columns: Sequence[str] = DATE_COLUMNS,
    strict: bool = False,
    forms: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Convert date columns to ``timestamp_ntz``, skipping any that are missing from ``df``.

    Unparseable strings become null or, if ``strict``, raise an error when they are evaluated.
    """
    date_dtypes = [
        (name, data_type) for name, data_type in df.dtypes if name in columns
    ]
    return df.withColumns(
        {
            name: _parse_date_column(name, dtype, strict, tuple(forms))
            for name, dtype in date_dtypes
        }
    )


def parse_dates_with_error_count(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Apply :func:`parse_dates` and add each row's parse failure count as ``unreadable_count``."""
    non_null_flags = [
        F.isnotnull(quote_identifier(name)).cast("int")
        for name in _string_columns(df, columns)
    ]
    non_null_count = sum(non_null_flags, F.lit(0))
    parsed_df = parse_dates(df.withColumn("_texts", non_null_count), columns)
    return parsed_df.withColumn(
        "unreadable_count", F.col("_texts") - non_null_count
    ).drop("_texts")


def with_invalid_cells(
    df: DataFrame,
    types: Mapping[str, str] = RECORD_TYPES,
    forms: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Add ``unreadable``, an array of cells that are invalid for their date, number or boolean type.

    Each entry holds the ``column_name``, the ``expected`` type and the raw ``cell_text``.
    """
    checks = {}
    for name in _string_columns(df, DATE_COLUMNS):
        checks[name] = "date", is_unparseable_date(column(name), forms)
    for name in _string_columns(df, types):
        if types[name] == "double":
            checks[name] = "number", ~is_number(column(name))
        elif types[name] == "boolean":
            checks[name] = "boolean", ~is_boolean(column(name))
    entries = [
        F.when(
            is_invalid, F.struct(F.lit(name), F.lit(expected), quote_identifier(name))
        )
        for name, (expected, is_invalid) in checks.items()
    ]
    invalid_cells = F.array(
        *(entry.cast(_INVALID_CELL_TYPE) for entry in entries or [F.lit(None)])
    )
    return df.withColumn("unreadable", F.array_compact(invalid_cells))


def with_invalid_dates(df: DataFrame, forms: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Apply :func:`with_invalid_cells` to the date columns only."""
    return with_invalid_cells(df, types={}, forms=forms)


def require_valid_dates(df: DataFrame, forms: Sequence[str] = DATE_FORMATS) -> None:
    """Fail fast if a materialized table has unparseable dates, reporting the oldest such record."""
    invalid_df = with_invalid_dates(df, forms).where(F.size("unreadable") > 0)
    lineage_df = invalid_df.drop(*record_columns(df), EXTRA_CELLS)
    if first_invalid := lineage_df.orderBy(*record_order(df)).first():
        lineage = first_invalid.asDict()
        cell = lineage.pop("unreadable")[0]
        raise DateParseError(f"{cell.column_name} is {cell.cell_text!r} in {lineage}")


def cast_columns(df: DataFrame, types: Mapping[str, str] = RECORD_TYPES) -> DataFrame:
    """Cast string columns to their declared types. Invalid values become null.

    A duplicate header such as ``list_price.1`` inherits the type of its base column unless it has
    its own. Columns without a declared type remain strings.
    """
    casts = {}
    for name in _string_columns(df, record_columns(df)):
        base_name, _, suffix = name.rpartition(".")
        data_type = types.get(name) or (
            types.get(base_name) if suffix.isdigit() else None
        )
        if data_type not in (None, "string"):
            casts[name] = _cast_column(name, data_type)
    return df.withColumns(casts)


def infer_column_types(
    df: DataFrame, always_string: Sequence[str] = ALWAYS_STRING_COLUMNS
) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, in a single pass."""
    names = _string_columns(df, record_columns(df))
    cells_df = df.select(
        F.posexplode(F.array(*map(quote_identifier, names))).alias("column_no", "cell")
    )
    # Add one null cell per column so that every column is reported even if the table is empty.
    null_cells_df = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    column_name = F.get(F.lit(names), "column_no").alias("column_name")
    return infer_cell_types(
        cells_df.union(null_cells_df).select(column_name, "cell"), always_string
    )


def infer_cell_types(
    cells_df: DataFrame, always_string: Sequence[str] = ALWAYS_STRING_COLUMNS
) -> DataFrame:
    """Like :func:`infer_column_types`, for long-format rows of ``column_name`` and ``cell``."""
    cell = F.col("cell")
    counts_df = cells_df.groupBy("column_name").agg(
        F.count(cell).alias("present_count"),
        F.count_if(is_number(cell)).alias("number_count"),
        F.count_if(is_boolean(cell)).alias("boolean_count"),
    )
    inferred_type = (
        F.when(F.col("column_name").isin(list(always_string)), "string")
        .when(F.col("number_count") == F.col("present_count"), "double")
        .when(F.col("boolean_count") == F.col("present_count"), "boolean")
        .otherwise("string")
    )
    return counts_df.select(
        "column_name",
        inferred_type.alias("inferred_type"),
        "present_count",
        "number_count",
        "boolean_count",
    )
