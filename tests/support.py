"""Shared test helpers for comparing results and building small feeds."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from homefeed.schema import FEED_TYPES, RECORD_TYPES

TABLES = ("listing_feed", "sold_feed", "sold_delta", "export_files", "weekly_rates")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}
FEED_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[dtype]) for name, dtype in FEED_TYPES.items()
)

# Synthetic record that passes every cleaning rule for both sales and listings.
VALID_RECORD = {
    "source_file": "2024/Export202403.csv",
    "export_month": date(2024, 3, 1),
    "property_type": "Residential",
    "property_sub_type": "Condominium",
    "county_or_parish": "North",
    "mls_area_major": "1 - Bay",
    "list_office_name": "Acme",
    "buyer_office_name": "Best",
    "city": "Alder",
    "state_or_province": "CA",
    "postal_code": "90001",
    "latitude": 34.0,
    "longitude": -118.0,
    "list_price": 500_000.0,
    "original_list_price": 520_000.0,
    "close_price": 490_000.0,
    "living_area": 1_000.0,
    "days_on_market": 10.0,
    "bedrooms_total": 2.0,
    "bathrooms_total_integer": 1.0,
    "listing_contract_date": "2024-01-10",
    "purchase_contract_date": "2024-02-01",
    "close_date": "2024-03-01",
    "mls_status": "Closed",
}


def make_feed_table(overrides: Iterable[Mapping]) -> pa.Table:
    """Build a feed with one valid record per override, in order, with unique keys by default."""
    records = [
        {"feed_pos": pos, "listing_key": f"key{pos}", **VALID_RECORD, **override}
        for pos, override in enumerate(overrides)
    ]
    return pa.Table.from_pylist(records, FEED_ARROW_SCHEMA)


def feed(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(make_feed_table(overrides))


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def write_data_folder(root: Path, files: Mapping[str, bytes]) -> str:
    """Write a data folder containing the given export files and a single weekly rate."""
    root.mkdir(exist_ok=True)
    archive = {"file_path": list(files), "file_bytes": list(files.values())}
    weekly_rates = {"observation_date": [date(2024, 3, 7)], "rate_30yr_fixed": [6.0]}
    pq.write_table(pa.table(archive), root / "export_files.parquet")
    pq.write_table(pa.table(weekly_rates), root / "weekly_rates.parquet")
    return str(root)


def make_export_file(*overrides: Mapping) -> bytes:
    """Build a CSV export with one valid record per override, with unique keys by default."""
    base = {name: VALID_RECORD.get(name) for name in RECORD_TYPES}
    records = [
        base | {"listing_key": f"key{i}", **override}
        for i, override in enumerate(overrides)
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list({name: None for record in records for name in record})
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode("ISO-8859-1")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the DataFrame with an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read CSV part files with the csv module, as a non-Spark consumer would."""
    records = []
    for path in sorted(folder.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [f"{cell:.6e}" for cell in row if isinstance(cell, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(c is not None, c) for c in r]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        )
        assert matches, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _normalize_durations(table: pa.Table) -> pa.Table:
    """Convert DuckDB intervals (days and nanoseconds) to microsecond durations to match Spark."""
    for index, field in enumerate(table.schema):
        if pa.types.is_interval(field.type):
            intervals = table[index].to_pylist()
            durations = [
                x and timedelta(x.days, microseconds=x.nanoseconds // 1000)
                for x in intervals
            ]
            table = table.set_column(
                index, field.name, pa.array(durations, pa.duration("us"))
            )
    return table


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the query's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = _normalize_durations(connection.sql(query).to_arrow_table())
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


@contextmanager
def override_settings(spark: SparkSession, **numbers: int) -> Iterator[None]:
    """Set ``spark.homefeed.*`` settings for the length of the block."""
    for name, value in numbers.items():
        spark.conf.set(f"spark.homefeed.{name}", value)
    try:
        yield
    finally:
        for name in numbers:
            spark.conf.unset(f"spark.homefeed.{name}")
