"""Small synthetic corpora and assertion helpers for the LLM tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_query_plan

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_hash",
    "rows",
    "copies",
    "start",
    "size",
    "position",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return table(spark, "doc_id long, text string, lang string, source string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  WORDS"),
    (6, "Éé ß İ 漢字 🙂 a b \x00 x y, it's 3.14"),
    (7, generate_text(7, 60_000)),
    (8, "x" * 50_000),
    (9, generate_text(9, 40)),
    (9, generate_text(9, 40)),
    (9, generate_text(10, 40)),
    (None, generate_text(11, 40)),
    (None, None),
    (-(2**63), generate_text(12, 40)),
    (2**63 - 1, generate_text(9, 40)),
]


def assert_native_plan(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def assert_matches_query(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )
