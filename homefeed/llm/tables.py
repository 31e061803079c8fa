"""Spark helpers shared by the operators, mainly for row keys and resampling.

Operators compute their decisions on narrow tables and join back to the text only once. A ``doc_id``
may be null or duplicated, so rows are keyed by the id plus a hash of the operator's input columns.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.operators.skew import LookupTable
from homefeed.session import temporary_setting
from homefeed.storage.paths import escape_glob

ROW_KEY = ["doc_id", "row_hash"]

# Parquet buffers a whole row group in memory, and by default checks its size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by an empty string, keeping its name."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def row_key_columns(input_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Return the ``ROW_KEY`` expressions: the document id and a hash of ``input_columns``."""
    hash_inputs = [
        expr
        for name in input_columns
        for expr in (F.col(name).cast("string"), F.isnull(name))
    ]
    return [doc_id(), F.xxhash64(*hash_inputs).alias("row_hash")]


def wrap_rows(docs: DataFrame, input_columns: Sequence[str] = ("text",)) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key_columns(input_columns), F.struct("*").alias("row"))


def resample_rows(
    docs: DataFrame, decisions: DataFrame, input_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """For each row key in ``decisions``, replace its ``rows`` input rows with ``copies`` rows.

    Documents without a decision pass through unchanged. When several share a row key, an arbitrary
    one is used as the representative.
    """
    changes = LookupTable(
        decisions.where("copies != rows").select(*ROW_KEY, "rows", "copies"), ROW_KEY
    )
    joined = changes.join(wrap_rows(docs, input_columns), "left").fillna(
        1, ["rows", "copies"]
    )
    if not changes.table.where("rows > 1 AND copies > 0").isEmpty():
        deduplicated = joined.where("rows > 1 AND copies > 0").dropDuplicates(ROW_KEY)
        joined = joined.where("rows = 1").unionByName(deduplicated)
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return joined.select("row", exploded_copies).select("row.*")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size for memory-heavy jobs, as Spark holds several copies of a batch."""
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 7 * 2**20
    )


def write_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write multi-megabyte rows to a new Parquet table and return a DataFrame that reads it."""
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
