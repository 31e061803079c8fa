"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators.columns import nan_as_null
from homefeed.schema import LISTING, SOLD
from homefeed.storage.paths import Location, escape_glob


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, keep_nan: bool = False
) -> DataFrame:
    """Read a table and convert NaN to null, as the cleaning rules expect.

    Set ``keep_nan`` for jobs that pass values through unchanged.
    """
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    return df if keep_nan else nan_as_null(df)


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, *, keep_nan: bool = False
) -> DataFrame:
    """Read the merged exports of the ``sold`` or ``listing`` feed."""
    return read_table(spark, data_dir, f"{feed}_feed", keep_nan=keep_nan)


def read_feeds(
    spark: SparkSession, data_dir: str, *, keep_nan: bool = False
) -> dict[str, DataFrame]:
    """Read both feeds, keyed by feed name."""
    return {
        feed: read_feed(spark, data_dir, feed, keep_nan=keep_nan)
        for feed in (SOLD, LISTING)
    }
