"""Read the weekly mortgage rate series from a staged two-column CSV file."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.cells import try_cast_text
from homefeed.schema import RATE
from homefeed.storage.paths import escape_glob
from homefeed.storage.scratch import stage_with_count

log = logging.getLogger(__name__)


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read dates and rates by column position, ignoring the header names.

    Non-numeric rates, such as the ``.`` for a week with no quoted rate, become null. An invalid
    date or a wrong column count fails the job, since the file is then not a rate series.
    """
    rates_df = spark.read.schema(f"observation_date date, {RATE} string").csv(
        escape_glob(path), header=True, mode="FAILFAST"
    )
    return rates_df.withColumn(RATE, try_cast_text(F.col(RATE), "double"))


def try_read_rate_series(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Eagerly read the rate series, or return ``None`` if there is no path or no data.

    A missing or unreadable file logs a warning and also returns ``None``.
    """
    if path is None:
        return None
    try:
        rates_df, week_count = stage_with_count(read_rate_series(spark, path))
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "could not read the rate file %s: %s", path, str(error).splitlines()[0]
        )
        return None
    return rates_df if week_count else None
