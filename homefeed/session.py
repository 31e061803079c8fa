"""Spark session creation, session settings, and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting that affects how work is partitioned, but never the results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = IntSetting("spark.homefeed.maxGroupRows", 500_000)
# A lookup table is broadcast only if its measured, uncompressed size is at most this.
MAX_BROADCAST_BYTES = IntSetting("spark.homefeed.maxBroadcastBytes", 32 * 2**20)
# Export files larger than this are split across multiple tasks.
MAX_SPLIT_BYTES = IntSetting("spark.homefeed.maxPieceBytes", 4 * 2**20)
# CSV exports roll over to a new file after this many rows.
MAX_CSV_FILE_ROWS = IntSetting("spark.homefeed.maxCsvFileRows", 50_000)

# Whole-stage codegen fuses a stage's operators into one generated method. For full property records
# that method is so large that the JIT compiles it slowly, or not at all. Rows with more fields than
# this perform better with per-operator codegen.
_CODEGEN_MAX_FIELDS = ("spark.sql.codegen.maxFields", "30")

# Settings that can only be applied at session startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A job generates more classes than the default cache holds, and needs each of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one user per application, batch jobs and streams can share those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "homefeed", settings: dict | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and cluster sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return tune_for_wide_rows(
        builder.config(map=_STARTUP_CONFIG | (settings or {})).getOrCreate()
    )


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Lower ``spark.sql.codegen.maxFields`` for the session, unless it has a value of its own."""
    name, value = _CODEGEN_MAX_FIELDS
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_named_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, so small jobs use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run unnamed jobs with :func:`run_named_concurrently` and return results in input order."""
    return list(
        run_named_concurrently(
            spark, {str(index): job for index, job in enumerate(jobs)}
        ).values()
    )
