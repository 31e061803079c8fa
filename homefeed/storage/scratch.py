"""Intermediate tables materialized in the cluster's shared folder.

A job that reads a result more than once stages it here first. Staging truncates the lineage,
survives executor loss, and enables column pruning on later reads.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.expressions import alias_columns
from homefeed.storage.paths import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _create_local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="homefeed-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.startswith("local"):
        return _create_local_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = TemporaryFolder(spark, shared_folder)
        folder.remove_on_exit()
        _application_folders[shared_folder] = folder
    return _application_folders[shared_folder]


@contextmanager
def _use_staging_folder(folder: TemporaryFolder | None) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this block on exit, so long-running streams don't accumulate them.

    Tables staged outside a scope are kept until the application exits.
    """
    folder = TemporaryFolder(spark, _get_application_folder(spark).uri)
    try:
        with _use_staging_folder(folder):
            yield
    finally:
        folder.remove()


class IterationScratch:
    """Scratch space for a loop whose iterations read only the previous iteration's tables."""

    def __init__(self, spark: SparkSession, outer_folder: TemporaryFolder | None):
        self._spark = spark
        self._outer = outer_folder
        self._parent = _scope_folder.get()
        self._folders: list[TemporaryFolder] = []
        self.begin()

    def begin(self) -> None:
        """Start a new iteration and delete the tables staged two iterations ago."""
        self._folders.append(TemporaryFolder(self._spark, self._parent.uri))
        _scope_folder.set(self._folders[-1])
        if len(self._folders) > 2:
            self._folders.pop(0).remove()

    def lasting(self) -> AbstractContextManager[None]:
        """Return a context that stages tables in the outer scope, so they outlive the loop."""
        return _use_staging_folder(self._outer)


@contextmanager
def iteration_scratch_scope(spark: SparkSession) -> Iterator[IterationScratch]:
    """Open a :func:`scratch_scope` for a loop, retaining at most two iterations at a time."""
    outer_folder = _scope_folder.get()
    with scratch_scope(spark):
        yield IterationScratch(spark, outer_folder)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the current scope's folder, or else the application's folder."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.uri}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def stage_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage ``df`` and compute global aggregates in the same pass.

    The metrics are observed in the write tasks, which Spark counts once even if they are retried.
    """
    observation = Observation()
    staged_df = stage(df.observe(observation, *alias_columns(aggregates)))
    return staged_df, observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with its row count."""
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    return staged_df, metrics["rows"]
