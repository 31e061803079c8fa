"""Tests for session configuration, concurrent jobs and task retries."""

from threading import Barrier

import pytest
from pyspark import TaskContext

from homefeed.session import (
    run_named_concurrently,
    temporary_setting,
    tune_for_wide_rows,
)
from homefeed.sources.tables import read_table
from homefeed.storage.outputs import write_csv
from homefeed.storage.scratch import stage_with_count
from homefeed.storage.store import TableStore
from tests.support import read_csv_records, values

MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"


def test_tuning_preserves_explicit_session_config(spark):
    session = spark.newSession()
    assert tune_for_wide_rows(session).conf.get(MAX_FIELDS_KEY) == "30"
    session.conf.set(MAX_FIELDS_KEY, "100")
    assert tune_for_wide_rows(session).conf.get(MAX_FIELDS_KEY) == "100"


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, data_dir, "sold_feed")
    assert session.conf.getAll == original_conf


def test_temporary_setting_is_reverted_on_error(spark):
    with pytest.raises(InterruptedError), temporary_setting(
        spark, "spark.homefeed.probe", 1
    ):
        raise InterruptedError
    assert spark.conf.get("spark.homefeed.probe", None) is None


def test_jobs_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_job_group():
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_named_concurrently(
            spark, {"first": get_job_group, "second": get_job_group}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"first": "nightly", "second": "nightly"}


@pytest.fixture
def lost_once(spark):
    """Return a 100-row DataFrame whose tasks fail on their first attempt, after emitting their rows."""

    def emit_and_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return spark.range(100, numPartitions=2).mapInArrow(
        emit_and_fail_first_attempt, "id bigint"
    )


def test_task_retry_does_not_duplicate_staged_rows_or_count(lost_once):
    staged_df, row_count = stage_with_count(lost_once)
    assert row_count == 100
    assert values(staged_df, "id") == list(range(100))


def test_task_retry_does_not_duplicate_output_rows(spark, lost_once, tmp_path):
    write_csv(lost_once, str(tmp_path / "export"))
    assert sorted(
        int(row["id"]) for row in read_csv_records(tmp_path / "export")
    ) == list(range(100))
    store = TableStore(spark, str(tmp_path / "store"))
    assert values(store.append("numbers", lost_once), "id") == list(range(100))
    assert store.part_sizes("numbers") == {None: [100]}
