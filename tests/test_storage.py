"""Tests for output writers, scratch tables and the table store."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homefeed.session import run_concurrently
from homefeed.storage.outputs import read_csv, write_csv, write_table
from homefeed.storage.paths import Location
from homefeed.storage.scratch import (
    iteration_scratch_scope,
    scratch_scope,
    get_shared_folder,
    stage,
)
from homefeed.storage.store import TableStore
from tests.support import read_csv_records, collect_sorted_rows, values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "if(id = 7, raise_error('made up for the test'), id) AS id"
    )


def exists(staged):
    return Path(staged.inputFiles()[0].removeprefix("file://")).exists()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    rng = random.Random(9)
    texts = [
        "NA",
        " lead",
        "trail ",
        "007",
        "#x",
        '"',
        "a\r",
        "\r\n",
        "\\",
        "x" * 100_000,
    ]
    texts += [
        "".join(rng.choices('a ,"\\\n\rñ\t😀', k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        pa.table({"first": texts, "id": range(len(texts)), "last": texts})
    )
    write_csv(df, str(tmp_path / "out [1]"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out [1]"), df.schema)
    ) == collect_sorted_rows(df)
    csv_records = sorted(
        read_csv_records(tmp_path / "out [1]"), key=lambda r: int(r["id"])
    )
    assert [(r["first"], r["last"]) for r in csv_records] == list(zip(texts, texts))


def test_csv_export_splits_large_partition_for_parallel_reads(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "id", "concat('a,\\n', id) AS remarks"
    )
    write_csv(df, str(tmp_path / "out"))
    loaded_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert (
        max(values(loaded_df.groupBy(F.input_file_name()).count(), "count")) == 50_000
    )
    assert loaded_df.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(loaded_df.collect()) == df.collect()
    assert [int(record["id"]) for record in read_csv_records(tmp_path / "out")] == list(
        range(120_000)
    )


def test_csv_values_are_formatted_for_dashboard_tools(spark, tmp_path):
    df = spark.sql(
        "SELECT 1.2E7 AS big, double('NaN') AS nan, '' AS blank, DATE '2024-03-01' AS day,"
        " TIMESTAMP_NTZ '2024-03-10 02:30:00' AS moment,"
        " INTERVAL '7 06:00:00' DAY TO SECOND AS span"
    )
    write_csv(df, str(tmp_path / "out"))
    (record,) = read_csv_records(tmp_path / "out")
    expected = ["12000000.0", "", "", "2024-03-01", "2024-03-10 02:30:00", "7 06:00:00"]
    assert list(record.values()) == expected


def test_output_overwrite_is_all_or_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(100), path)
    assert values(write_table(spark.range(2), path), "id") == [0, 1]
    with pytest.raises(Exception, match="made up for the test"):
        write_table(make_failing_df(spark), path)
    assert values(spark.read.parquet(path), "id") == [0, 1]


def test_overwrite_rolls_back_when_moving_new_output_fails(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_move_to = Location.move_to

    def fail_incoming_move(source, target):
        if "/_incoming-" in source.uri:
            raise OSError("made up for the test")
        original_move_to(source, target)

    write_table(spark.range(2), path)
    monkeypatch.setattr(Location, "move_to", fail_incoming_move)
    with pytest.raises(OSError, match="made up for the test"):
        write_table(spark.range(5), path)
    assert values(spark.read.parquet(path), "id") == [0, 1]


def test_non_output_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = [
            stage(spark.range(1)),
            *run_concurrently(spark, lambda: stage(spark.range(1))),
        ]
        assert all(map(exists, scoped_dfs))
    assert exists(outer_df) and not any(map(exists, scoped_dfs))


def test_iteration_scope_retains_last_two_iterations_and_final_result(spark):
    with iteration_scratch_scope(spark) as iterations:
        staged_dfs = []
        for _ in range(3):
            iterations.begin()
            staged_dfs.append(stage(spark.range(1)))
        with iterations.lasting():
            result_df = stage(staged_dfs[-1])
        assert list(map(exists, staged_dfs)) == [False, True, True]
    assert exists(result_df) and not any(map(exists, staged_dfs))


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_readers_see_only_committed_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for version in range(1, 6):
        store.append("numbers", spark.range(version, version + 1))
        assert TableStore(spark, str(tmp_path)).marks.get("last", 0) == version - 1
        store.commit(last=version)
    store.replace("numbers", spark.range(0))
    assert values(TableStore(spark, str(tmp_path)).read("numbers"), "id") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    months_df = spark.range(1, 4).selectExpr(
        "make_date(2024, int(id), 1) AS month", "'old' AS text"
    )
    store.replace("table", months_df, "month")
    january_files = store.read("table", [JANUARY]).inputFiles()
    update_df = spark.sql(f"SELECT DATE '{FEBRUARY}' AS month, 5 AS added")
    store.replace("table", update_df, "month", [FEBRUARY, MARCH])
    assert collect_sorted_rows(store.read("table")) == [
        (JANUARY, "old", None),
        (FEBRUARY, None, 5),
    ]
    assert store.read("table", [JANUARY]).inputFiles() == january_files
    assert store.read("table", [MARCH]).isEmpty()


def test_append_rejects_column_type_change(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("table", spark.range(1))
    with pytest.raises(TypeError, match="column id"):
        store.append("table", spark.sql("SELECT 'x' AS id"))


def test_only_replaced_data_is_listed_as_unused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("table", spark.range(1))
    (replaced_dir,) = (tmp_path / "table").iterdir()
    store.replace("table", spark.range(2))
    store.append("table", spark.range(3))
    assert store.unused_folders() == [f"file:{replaced_dir}"]
