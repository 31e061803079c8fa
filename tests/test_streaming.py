"""Tests that streaming results are independent of batching, arrival order and restarts."""

import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homefeed.queries.inputs import rates
from homefeed.storage.store import TableStore
from homefeed.streaming import quality, runner
from homefeed.streaming.export_ingest import ExportIngest
from homefeed.streaming.market import read_current_market, start_market_upsert
from homefeed.streaming.monthly_sales import read_monthly_sales, update_totals
from homefeed.streaming.runner import KeyedTable, read_feed_stream, start_store_updates
from tests.support import (
    feed,
    make_feed_table,
    collect_sorted_rows,
    override_settings,
    values,
    write_files,
)


def write_feed_file(folder, *overrides):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_feed_table(overrides), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def test_market_upsert_handles_out_of_order_records(spark, tmp_path):
    listings_dir = tmp_path / "listings"
    sales_dir = tmp_path / "sales"
    output_dir = str(tmp_path / "out")

    def run_upsert():
        streams = (
            read_feed_stream(spark, str(folder)) for folder in (listings_dir, sales_dir)
        )
        start_market_upsert(*streams, output_dir).awaitTermination()
        return collect_sorted_rows(
            read_current_market(TableStore(spark, output_dir)), "listing_key", "feed"
        )

    write_feed_file(sales_dir, {"listing_key": "sold first"})
    write_feed_file(listings_dir, {"listing_key": "withdrawn", "feed_pos": 5})
    assert run_upsert() == [("sold first", "sold"), ("withdrawn", "listing")]
    write_feed_file(
        listings_dir, {"listing_key": "withdrawn", "feed_pos": 9, "list_price": 0.0}
    )
    assert run_upsert() == [("sold first", "sold")]
    write_feed_file(
        listings_dir,
        {"listing_key": "withdrawn", "feed_pos": 7},
        {"listing_key": "sold first"},
    )
    assert run_upsert() == [("sold first", "sold")]


def test_totals_retract_superseded_records(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def apply_batch(*overrides):
        update_totals(store, feed(spark, *overrides))
        totals_df = read_monthly_sales(store, rates(spark, data_dir))
        return collect_sorted_rows(
            totals_df, "year_month", "sale_count", "dollar_volume"
        )

    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert apply_batch({"close_price": 0.1}, {"close_price": 1e30}) == [
        (march, 2, 1e30)
    ]
    correction = {
        "listing_key": "key1",
        "feed_pos": 9,
        "close_date": "2024-04-02",
        "close_price": 5.0,
    }
    assert apply_batch(correction) == [(march, 1, 0.1), (april, 1, 5.0)]
    stale_record = {"listing_key": "key1", "feed_pos": 3}
    invalid_record = {"listing_key": "key0", "city": None}
    assert apply_batch(stale_record, invalid_record | {"feed_pos": 4}) == [
        (april, 1, 5.0)
    ]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_applied_exactly_once(spark, tmp_path, committed):
    write_feed_file(tmp_path / "in", {}, {})
    stream_df = read_feed_stream(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")

    def append_batch(store, batch_df):
        store.append("records", batch_df)

    def append_batch_and_fail(store, batch_df):
        append_batch(store, batch_df)
        if committed:
            store.commit(batch=0)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        start_store_updates(
            stream_df, output_dir, append_batch_and_fail
        ).awaitTermination()
    start_store_updates(stream_df, output_dir, append_batch).awaitTermination()
    assert values(TableStore(spark, output_dir).read("records"), "feed_pos") == [0, 1]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_quality_monitor_resumes_after_failure(spark, tmp_path, monkeypatch, committed):
    write_feed_file(
        tmp_path / "in", {}, {"city": None}, {"latitude": 0.0, "property_type": "Land"}
    )
    stream_df = read_feed_stream(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    original_commit = TableStore.commit

    def interrupt_commit(store):
        if committed:
            original_commit(store)
        raise InterruptedError

    def run_monitor():
        for query in quality.start_quality_monitor(stream_df, output_dir):
            query.awaitTermination()
        quarantine_df = spark.read.parquet(f"{output_dir}/{quality.QUARANTINE_DIR}")
        return collect_sorted_rows(
            TableStore(spark, output_dir).read(quality.ERROR_COUNTS_TABLE)
        ), values(quarantine_df, "feed_pos")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(TableStore, "commit", interrupt_commit)
        run_monitor()
    march = date(2024, 3, 1)
    assert run_monitor() == ([(march, 3, 2, 1, 0, 0, 0)], [1])
    write_feed_file(
        tmp_path / "in", {"feed_pos": 9, "close_date": "TBD", "days_on_market": -1.0}
    )
    assert run_monitor() == ([(march, 4, 3, 1, 1, 1, 0)], [1, 9])


def test_keyed_table_compaction_preserves_latest_record(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    keyed_table = KeyedTable("newest", ["listing_key"])
    for feed_pos in (3, 9, 1, 4, 2, 0):
        keyed_table.upsert(
            store, spark.sql(f"SELECT 'key' AS listing_key, {feed_pos} AS feed_pos")
        )
    assert store.part_sizes("newest") == {None: [1, 1]}
    assert collect_sorted_rows(keyed_table.read(store)) == [("key", 9)]


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PENDING_BATCHES", 2)
    store = TableStore(spark, str(tmp_path))
    keyed_table = KeyedTable("newest", ["listing_key"])
    records_df = spark.range(200).selectExpr(
        "string(id) AS listing_key", "0 AS feed_pos"
    )
    batch_df = records_df.where("listing_key = '7'")
    with override_settings(spark, maxGroupRows=50):
        keyed_table.upsert(store, records_df)
        initial_files = set(store.read("newest").inputFiles())
        scanned_files = set(keyed_table.read(store, among=batch_df).inputFiles())
        for feed_pos in (2, 1):
            keyed_table.upsert(
                store, batch_df.selectExpr("listing_key", f"{feed_pos} AS feed_pos")
            )
    assert (len(initial_files), len(scanned_files)) == (8, 1)
    assert initial_files - set(store.read("newest").inputFiles()) == scanned_files
    assert collect_sorted_rows(keyed_table.read(store)) == sorted(
        (f"{n}", 2 * (n == 7)) for n in range(200)
    )


def test_running_ingest_loads_hidden_directories_and_records_empty_files(
    spark, tmp_path
):
    # Synthetic input files.
    header = b"listing_key,property_type\n"
    output_dir = str(tmp_path / "out")
    landing_dir = write_files(
        tmp_path / "drop", {"a/Sold1.csv": header + b"1,Residential"}
    )
    ingest = ExportIngest(spark, landing_dir, output_dir)

    def wait_for_files(file_count):
        deadline = time.monotonic() + 180
        while not (
            TableStore(spark, output_dir).version
            and ingest.files().count() == file_count
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    query = ingest.start(every="1 second")
    try:
        wait_for_files(1)
        write_files(tmp_path / "_resent", {"Sold2.csv": header + b"2,Residential"})
        (tmp_path / "_resent").rename(tmp_path / "drop" / "_resent")
        write_files(tmp_path / "drop", {"a/Sold3.csv": b""})
        wait_for_files(3)
    finally:
        query.stop()
    assert values(ingest.files(), "status") == ["empty", "loaded", "loaded"]
    assert collect_sorted_rows(
        ingest.current_records(), "listing_key", "version_count"
    ) == [("1", 1), ("2", 1)]


def test_ingest_handles_late_files_schema_evolution_and_malformed_files(
    spark, tmp_path
):
    # Synthetic input files.
    header = b"listing_key,property_type,list_price"
    landing_dir = write_files(
        tmp_path / "drop [1]", {"2/Sold.csv": header + b"\n7,Residential,200"}
    )
    ingest = ExportIngest(spark, landing_dir, str(tmp_path / "out"))
    ingest.run()
    late_files = {
        "1/Sold.csv": header + b",added\n7,Residential,100,x\n8,Residential,300,y",
        "3/Sold.csv": header + b'\n9,Residential,"1',
        "4/Sold.csv": b"",
    }
    write_files(tmp_path / "drop [1]", late_files)
    ingest.sweep()
    ingest.run()
    current_df = ingest.current_records()
    assert collect_sorted_rows(
        current_df, "listing_key", "list_price", "added", "version_count"
    ) == [
        ("7", 200.0, None, 2),
        ("8", 300.0, "y", 1),
    ]
    assert values(ingest.files(), "status") == [
        "empty",
        "loaded",
        "loaded",
        "open_quote",
    ]
