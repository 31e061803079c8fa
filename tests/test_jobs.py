"""Tests for batch job side outputs and error handling."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from homefeed.operators.columns import MissingColumnError, union_feeds
from homefeed.operators.parsing import DateParseError
from homefeed.plans import cleaning, dashboards, incremental, refresh
from homefeed.plans.market import run_market, run_market_on_exports
from homefeed.plans.profiling import run_rate_enrichment
from homefeed.plans.validation import run_date_check, run_quarantine
from homefeed.queries import files, inputs, jobs, profiling, sql
from homefeed.sources.tables import read_feed
from homefeed.storage.store import TableStore
from tests.support import (
    with_read_counter,
    read_csv_records,
    connect_duckdb,
    make_export_file,
    feed,
    get_query_plan,
    collect_sorted_rows,
    values,
    write_data_folder,
    write_files,
)


def list_output_files(folder):
    return {path.name for path in folder.iterdir()}


def table(spark, folder):
    return spark.read.parquet(str(folder))


def test_cleaning_shuffles_once_with_filter_pushdown_and_column_pruning(
    spark, data_dir
):
    plan = get_query_plan(
        inputs.load_clean_sales(spark, data_dir).select("close_price"), "formatted"
    )
    assert plan.count(") Exchange") == 1
    assert "EqualTo(property_type,Residential)" in plan
    assert "public_remarks" not in plan


def test_sales_job_writes_export_and_reports(spark, data_dir, tmp_path):
    final_df = jobs.sold_final_from_exports(spark, data_dir, str(tmp_path))
    summaries = {"by_subtype", "by_area", "by_office_pair", "outlier_impact"}
    record_reports = {"null_report", "stage_counts", "flag_counts", "unmatched_rates"}
    file_reports = {"rows_per_file", "skipped_files"}
    assert (
        list_output_files(tmp_path)
        == {"final"} | summaries | record_reports | file_reports
    )
    exported = read_csv_records(tmp_path / "final")
    assert sorted(record["listing_key"] for record in exported) == values(
        final_df, "listing_key"
    )
    assert {"year", "is_california", "close_to_original_list_ratio"} <= exported[
        0
    ].keys()
    assert not {"builder_name", "fireplaces_total"} & exported[0].keys()
    assert all(record["year_built"] and record["heating"] for record in exported)

    stage_counts = dict(
        collect_sorted_rows(
            table(spark, tmp_path / "stage_counts"), "stage", "rows_left"
        )
    )
    assert stage_counts["input"] == sum(
        values(table(spark, tmp_path / "rows_per_file"), "record_count")
    )
    assert stage_counts["location"] == len(exported)
    assert (
        stage_counts["no_outliers"]
        == table(spark, tmp_path / "outlier_impact").first().kept_count
    )


def test_sales_export_contains_imputed_attributes(spark, data_dir, tmp_path):
    jobs.sold_final_trimmed(spark, data_dir, str(tmp_path))
    with connect_duckdb(data_dir) as connection:
        imputed = connection.sql(
            sql.load_statement("impute_sold_attributes")
        ).to_arrow_table()
    sales_by_key = {sale["listing_key"]: sale for sale in imputed.to_pylist()}
    exported = read_csv_records(tmp_path / "final")
    dense_columns = set(imputed.column_names) - {"fireplaces_total", "water_source"}
    assert set(imputed.column_names) & exported[0].keys() == dense_columns
    for record in exported:
        expected = sales_by_key[record["listing_key"]]
        assert all(
            record[name].lower() == str(expected[name]).lower()
            for name in dense_columns
        )


def test_listing_export_has_no_duplicate_columns(spark, data_dir, tmp_path):
    jobs.consolidate_listing_exports(spark, data_dir, str(tmp_path / "raw"))
    jobs.listing_final_from_exports(spark, data_dir, str(tmp_path / "clean"))
    assert "list_price.1" in read_csv_records(tmp_path / "raw" / "residential")[0]
    assert not any(
        "." in name for name in read_csv_records(tmp_path / "clean" / "final")[0]
    )


def test_csv_exports_exclude_lineage_columns(spark, data_dir, tmp_path):
    folder = write_data_folder(tmp_path / "data", {"Sold.csv": make_export_file({})})
    jobs.consolidate_sold_exports(spark, folder, f"{tmp_path}/raw")
    jobs.sold_final_from_exports(spark, folder, f"{tmp_path}/raw")
    dashboards.SALES_FLAGGED.run(
        feed(spark, {}), inputs.rates(spark, data_dir), f"{tmp_path}/feed"
    )
    lineage_columns = {
        "feed",
        "file_path",
        "record_no",
        "feed_pos",
        "source_file",
        "export_month",
    }
    for export in ("raw/residential", "raw/final", "feed/final"):
        (record,) = read_csv_records(tmp_path / export)
        assert (
            "listing_key" in record
            and not {*lineage_columns, "extra_cells"} & record.keys()
        )


def test_sales_job_scans_feed_twice(spark, data_dir, tmp_path):
    records, rows_read = with_read_counter(
        feed(spark, {}, {"close_date": "TBD"}, {"property_type": None})
    )
    dashboards.SALES_FLAGGED.run(records, inputs.rates(spark, data_dir), str(tmp_path))
    assert rows_read.value == 2 * 3
    assert collect_sorted_rows(table(spark, tmp_path / "unmatched_rates")) == [(2, 1)]


def test_rate_enrichment_preserves_raw_date_strings(spark, data_dir, tmp_path):
    sales = feed(spark, {"close_date": "3/1/2024", "listing_contract_date": "TBD"})
    enriched = run_rate_enrichment(
        {"sold": sales}, inputs.rates(spark, data_dir), str(tmp_path)
    )
    assert collect_sorted_rows(enriched, *sales.columns) == collect_sorted_rows(sales)
    assert values(enriched, "year_month") == [date(2024, 3, 1)]


def test_undeclared_columns_are_published_with_inferred_types(spark, tmp_path):
    sold = make_export_file(
        {"stories": "3", "gated": "TRUE", "City": "x", "year": "soon", "blank": "NA"},
        {"stories": "3.0", "gated": "false", "Month": "5"},
    )
    listings = make_export_file({"listing_key": "other", "stories": "two"})
    folder = write_data_folder(tmp_path, {"Sold.csv": sold, "Listing.csv": listings})
    assert collect_sorted_rows(jobs.publish_extra_columns(spark, folder)) == [
        ("listing_final", "stories", "string", 1, 1, None, None),
        ("market", "City", "string", 1, 1, None, None),
        ("market", "Month", "double", 1, 1, 5.0, 5.0),
        ("market", "blank", "double", 0, 0, None, None),
        ("market", "gated", "boolean", 2, 2, None, None),
        ("market", "stories", "string", 3, 3, None, None),
        ("market", "year", "string", 1, 1, None, None),
        ("sold_final", "City", "string", 1, 1, None, None),
        ("sold_final", "Month", "double", 1, 1, 5.0, 5.0),
        ("sold_final", "gated", "boolean", 2, 2, None, None),
        ("sold_final", "stories", "double", 2, 1, 3.0, 3.0),
    ]


def test_loads_export_with_very_wide_header(spark, tmp_path):
    wide_header = ",".join(f"c{i}" for i in range(5_001)).encode()
    folder = write_data_folder(
        tmp_path, {"Sold1.csv": make_export_file({"c9": 1}), "Sold2.csv": wide_header}
    )
    assert values(
        jobs.market_from_exports(spark, folder, f"{tmp_path}/out"), "ppsf"
    ) == [490.0]
    assert collect_sorted_rows(
        table(spark, tmp_path / "out" / "market"), "c9", "c5000"
    ) == [(1.0, None)]


@pytest.mark.parametrize(
    ("exports", "expected"),
    [
        ([b"property_type,list_price,living_area\nResidential,5000,10"], [500.0]),
        (
            [
                b"property_type,list_price,living_area\nResidential,5000,10",
                b"close_price",
            ],
            [None],
        ),
        ([b"listing_key,property_type,list_price\n1,Residential,5000"], []),
        ([b"listing_key\n1"], []),
    ],
    ids=[
        "no close price",
        "close price in another file",
        "no living area",
        "only a key",
    ],
)
def test_market_query_handles_columns_missing_from_all_files(
    spark, tmp_path, exports, expected
):
    folder = write_data_folder(
        tmp_path, {f"Sold{n}.csv": content for n, content in enumerate(exports)}
    )
    assert values(jobs.market_from_exports(spark, folder), "ppsf") == expected


def test_missing_column_fails_job_before_writing_output(spark, data_dir, tmp_path):
    records = feed(spark, {}).drop("original_list_price")
    with pytest.raises(MissingColumnError, match="original_list_price"):
        dashboards.SALES_FLAGGED.run(
            records, inputs.rates(spark, data_dir), str(tmp_path)
        )
    assert not list_output_files(tmp_path)


def test_strict_dates_fails_on_first_invalid_residential_date(
    spark, data_dir, tmp_path
):
    records = feed(
        spark,
        {"property_type": "Land", "close_date": "TBD"},
        {"contract_status_change_date": "45291"},
        {"close_date": "2024-02-30"},
    )
    strict_job = replace(dashboards.SALES_FLAGGED, strict_dates=True)
    with pytest.raises(
        DateParseError, match="change_date is '45291' in .*'feed_pos': 1"
    ):
        strict_job.run(records, inputs.rates(spark, data_dir), str(tmp_path))
    assert not list_output_files(tmp_path)


def test_full_report_writes_diagnostic_tables(spark, data_dir, tmp_path):
    prices = ({"close_price": price} for price in (1.0, 2.0, 3.0, 10.0))
    records = feed(spark, {"listing_key": "key1"}, *prices)
    add_interval_metrics = partial(
        dashboards.add_sale_metrics, durations_as_intervals=True
    )
    job = replace(
        dashboards.SALES_FLAGGED,
        add_metrics=add_interval_metrics,
        strict_dates=True,
        full_report=True,
    )
    job.run(records, inputs.rates(spark, data_dir), str(tmp_path))
    assert {"histograms", "density_curves", "boxes"} <= list_output_files(tmp_path)
    assert values(table(spark, tmp_path / "statistics"), "value_count") == [5, 5, 5]
    assert values(table(spark, tmp_path / "duplicates"), "feed_pos") == [1]
    assert values(table(spark, tmp_path / "without_outliers"), "close_price") == [
        1.0,
        2.0,
        3.0,
    ]
    assert (
        read_csv_records(tmp_path / "final")[0]["contract_to_close_days"]
        == "29 00:00:00"
    )


def test_market_job_skips_steps_with_missing_inputs(spark, tmp_path, caplog):
    listings = feed(spark, {}).drop("close_price", "close_date", "county_or_parish")
    with caplog.at_level(logging.WARNING):
        market = run_market(union_feeds({"listing": listings}), None, str(tmp_path))
    assert collect_sorted_rows(market, "ppsf", "yr_mo", "parking_total") == [
        (500.0, "2024-01", 0.0)
    ]
    assert not {"price_ratio", "rate_30yr_fixed", "contract_to_close_days"} & set(
        market.columns
    )
    assert list_output_files(tmp_path) == {
        "market",
        "stage_counts",
        "preview",
        "by_subtype",
    }
    assert "no mortgage rates" in caplog.text


def test_market_job_exits_cleanly_when_no_file_loads(spark, tmp_path, caplog):
    landing_dir = write_files(tmp_path / "drop", {"Sold.csv": b""})
    assert run_market_on_exports(
        spark, landing_dir, None, str(tmp_path / "out")
    ).isEmpty()
    assert collect_sorted_rows(table(spark, tmp_path / "out" / "skipped_files")) == [
        ("Sold.csv", "sold", "empty")
    ]
    assert "nothing to do" in caplog.text


def test_restaging_overwrites_partitioned_table(spark, data_dir, tmp_path):
    first_run = collect_sorted_rows(
        files.stage_exports_table(spark, data_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(files.stage_exports_table(spark, data_dir, str(tmp_path)))
        == first_run
    )
    assert len(list(tmp_path.glob("records/feed=*/year_month=*"))) == len(first_run)


def test_distribution_profile_writes_all_chart_tables(spark, data_dir, tmp_path):
    boxes = profiling.feed_distribution_profile(spark, data_dir, str(tmp_path))
    bin_totals = (
        table(spark, tmp_path / "sold" / "histograms")
        .groupBy("column_name")
        .sum("value_count")
    )
    assert collect_sorted_rows(bin_totals) == collect_sorted_rows(
        boxes.where("feed = 'sold'"), "column_name", "value_count"
    )
    assert table(spark, tmp_path / "listing" / "density_curves").count() == 9 * 200
    enriched_columns = table(spark, tmp_path / "listing" / "with_rates").columns
    assert (
        "rate_30yr_fixed" in enriched_columns and "builder_name" not in enriched_columns
    )


def test_interrupted_refresh_resumes_without_rebuilding_tables(
    spark, data_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    run_refresh = partial(jobs.monthly_refresh_run, spark, data_dir, output_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "market_table", raise_interrupted)
        run_refresh()
    interrupted_store = TableStore(spark, output_dir)
    assert "market" not in interrupted_store

    manifest = collect_sorted_rows(run_refresh())
    assert TableStore(spark, output_dir).version == interrupted_store.version + 1
    assert collect_sorted_rows(run_refresh()) == manifest
    assert TableStore(spark, output_dir).version == interrupted_store.version + 1
    assert collect_sorted_rows(jobs.monthly_refresh_run(spark, data_dir)) == manifest


def test_single_invalid_date_rejects_entire_export(spark, tmp_path):
    sales = feed(
        spark, {"source_file": "a"}, {"source_file": "a", "close_date": "TBD"}, {}
    )
    with pytest.raises(DateParseError, match="a: close_date is 'TBD' at position 1"):
        run_date_check({"sold": sales}, str(tmp_path), stop_on_failure=True)
    assert not list_output_files(tmp_path)
    run_date_check({"sold": sales}, str(tmp_path))
    accepted_df = table(spark, tmp_path / "sold_accepted")
    assert values(accepted_df, "feed_pos") == [2]
    assert dict(accepted_df.dtypes)["close_date"] == "timestamp_ntz"
    assert values(table(spark, tmp_path / "sold_held_back"), "feed_pos") == [0, 1]


@pytest.mark.parametrize(
    "rules", [cleaning.SALES, cleaning.LISTINGS], ids=["sales", "listings"]
)
def test_union_of_quarantined_and_clean_rows_equals_input(
    spark, data_dir, tmp_path, rules
):
    records = read_feed(spark, data_dir, rules.feed)
    quarantined_df = run_quarantine(records, rules, str(tmp_path))
    clean_df = table(spark, tmp_path / "clean")
    assert collect_sorted_rows(
        quarantined_df.drop("reason").unionByName(clean_df)
    ) == collect_sorted_rows(records)
    assert values(clean_df, "feed_pos") == values(rules.clean(records), "feed_pos")


def test_delta_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    incremental.init_current_sales(store, feed(spark, {"builder_name": "Old"}, {}))
    changes = ({"city": None}, {"property_type": "Land"}, {}, {"listing_key": None})
    delta = (
        feed(spark, *changes)
        .drop("builder_name")
        .selectExpr("*", "5D AS concessions_amount")
    )
    for _ in range(2):
        incremental.merge_sales_delta(store, delta)
        current = incremental.read_current_sales(TableStore(spark, str(tmp_path)))
        assert collect_sorted_rows(
            current, "merge_action", "city", "builder_name", "concessions_amount"
        ) == [
            ("inserted", "Alder", None, 5.0),
            ("kept", "Alder", None, None),
            ("replaced", None, None, 5.0),
        ]


def test_summary_refresh_recomputes_only_affected_months(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sales = feed(spark, *({"close_date": f"2024-0{month}-01"} for month in (3, 4, 5)))
    incremental.init_monthly_summary(store, sales)
    delta = feed(spark, {}, {"close_date": "2024-06-01"}, {"city": None})
    assert incremental.refresh_summary(store, delta) == [
        date(2024, m, 1) for m in (4, 5, 6)
    ]
    assert incremental.refresh_summary(store, delta) == []
    summary = TableStore(spark, str(tmp_path)).read(incremental.MONTHLY_SUMMARY)
    assert values(summary, "year_month") == [date(2024, 3, 1), date(2024, 6, 1)]
