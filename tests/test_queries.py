"""Test queries against their reference SQL on realistic and edge-case data, and on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from homefeed.queries import sql
from homefeed.queries.catalogue import all_queries
from homefeed.session import MAX_GROUP_ROWS
from tests.awkward_data import write_edge_case_data
from tests.support import assert_matches_sql, get_query_plan

QUERIES = all_queries()

UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
)

# Queries with a fixed row count. All other queries return no rows for empty input tables.
FIXED_ROW_COUNTS = {
    "monthly_refresh_run": 5,
    "prune_sparse_columns": 2,
    "describe_numeric": 6,
    "sold_stage_funnel": 8,
    "listing_stage_funnel": 8,
    "validity_flag_counts": 6,
    "sold_flag_counts": 7,
    "sold_outlier_impact": 3,
    "listing_outlier_impact": 3,
}


# Queries with medians, windows or joins. Run with a low threshold so small data triggers skew handling.
SKEW_SENSITIVE_QUERIES = (
    "sold_final_flagged",
    "sold_by_subtype",
    "market_by_county",
    "sold_segment_drilldown",
    "exact_ratio_percentiles",
    "feed_distribution_profile",
    "export_value_drift",
    "local_price_outliers",
    "repeated_outlier_trim",
    "duplicate_records",
    "listing_price_history",
    "top_offices_by_county",
    "monthly_market_trend",
    "month_end_inventory",
    "property_listing_chains",
    "time_to_offer_curves",
    "buyer_mortgage_payments",
    "repair_coordinates",
    "standardize_segment_labels",
    "stream_monthly_sales",
    "stream_market_upsert",
    "stream_export_ingest",
)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    edge_case_dir = write_edge_case_data(tmp_path_factory.mktemp("awkward"))
    return {
        "realistic": data_dir,
        "awkward": edge_case_dir,
        "as if huge": edge_case_dir,
        "empty": write_edge_case_data(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Run the selected tests' queries in a thread pool, since one query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(MAX_GROUP_ROWS.name, 40)

    def run_query(name, data):
        return QUERIES[name](
            low_limit_session if data == "as if huge" else spark, folders[data]
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, name, data):
    return started[name, data].result()


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("data", ["realistic", "awkward"])
def test_query_matches_reference_sql(result, folders, name, data):
    plan = get_query_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan) or "TakeOrdered" in plan
    assert_matches_sql(result, sql.load_statement(name), folders[data])


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
@pytest.mark.parametrize("data", ["as if huge"])
def test_query_matches_reference_sql_with_skew_handling(result, folders, name, data):
    assert_matches_sql(result, sql.load_statement(name), folders[data])


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_tables(result, name):
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)
