"""Tests for exact grouped statistics, checked against NumPy with and without skew handling."""

import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from homefeed.operators.quantiles import Quantile
from homefeed.operators.segments import SegmentSpec, preview_records
from homefeed.operators.summaries import (
    count,
    count_true,
    mean,
    median,
    summarize,
    summarize_table,
)
from tests.support import assert_same_rows, feed, collect_sorted_rows, override_settings

FRACTIONS = (0.0, 0.01, 0.25, 0.5, 0.75, 1.0)
QUANTILES = {
    f"q{index}": Quantile("value", fraction) for index, fraction in enumerate(FRACTIONS)
}

_random = random.Random(1)
GROUPS = {
    "spread": [_random.lognormvariate(13, 1) for _ in range(301)],
    "crowded": [1 + _random.random() * 1e-9 for _ in range(200)],
    "signed": [_random.uniform(-5, 5) for _ in range(50)] + [0.0, -0.0, None, math.nan],
    "constant": [7.0] * 40,
    "two values": [1.0] * 10 + [1e12] * 10,
    "single": [3.0],
    "all missing": [None] * 20,
    None: [float(number) for number in range(30)],
}


def table(spark, groups):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    keys, values = zip(*pairs) if pairs else ((), ())
    columns = {
        "key": pa.array(keys, pa.string()),
        "value": pa.array(values, pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def numpy_quantiles(values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    return (
        np.quantile(valid_values, FRACTIONS).tolist()
        if valid_values
        else [None] * len(FRACTIONS)
    )


def test_group_quantiles_are_exact(spark, any_route):
    summary_df = summarize(
        table(spark, GROUPS), ["key"], {"rows": count(), **QUANTILES}
    )
    expected = [
        (key, len(values), *numpy_quantiles(values)) for key, values in GROUPS.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_table_quantiles_are_exact(spark, any_route):
    all_values = [value for values in GROUPS.values() for value in values]
    summary_df = summarize_table(table(spark, GROUPS), {"rows": count(), **QUANTILES})
    assert_same_rows(
        summary_df.collect(), [(len(all_values), *numpy_quantiles(all_values))]
    )


def test_quantiles_are_identical_with_and_without_skew_handling(spark):
    def collect_summaries(df):
        return collect_sorted_rows(
            summarize(df, ["key"], QUANTILES)
        ), collect_sorted_rows(summarize_table(df, QUANTILES))

    expected = collect_summaries(table(spark, GROUPS))
    with override_settings(spark, maxGroupRows=7):
        assert collect_summaries(table(spark, GROUPS).repartition(5)) == expected


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(-1e15, 1e15), max_size=30))
def test_table_quantiles_match_sort_based_result_for_arbitrary_values(spark, values):
    df = table(spark, {"all": values})
    expected = collect_sorted_rows(summarize_table(df, QUANTILES))
    with override_settings(spark, maxGroupRows=1):
        assert (
            collect_sorted_rows(summarize_table(df, QUANTILES, row_count=30))
            == expected
        )


def test_infinity_ranks_last(spark, any_route):
    df = table(spark, {"a": [1.0] * 8 + [2.0, 3.0] + [math.inf] * 8})
    assert collect_sorted_rows(summarize(df, ["key"], {"middle": median("value")})) == [
        ("a", 2.5)
    ]
    assert collect_sorted_rows(
        summarize_table(df, {"top": Quantile("value", 1.0)})
    ) == [(math.inf,)]


def test_empty_table_returns_one_total_row_and_no_groups(spark, any_route):
    empty_df = table(spark, {}).selectExpr("*", "value > 1 AS is_big")
    measures = {"rows": count(), "big": count_true("is_big"), "middle": median("value")}
    assert collect_sorted_rows(summarize_table(empty_df, measures, row_count=30)) == [
        (0, 0, None)
    ]
    assert collect_sorted_rows(summarize(empty_df, ["key"], measures)) == []


LOCATION_SEGMENTS = SegmentSpec(
    ["county_or_parish", "mls_area_major"], {"days": mean("days_on_market")}
)


def test_segment_summary_excludes_records_with_null_key(spark):
    records_df = feed(spark, {}, {"mls_area_major": None, "days_on_market": 30.0})
    assert collect_sorted_rows(LOCATION_SEGMENTS.summary(records_df)) == [
        ("North", "1 - Bay", 10.0)
    ]


def test_drilldown_excludes_record_only_at_levels_with_null_key(spark):
    records_df = feed(
        spark,
        {},
        {"mls_area_major": None, "days_on_market": 30.0},
        {"county_or_parish": None, "days_on_market": 50.0},
    )
    assert collect_sorted_rows(LOCATION_SEGMENTS.drilldown(records_df)) == [
        (0, None, None, 30.0),
        (1, "North", None, 20.0),
        (2, "North", "1 - Bay", 10.0),
    ]


def test_report_is_sorted_by_keys_or_skipped_if_key_column_is_missing(spark):
    records_df = feed(
        spark, *({"county_or_parish": name} for name in ("b", "a", "B", "b"))
    )
    report_df = LOCATION_SEGMENTS.report(records_df)
    assert [row.county_or_parish for row in report_df.collect()] == ["B", "a", "b"]
    assert [
        row.county_or_parish for row in LOCATION_SEGMENTS.first(report_df, 2).collect()
    ] == ["B", "a"]
    assert LOCATION_SEGMENTS.report(records_df.drop("mls_area_major")) is None


def test_preview_follows_feed_order_and_skips_missing_columns(spark):
    records_df = feed(spark, {"feed_pos": 9}, {"feed_pos": 2}, {"feed_pos": 5})
    assert collect_sorted_rows(
        preview_records(records_df, ["listing_key", "absent"], 2)
    ) == [(1, "key1"), (2, "key2")]
