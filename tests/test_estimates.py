"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from homefeed.queries import inputs, outliers, segments


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sales(spark, larger_dir):
    return inputs.load_clean_sales(spark, larger_dir).toArrow().to_pandas()


def assert_within_rank_error(estimate, sample, quantile, rank_error):
    sorted_sample, size = np.sort(sample), len(sample)
    min_rank = max(math.floor((quantile - rank_error) * size), 1)
    max_rank = min(math.ceil((quantile + rank_error) * size) + 1, size)
    assert sorted_sample[min_rank - 1] <= estimate <= sorted_sample[max_rank - 1]


def test_approx_outlier_fences_are_within_rank_error_with_exact_counts(
    spark, larger_dir, sales
):
    report = outliers.approx_outlier_fences(spark, larger_dir).collect()
    assert len(report) == 3
    for row in report:
        sample = sales[row.column_name]
        assert_within_rank_error(row.q1, sample, 0.25, 0.001)
        assert_within_rank_error(row.q3, sample, 0.75, 0.001)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.value_count == len(sample)
        assert (
            row.flagged_count
            == (~sample.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_segment_quantiles_are_within_rank_error(spark, larger_dir, sales):
    groups = sales.groupby(["county_or_parish", "property_sub_type"])
    report = segments.approx_segment_quantiles(spark, larger_dir).collect()
    assert len(report) == groups.ngroups
    for county, subtype, sale_count, *estimates in report:
        group = groups.get_group((county, subtype))
        assert sale_count == len(group)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9)):
            assert_within_rank_error(
                estimate, group.close_price / group.living_area, quantile, 0.002
            )


def test_approx_distinct_counts_are_within_tolerance(spark, larger_dir):
    listings = pd.read_parquet(f"{larger_dir}/listing_feed.parquet")
    listings = listings[listings.property_type == "Residential"]
    month = listings.export_month.astype(str)
    by_period = pd.concat(
        listings.assign(period=p) for p in (month.str[:7], month.str[:4], "all")
    )
    exact_counts = by_period.groupby(["county_or_parish", "period"]).agg(
        {"feed_pos": "size", "listing_key": "nunique", "list_office_name": "nunique"}
    )
    report = segments.approx_distinct_listings(spark, larger_dir).collect()
    assert len(report) == len(exact_counts)
    for county, period, row_count, *estimates in report:
        expected_row_count, *expected_distinct_counts = exact_counts.loc[county, period]
        assert row_count == expected_row_count
        assert estimates == pytest.approx(expected_distinct_counts, rel=0.03, abs=1)
