"""Tests for completeness reports, distribution charts and outlier handling."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from homefeed.operators.completeness import (
    completeness_by,
    drop_sparse_columns,
    null_report,
)
from homefeed.operators.distributions import Distributions, describe_numeric
from homefeed.operators.outliers import (
    flag_outliers,
    compute_iqr_fences,
    outlier_impact,
    remove_outliers,
)
from homefeed.operators.trimming import trim_until_stable
from homefeed.queries import profiling
from tests.support import (
    assert_same_rows,
    with_read_counter,
    feed,
    collect_sorted_rows,
    values,
)


def numbers(spark, **columns):
    arrays = {
        name: pa.array(column_values, pa.float64())
        for name, column_values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def test_keeps_column_with_exactly_ten_percent_non_null(spark):
    df = numbers(spark, stays=[1, 2] + [None] * 18, goes=[1, math.nan] + [None] * 18)
    assert drop_sparse_columns(df).columns == ["stays"]
    assert drop_sparse_columns(df.limit(0)).columns == ["stays", "goes"]
    assert collect_sorted_rows(
        null_report(df), "column_name", "null_pct", "high_missing"
    ) == [
        ("goes", 95.0, True),
        ("stays", 90.0, False),
    ]


def test_vanished_flag_applies_only_to_normally_populated_columns(spark):
    records = feed(spark, {"source_file": "a"}, {"source_file": "b", "city": None})
    vanished_df = completeness_by(records, "source_file").where("vanished")
    assert collect_sorted_rows(vanished_df, "source_file", "column_name") == [
        ("b", "city")
    ]


def test_describe_interpolates_quantiles_and_ignores_non_finite_values(
    spark, any_route
):
    df = numbers(spark, x=[1, 2, 3, 10, None, math.inf], nothing=[None] * 6)
    assert_same_rows(
        describe_numeric(df, ["x", "nothing"]).collect(),
        [
            ("x", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("nothing", 0, *[None] * 7),
        ],
    )


def test_histograms_include_max_in_last_bin_and_widen_constant_range(spark):
    bins = Distributions(
        numbers(spark, x=[0, 10], same=[3, 3]), ["x", "same"]
    ).histograms()
    assert bins.count() == 100
    assert_same_rows(
        bins.where("value_count > 0").collect(),
        [("x", 0, 0.0, 0.2, 1), ("x", 49, 9.8, 10.0, 1), ("same", 25, 3.0, 3.02, 2)],
    )


def test_box_plot_whiskers_never_end_inside_iqr(spark, any_route):
    distributions = Distributions(
        numbers(spark, x=[1, 2, 3, 10], id=[1, 2, 3, 4]), ["x"]
    )
    assert collect_sorted_rows(distributions.box_summary()) == [
        ("x", 4, 1.0, 1.0, 1.75, 2.5, 4.75, 4.75, 10.0, 1)
    ]
    assert collect_sorted_rows(distributions.fliers(["id"])) == [
        (4.0, "x", 10.0, "high")
    ]


@pytest.mark.parametrize("columns", [["sparse", "absent"], []])
def test_charts_are_empty_without_usable_columns(spark, columns):
    distributions = Distributions(numbers(spark, sparse=[1] + [None] * 19), columns)
    tables = (
        distributions.histograms(),
        distributions.density_curves(),
        distributions.box_summary(),
        distributions.fliers([]),
    )
    assert all(table.isEmpty() for table in tables)


def test_density_curves_match_exact_kde(spark):
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.normal(size=3000),
        "long_tail": np.append(rng.lognormal(13, 0.5, 2998), [0, 2e10]),
        "steps": rng.integers(0, 5, 3000).astype(float),
    }
    df = numbers(spark, **columns, constant=[1] * 3000)
    curves = (
        Distributions(df, df.columns)
        .density_curves()
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves.column_name) == set(columns)
    for name, sample in columns.items():
        curve = curves[curves.column_name == name]
        grid = np.linspace(sample.min(), sample.max(), 200)
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        kernels = np.exp(-(((grid[:, None] - sample) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert np.allclose(curve.x, grid)
        assert np.abs(curve.density - expected).max() <= 3e-4 * expected.max()
        assert np.allclose(
            curve.scaled_count, curve.density * len(sample) * np.ptp(sample) / 50
        )


def test_density_query_matches_exact_kde_per_feed(spark, data_dir):
    curves = (
        profiling.density_curves(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(curves) == 2 * 9 * 200
    for (feed_name, name), curve in curves.groupby(["feed", "column_name"]):
        records = pd.read_parquet(f"{data_dir}/{feed_name}_feed.parquet")
        sample = (
            records[name][records.property_type == "Residential"].dropna().to_numpy()
        )
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        offsets = (
            np.linspace(sample.min(), sample.max(), 200)[:, None] - sample
        ) / bandwidth
        expected = np.exp(-(offsets**2) / 2).mean(axis=1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert np.abs(curve.density - expected).max() <= 3e-4 * expected.max()


def test_all_charts_share_one_scan(spark):
    df, rows_read = with_read_counter(
        numbers(spark, x=[1, 2, 2, 10], y=[1, 2, 3, None])
    )
    distributions = Distributions(df, ["x", "y"])
    for table in (
        distributions.histograms(),
        distributions.density_curves(),
        distributions.box_summary(),
    ):
        table.collect()
    assert rows_read.value == 4


def test_null_is_flagged_as_outlier_by_default(spark):
    df = numbers(spark, x=[1, 2, 3, 10, None])
    fences = compute_iqr_fences(df, ["x"])
    assert values(flag_outliers(df, fences).where("x_outlier_flag"), "x") == [
        None,
        10.0,
    ]
    lenient_df = flag_outliers(df, fences, null_is_outlier=False)
    assert values(lenient_df.where("x_outlier_flag"), "x") == [10.0]
    impact = outlier_impact(flag_outliers(df, fences), fences)
    assert collect_sorted_rows(impact) == [
        ("x", 1.75, 4.75, -2.75, 9.25, 2, 5, 3, 2, 2.5, 2.0)
    ]


def test_iqr_fences_are_inclusive(spark):
    df = numbers(spark, x=[-1, 2, 3, 4, 7.001])
    assert values(remove_outliers(df, compute_iqr_fences(df, ["x"])), "x") == [
        -1,
        2,
        3,
        4,
    ]


def brute_force_iqr_trim(prices):
    inliers, trim_count = np.array(prices), 0
    while True:
        q1, median, q3 = np.quantile(inliers, [0.25, 0.5, 0.75]).tolist()
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        if low <= inliers.min() and inliers.max() <= high:
            return len(prices), len(inliers), trim_count, q1, median, q3, low, high
        inliers = inliers[(low <= inliers) & (inliers <= high)]
        trim_count = trim_count + 1


def test_iterative_trimming_matches_brute_force(spark, any_route):
    rng = random.Random(5)
    groups = {
        "long tail": [float(round(rng.lognormvariate(5, 0.8))) for _ in range(200)],
        "both ends": [-900.0, -30.0, *map(float, range(20)), 35.0, 900.0],
        "nearly constant": [5.0] * 9 + [6.0],
        "single": [1.0],
    }
    rows = [
        {"key": key, "price": price}
        for key, prices in groups.items()
        for price in prices
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"price": 1.0}, {"key": "single"}])
    )
    expected = [(key, *brute_force_iqr_trim(prices)) for key, prices in groups.items()]
    assert max(row[3] for row in expected) >= 2
    assert_same_rows(trim_until_stable(df, ["key"], "price").collect(), expected)


def test_infinite_value_is_counted_and_trimmed(spark, any_table_size):
    groups = {1: [1, 2, 3, 4, math.inf], 2: [1] + [math.inf] * 9}
    keys, prices = zip(
        *((key, price) for key, prices in groups.items() for price in prices)
    )
    trimmed = trim_until_stable(
        numbers(spark, key=keys, price=prices), ["key"], "price"
    )
    assert collect_sorted_rows(trimmed, "value_count", "kept_count", "trims") == [
        (5, 4, 1),
        (10, 10, 0),
    ]
