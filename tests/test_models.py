"""Tests for models and estimates against holdout data and brute-force references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from homefeed.models.area_tiers import run_area_tiers
from homefeed.models.features import Features
from homefeed.models.price_index import compute_price_index
from homefeed.models.propensity import (
    label_listings,
    ranking_quality,
    run_propensity_model,
)
from homefeed.models.sale_price import run_price_model
from homefeed.operators.metrics import with_price_per_sq_ft
from homefeed.operators.parsing import parse_dates
from homefeed.queries import inputs, models
from tests.support import assert_same_rows, feed, collect_sorted_rows, values


def test_price_model_beats_median_baseline_on_holdout(spark, data_dir, tmp_path):
    predictions = models.sale_price_model(spark, data_dir, str(tmp_path)).toPandas()
    sales = (
        inputs.load_clean_sales(spark, data_dir)
        .select("close_date", "close_price")
        .toPandas()
    )
    is_train = sales.close_date < "2025-01-01"
    model_error = (
        (predictions.predicted_price / predictions.close_price - 1).abs().median()
    )
    baseline_error = (
        (sales.close_price[is_train].median() / predictions.close_price - 1)
        .abs()
        .median()
    )
    assert model_error < 0.4 * baseline_error
    metrics = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert tuple(metrics) == pytest.approx(
        ((~is_train).sum(), model_error, baseline_error)
    )
    assert (tmp_path / "model" / "stages").is_dir()


def test_price_model_does_not_leak_list_prices_or_holdout_prices(
    spark, data_dir, tmp_path
):
    train_rows = [
        {"living_area": area, "close_price": 400 * area}
        for area in range(800, 2000, 100)
    ]
    holdout_row = {"close_date": "2025-06-01", "city": "Unseen", "mls_area_major": None}
    repriced_row = holdout_row | dict.fromkeys(
        ["list_price", "original_list_price", "close_price"], 9e6
    )
    sales = parse_dates(feed(spark, *train_rows, holdout_row, repriced_row))
    predictions = run_price_model(sales, inputs.rates(spark, data_dir), str(tmp_path))
    first, second = values(predictions, "predicted_price")
    assert first == second == pytest.approx(400_000, rel=0.02)


def test_price_model_trains_on_all_sales_before_cutoff(
    spark, data_dir, tmp_path, monkeypatch
):
    original_fit, train_counts = Features.fit, []

    def spy_fit(features, estimator, examples):
        train_counts.append(examples.count())
        return original_fit(features, estimator, examples)

    monkeypatch.setattr(Features, "fit", spy_fit)
    train_rows = [
        {"close_price": price} for price in (*range(390_000, 410_000, 1_000), 4e8)
    ]
    sales = parse_dates(feed(spark, *train_rows, {"close_date": "2025-03-01"}))
    predictions = run_price_model(sales, inputs.rates(spark, data_dir), str(tmp_path))
    assert train_counts == [len(train_rows)]
    assert values(predictions, "predicted_price") == [pytest.approx(400_000, rel=0.01)]


def test_label_listings_keeps_first_record_and_matches_any_sale(spark):
    listings = feed(
        spark,
        {"listing_key": "a", "property_type": "Land", "list_price": 1.0},
        {"listing_key": "a", "list_price": 2.0},
        {"listing_key": "a", "list_price": 3.0},
        {"listing_key": "b", "list_price": 4.0},
        {"listing_key": "undated at first", "listing_contract_date": "TBD"},
        {"listing_key": "undated at first"},
        {"listing_key": None},
    )
    sales = feed(
        spark,
        *[{"listing_key": "a", "property_type": "Land"}] * 2,
        {"listing_key": None},
    )
    labelled = collect_sorted_rows(
        label_listings(listings, sales), "listing_key", "list_price", "was_sold"
    )
    assert labelled == [("a", 2.0, True), ("b", 4.0, False)]


def test_propensity_model_has_no_target_leakage(spark, data_dir, tmp_path):
    sold = {"days_on_market": 5.0}
    unsold = {"days_on_market": 200.0, "mls_status": "Expired", "close_date": None}
    unsold |= dict.fromkeys(
        ["close_price", "buyer_office_name", "purchase_contract_date"]
    )
    holdout = {"listing_contract_date": "2025-02-01"}
    listings = feed(
        spark, *[sold, unsold] * 10, sold | holdout, unsold | holdout, sold | holdout
    )
    labelled = label_listings(listings, listings.where("mls_status = 'Closed'"))
    scores = run_propensity_model(
        labelled, inputs.rates(spark, data_dir), str(tmp_path)
    )
    base_rate = pytest.approx(0.5, abs=1e-4)
    assert collect_sorted_rows(scores) == [
        ("key20", True, base_rate),
        ("key21", False, base_rate),
        ("key22", True, base_rate),
    ]


def test_models_predict_null_without_training_data(spark, data_dir, tmp_path):
    records = feed(
        spark, {"listing_contract_date": "2025-01-01", "close_date": "2025-06-01"}
    )
    rates = inputs.rates(spark, data_dir)
    prices = run_price_model(parse_dates(records), rates, str(tmp_path))
    probabilities = run_propensity_model(
        label_listings(records, records), rates, str(tmp_path)
    )
    assert collect_sorted_rows(prices) == [("key0", 490_000.0, None)]
    assert collect_sorted_rows(probabilities) == [("key0", True, None)]


def test_propensity_model_auc_beats_chance_on_holdout(spark, data_root, tmp_path):
    large_data_dir = str(data_root / "sf0.1")
    scores = models.listing_sale_propensity(
        spark, large_data_dir, str(tmp_path)
    ).toPandas()
    sold_count = scores.was_sold.sum()
    unsold_count = (~scores.was_sold).sum()
    mann_whitney_u = (
        scores.sale_probability.rank()[scores.was_sold].sum()
        - sold_count * (sold_count + 1) / 2
    )
    assert scores.sale_probability.between(0, 1).all()
    assert mann_whitney_u / (sold_count * unsold_count) > 0.6
    metrics = spark.read.parquet(str(tmp_path / "ranking_quality")).first()
    assert metrics.auc == pytest.approx(mann_whitney_u / (sold_count * unsold_count))


def test_auc_counts_ties_as_half(spark):
    scores = spark.sql(
        "VALUES (true, 0.9D), (true, 0.5D), (false, 0.5D), (false, 0.1D)"
    )
    assert collect_sorted_rows(
        ranking_quality(scores.toDF("was_sold", "sale_probability"))
    ) == [(2, 2, 0.875)]


def test_each_area_is_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    areas = models.area_market_clusters(spark, data_dir, str(tmp_path)).toPandas()
    sales = inputs.load_clean_sales(spark, data_dir).toPandas()
    keys = [name for name in areas.columns if name in sales.columns]
    feature_columns = [
        name.removeprefix("median_") for name in areas.filter(like="median_")
    ]
    expected = areas[keys].join(sales.groupby(keys)[feature_columns].median(), on=keys)[
        feature_columns
    ]
    assert len(feature_columns) == 3 and np.allclose(
        areas.filter(like="median_"), expected
    )
    log_features = np.log1p(areas.filter(like="median_"))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(areas.cluster_id).mean()
    nearest_cluster = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.median_close_price.is_monotonic_increasing
    assert (nearest_cluster == areas.cluster_id).all()
    clusters = pd.read_parquet(tmp_path / "clusters").sort_values("cluster_id")
    assert np.allclose(clusters.filter(like="centre_"), centroids)
    assert clusters.area_count.sum() == len(areas)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, tmp_path, distinct):
    prices = [1e5] * 20 + [1e5 + i for i in range(distinct)]
    areas = (
        {"mls_area_major": f"{n}", "close_price": price}
        for n, price in enumerate(prices)
    )
    sales = with_price_per_sq_ft(feed(spark, *areas))
    assert set(values(run_area_tiers(sales, str(tmp_path)), "cluster_id")) == set(
        range(distinct)
    )


def test_price_index_links_quarters_through_repeat_sales(spark, any_table_size):
    sales_by_parcel = {
        "1": [("2024-01-15", 100), ("2024-04-15", 110), ("2024-05-15", 999)],
        "2": [("2024-04-15", 200), ("2024-07-15", 100)],
        "3": [("2025-01-15", 100), ("2025-04-15", 120)],
        "4": [("2024-01-15", 100), ("2025-01-15", 201)],
        "0-0": [("2024-01-15", 100), ("2025-01-15", 100)],
    }
    sales = [
        (parcel, *sale)
        for parcel, history in sales_by_parcel.items()
        for sale in history
    ]
    columns = ("parcel_number", "close_date", "close_price")
    records = parse_dates(feed(spark, *(dict(zip(columns, sale)) for sale in sales)))
    assert_same_rows(
        compute_price_index(records).collect(),
        [
            (date(2024, 1, 1), 1, 100.0),
            (date(2024, 4, 1), 2, 110.0),
            (date(2024, 7, 1), 1, 55.0),
            (date(2025, 1, 1), 1, None),
            (date(2025, 4, 1), 1, None),
        ],
    )


def test_price_index_handles_thousands_of_quarters(spark):
    def make_sale(parcel, quarter):
        close_date = date(1000 + quarter // 4, 1 + quarter % 4 * 3, 1).isoformat()
        return {
            "parcel_number": f"{parcel}",
            "close_date": close_date,
            "close_price": 1.001**quarter,
        }

    sales = feed(
        spark,
        *(make_sale(n, quarter) for n in range(1, 4_002) for quarter in (n - 1, n)),
    )
    index = [
        value
        for *_, value in collect_sorted_rows(compute_price_index(parse_dates(sales)))
    ]
    assert index == pytest.approx(
        [100 * 1.001**quarter for quarter in range(4_002)], rel=1e-9
    )


def test_price_index_matches_regression_on_individual_sale_pairs(spark, data_dir):
    sales = inputs.load_clean_sales(spark, data_dir).toPandas()
    sales = sales[sales.parcel_number.str.contains("[1-9]", na=False)]
    sales = sales.sort_values(["close_date", "listing_key"])
    sales["quarter"] = sales.close_date.dt.to_period("Q")
    previous_sales = sales.groupby("parcel_number")[["quarter", "close_price"]].shift()
    ratio = sales.close_price / previous_sales.close_price
    is_valid_pair = ratio.between(0.5, 2) & (sales.quarter != previous_sales.quarter)
    sale_dummies, purchase_dummies = (
        pd.get_dummies(side.quarter[is_valid_pair], dtype=float)
        for side in (sales, previous_sales)
    )
    design_matrix = sale_dummies.sub(purchase_dummies, fill_value=0).sort_index(axis=1)
    coefficients = np.linalg.lstsq(
        design_matrix.iloc[:, 1:], np.log(ratio[is_valid_pair])
    )[0]
    expected = zip(
        design_matrix.columns.start_time.date,
        design_matrix.abs().sum(),
        100 * np.exp([0, *coefficients]),
    )
    assert_same_rows(
        models.repeat_sales_index(spark, data_dir).collect(),
        [
            (quarter, int(pair_count), float(index))
            for quarter, pair_count, index in expected
        ],
    )
