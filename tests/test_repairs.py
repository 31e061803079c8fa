"""Tests for coordinate and label repair, plus analysis edge cases missing from the shared data."""

from datetime import date

from homefeed.operators.drift import compute_value_drift
from homefeed.operators.parsing import parse_dates
from homefeed.plans.financing import compute_mortgage_payments
from homefeed.plans.lifecycle import compute_time_to_offer_curves
from homefeed.plans.repairs import run_coordinate_repair, run_label_standardization
from tests.support import assert_same_rows, feed, collect_sorted_rows, values


def test_coordinate_repair_applies_fallbacks_in_order(spark, tmp_path):
    def make_record(key, latitude, longitude, postal_code="90001"):
        location = {
            "latitude": latitude,
            "longitude": longitude,
            "postal_code": postal_code,
        }
        return {"listing_key": key, **location}

    listings = feed(
        spark,
        make_record("good", 34.0, -118.0, "90001-1234"),
        make_record("sign", 35.0, 119.0),
        make_record("swapped", -120.0, 36.0),
        make_record("history", 37.0, -121.0),
        make_record("history", 37.0, -10.0),
        make_record("history", 0.0, -121.0),
        make_record("postal", None, None),
        make_record("none", 0.0, 0.0, "9000"),
    )
    feeds = {
        "listing": listings,
        "sold": feed(spark, make_record("postal", 33.0, -117.0)),
    }
    repaired_df = run_coordinate_repair(feeds, str(tmp_path)).where("feed = 'listing'")
    assert collect_sorted_rows(
        repaired_df, "repair", "latitude", "repaired_latitude", "repaired_longitude"
    ) == [
        (None, 34.0, 34.0, -118.0),
        ("history", 0.0, 37.0, -121.0),
        ("none", 0.0, None, None),
        ("postal_code", None, 33.5, -117.5),
        ("sign", 35.0, 35.0, -119.0),
        ("swapped", -120.0, 36.0, -120.0),
    ]


def test_most_frequent_cleaned_spelling_becomes_canonical_label(spark, tmp_path):
    # Synthetic names, some with deliberate encoding errors (mojibake).
    cities = ["CAÑON", "CaÃ±on", " Cañon ", "Canon", "b", "B", "Ã\x83±", "", " ", None]
    listings = feed(
        spark, *({"city": city} for city in cities), {"property_type": "Land"}
    )
    mapping = run_label_standardization({"listing": listings}, str(tmp_path))
    assert collect_sorted_rows(mapping.where("raw_label = 'CAÑON'")) == [
        ("city", "CAÑON", "Cañon", 1, 3)
    ]
    output_df = spark.read.parquet(f"{tmp_path}/listing")
    assert output_df.columns == listings.columns
    assert values(output_df, "city") == [
        None,
        "",
        "",
        "B",
        "B",
        "Canon",
        *["Cañon"] * 3,
        "Ã±",
    ]


def test_mortgage_payment_uses_latest_valid_rate_regardless_of_age(spark):
    rate_rows = [
        (date(2020, 1, 2), 6.0),
        (date(2024, 1, 4), 0.0),
        (date(2024, 3, 1), 12.0),
    ]
    weekly_rates = spark.createDataFrame(
        rate_rows, "observation_date date, rate_30yr_fixed double"
    )
    offer_dates = ("2024-02-29 23:59:59", "2020-01-01")
    sales = feed(
        spark,
        *({"purchase_contract_date": d, "close_price": 125_000.0} for d in offer_dates),
    )
    assert_same_rows(
        compute_mortgage_payments(parse_dates(sales), weekly_rates)
        .drop("close_price")
        .collect(),
        [
            ("key0", 6.0, 12.0, 599.5505251528, 1028.6125969255),
            ("key1", None, 12.0, None, 1028.6125969255),
        ],
    )


def test_listing_without_offer_is_right_censored(spark, any_table_size):
    observations = [
        (1.9, "2024-02-01"),
        (1.0, None),
        (2.0, None),
        (3.0, "2024-02-01"),
        (1e19, None),
    ]
    listings = feed(
        spark,
        *(
            {"days_on_market": days, "purchase_contract_date": offer_date}
            for days, offer_date in observations
        ),
    )
    assert_same_rows(
        compute_time_to_offer_curves(
            listings.selectExpr("*", "'listing' AS feed")
        ).collect(),
        [
            ("North", 1, 4, 1, 1, 0.75),
            ("North", 2, 2, 0, 1, 0.75),
            ("North", 3, 1, 1, 0, 0.0),
        ],
    )


def test_drift_compares_against_previous_period_with_finite_values(spark):
    values_by_period = {1: [1, 2], 2: [1, 1, 2, 2], 3: [float("inf")], 4: [2, 3, 4, 5]}
    rows = [
        (period, float(value))
        for period, period_values in values_by_period.items()
        for value in period_values
    ]
    assert collect_sorted_rows(
        compute_value_drift(
            spark.createDataFrame(rows, "t int, x double"), [], "t", ["x"]
        )
    ) == [
        ("x", 1, 2, 1.5, None, None),
        ("x", 2, 4, 1.5, 1, 0.0),
        ("x", 4, 4, 3.5, 2, 0.75),
    ]
