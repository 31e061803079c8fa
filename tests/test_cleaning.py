"""Tests for filters, flags, deduplication, imputation and metrics on hand-built records."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from homefeed.operators import metrics
from homefeed.operators.columns import (
    MissingColumnError,
    drop_suffix_columns,
    nan_as_null,
    rename_columns,
    union_by_name,
    union_feeds,
)
from homefeed.operators.dedup import (
    find_duplicates,
    keep_first,
    keep_last,
    keep_last_with_count,
)
from homefeed.operators.filters import (
    is_residential,
    within_longitude_band,
    within_numeric_bounds,
)
from homefeed.operators.flags import (
    CALIFORNIA,
    COORDINATE_FLAGS,
    Region,
    add_flags,
    coordinate_flags,
)
from homefeed.operators.impute import impute_missing
from homefeed.operators.parsing import parse_dates
from homefeed.operators.rates import (
    compute_monthly_rates,
    with_monthly_rate,
    with_rate_if_available,
)
from homefeed.plans import cleaning
from tests.support import feed, collect_sorted_rows, values


def collect_feed_positions(df):
    return values(df, "feed_pos")


def test_residential_filter_requires_exact_match(spark):
    property_types = [
        "Residential",
        "residential",
        "Residential ",
        "ResidentialLease",
        None,
    ]
    df = feed(spark, *({"property_type": value} for value in property_types))
    assert collect_feed_positions(df.where(is_residential())) == [0]


def test_numeric_bounds_reject_nulls_unless_allowed(spark):
    days = (0, -1, None, float("nan"))
    df = nan_as_null(feed(spark, *({"days_on_market": value} for value in days)))
    assert collect_feed_positions(
        df.where(within_numeric_bounds([], ["days_on_market"]))
    ) == [0]
    in_bounds_or_null = within_numeric_bounds([], ["days_on_market"], allow_null=True)
    assert collect_feed_positions(df.where(in_bounds_or_null)) == [0, 2, 3]


def test_longitude_band_is_inclusive_and_keeps_rows_with_null_latitude(spark):
    coordinates = [(34, -124), (34, -114), (34, -124.25), (None, 10), (34, None)]
    df = feed(spark, *({"latitude": lat, "longitude": lon} for lat, lon in coordinates))
    assert collect_feed_positions(df.where(within_longitude_band())) == [0, 1, 3]


def test_region_matches_on_state_or_postal_code(spark):
    locations = [("NV", "97201"), ("CA", None), ("ca", "89101"), (None, None)]
    df = feed(
        spark, *({"state_or_province": s, "postal_code": p} for s, p in locations)
    )
    flagged_df = add_flags(df, {"inside": CALIFORNIA.contains_home()})
    assert collect_sorted_rows(flagged_df, "feed_pos", "inside") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_coordinate_flags_are_never_null(spark):
    coordinates = [(34, -118), (None, None), (0, None), (34, 118)]
    df = feed(spark, *({"latitude": lat, "longitude": lon} for lat, lon in coordinates))
    assert collect_sorted_rows(
        add_flags(df, coordinate_flags()), "feed_pos", *COORDINATE_FLAGS
    ) == [
        (0, False, False, False),
        (1, True, False, False),
        (2, True, True, False),
        (3, False, False, True),
    ]


def test_dedup_orders_by_feed_position_and_groups_null_keys(spark):
    df = feed(spark, *({"listing_key": key} for key in ("7", None, "7", "7 ", None)))
    assert collect_feed_positions(keep_last(df)) == [2, 3, 4]
    assert collect_feed_positions(keep_last(keep_last(df.repartition(3)))) == [2, 3, 4]
    assert collect_feed_positions(keep_first(df)) == [0, 1, 3]


def test_dedup_prefers_sale_over_listing(spark):
    sale_df, listing_df = (
        feed(spark, {"listing_key": "7", "feed_pos": pos}) for pos in (1, 99)
    )
    assert values(
        keep_last(union_feeds({"sold": sale_df, "listing": listing_df})), "feed"
    ) == ["sold"]


def test_version_counts_are_summed_across_batches(spark):
    df = feed(spark, *[{"listing_key": "7"}] * 4, {"listing_key": "7", "city": None})
    batches = (
        keep_last_with_count(df.where(f"feed_pos % 2 = {parity}")) for parity in (0, 1)
    )
    merged_df = keep_last_with_count(union_by_name(batches))
    assert collect_sorted_rows(merged_df, "feed_pos", "city", "version_count") == [
        (4, None, 5)
    ]


def test_find_duplicates_excludes_first_occurrence(spark, any_route):
    df = feed(spark, {}, *[{"listing_key": None}] * 10)
    assert collect_sorted_rows(
        find_duplicates(df), "occurrence", "first_record.feed_pos", "is_last"
    ) == [(occurrence, 1, occurrence == 10) for occurrence in range(2, 11)]


def test_dedup_runs_after_property_type_filter_and_before_validation(spark):
    df = feed(
        spark,
        {"listing_key": "hidden"},
        {"listing_key": "hidden", "city": None},
        {"listing_key": "stays"},
        {"listing_key": "stays", "property_type": "Land"},
    )
    assert collect_feed_positions(cleaning.SALES.clean(df)) == [2]


EDGE_CASE_RECORDS = {
    "no offer date": {"purchase_contract_date": None},
    "listed after offer": {"listing_contract_date": "2024-02-15"},
    "listed after close": {
        "listing_contract_date": "2024-04-01",
        "purchase_contract_date": None,
    },
    "unreadable close": {"close_date": "TBD"},
    "unpriced": {"list_price": 0.0},
    "no days": {"days_on_market": None},
    "no coordinates": {"latitude": None, "longitude": None},
    "far west": {"longitude": -130.0},
    "elsewhere": {"state_or_province": "NV", "postal_code": "89101"},
}


@pytest.mark.parametrize(
    ("rules", "removed"),
    [
        (
            cleaning.SALES,
            {
                "listed after close",
                "unreadable close",
                "no days",
                "no coordinates",
                "elsewhere",
            },
        ),
        (
            cleaning.SALES_LISTED_BEFORE_CONTRACT,
            {
                "listed after offer",
                "unreadable close",
                "no days",
                "no coordinates",
                "elsewhere",
            },
        ),
        (cleaning.SALES_WITH_ERRORS_KEPT, {"unreadable close", "no days"}),
        (
            cleaning.LISTINGS,
            {"listed after offer", "no coordinates", "far west", "elsewhere"},
        ),
        (
            cleaning.LISTINGS_STRICT,
            {"listed after offer", "no coordinates", "far west", "elsewhere"}
            | {"unpriced", "no days"},
        ),
        (cleaning.LISTINGS_WITH_ERRORS_KEPT, {"far west", "unpriced", "no days"}),
    ],
)
def test_each_rule_set_removes_expected_records(spark, rules, removed):
    df = feed(
        spark,
        *(
            {"listing_key": key, **override}
            for key, override in EDGE_CASE_RECORDS.items()
        ),
    )
    assert (
        set(values(rules.clean(df), "listing_key")) == set(EDGE_CASE_RECORDS) - removed
    )
    pruned_df = df.select("feed_pos", *rules.needed_columns)
    assert (
        set(values(rules.clean(pruned_df), "listing_key"))
        == set(EDGE_CASE_RECORDS) - removed
    )


def test_cleaning_region_is_configurable(spark):
    nevada_rules = replace(
        cleaning.SALES, region=Region(states=("NV",), postal_prefix="89")
    )
    assert collect_feed_positions(
        nevada_rules.clean(feed(spark, {}, EDGE_CASE_RECORDS["elsewhere"]))
    ) == [1]


def test_cleaning_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnError, match="latitude"):
        cleaning.SALES.clean(feed(spark, {}).drop("latitude"))


def test_imputes_nulls_by_column_group_and_skips_absent_columns(spark, any_table_size):
    df = feed(spark, {"year_built": 1999, "heating": ""}, {"year_built": 2000}, {})
    imputed_df = impute_missing(df.drop("parking_total"))
    assert collect_sorted_rows(
        imputed_df, "year_built", "lot_size_area", "garage_spaces", "view_yn", "heating"
    ) == [
        (1999.0, None, 0.0, False, ""),
        (1999.5, None, 0.0, False, "Unknown"),
        (2000.0, None, 0.0, False, "Unknown"),
    ]


def test_strict_parsing_raises_on_malformed_date_but_allows_null(spark):
    null_date_df = parse_dates(feed(spark, {"close_date": None}), strict=True)
    assert values(null_date_df, "close_date") == [None]
    with pytest.raises(PySparkException, match="unreadable date in close_date: TBD"):
        parse_dates(feed(spark, {"close_date": "TBD"}), strict=True).collect()


def test_price_ratios_are_null_for_zero_divisor(spark):
    df = feed(spark, {"original_list_price": 0.0}, {"original_list_price": 980_000.0})
    ratios = collect_sorted_rows(
        metrics.with_price_ratios(df), "price_ratio", "close_to_original_list_ratio"
    )
    assert ratios == [(None, None), (0.5, 0.5)]


def test_ppsf_falls_back_to_list_price_per_column_or_optionally_per_row(spark):
    unsold_df = feed(spark, {"close_price": None})
    assert values(metrics.with_ppsf(unsold_df), "ppsf") == [None]
    assert values(metrics.with_ppsf(unsold_df, per_row=True), "ppsf") == [500.0]
    assert values(metrics.with_ppsf(unsold_df.drop("close_price")), "ppsf") == [500.0]


def test_activity_month_falls_back_to_listing_date_per_row(spark):
    df = parse_dates(feed(spark, {}, {"close_date": None}))
    assert values(metrics.with_activity_month(df), "yr_mo") == ["2024-01", "2024-03"]


def test_durations_are_returned_as_days_or_intervals(spark):
    sale_df = parse_dates(feed(spark, {"close_date": "2024-02-03 06:00:00"}))
    assert values(metrics.with_durations(sale_df), "contract_to_close_days") == [2]
    interval_df = metrics.with_durations(sale_df, as_interval=True)
    assert values(interval_df, "contract_to_close_days") == [timedelta(days=2, hours=6)]
    assert (
        "contract_to_close_days"
        not in metrics.with_durations(sale_df.drop("close_date")).columns
    )


def test_rate_join_matches_only_same_month(spark):
    weekly_rates_df = spark.sql(
        "VALUES (DATE '2024-03-07', 6D), (DATE '2024-03-14', 7D),"
        " (DATE '2024-03-21', double('NaN'))"
    ).toDF("observation_date", "rate_30yr_fixed")
    sales_df = parse_dates(
        feed(spark, {}, {"close_date": "2024-04-01"}, {"close_date": None})
    )
    joined_df = with_monthly_rate(
        sales_df, compute_monthly_rates(weekly_rates_df), "close_date"
    )
    assert collect_sorted_rows(joined_df, "year_month", "rate_30yr_fixed") == [
        (None, None),
        (date(2024, 3, 1), 6.5),
        (date(2024, 4, 1), None),
    ]
    assert (
        with_rate_if_available(sales_df, None, "close_date").columns == sales_df.columns
    )


def test_columns_are_renamed_dropped_and_unioned_by_name(spark):
    first_df = rename_columns(spark.sql("VALUES (1, 2, 3)"), ["x", "y", "x.1"])
    second_df = rename_columns(
        spark.sql("VALUES (20, 10, 30) AS t(y, a, z)"), {"a": "x"}
    )
    union_df = union_by_name([drop_suffix_columns(first_df), second_df])
    assert collect_sorted_rows(union_df) == [(1, 2, None), (10, 20, 30)]
