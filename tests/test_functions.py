"""Tests for date, cell and geospatial column expressions, and the expression helpers."""

import math
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homefeed.functions.cells import try_cast_text, finite_or_null, format_plain_decimal
from homefeed.functions.dates import (
    DATE_FORMATS,
    parse_timestamp,
    elapsed_days,
    month_label,
)
from homefeed.functions.expressions import (
    explode_rows,
    column,
    double_lit,
    first_matching_name,
)
from homefeed.functions.geo import EARTH_RADIUS_M, haversine_m


def evaluate(spark, build_expr, inputs):
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return [value for (value,) in df.select(build_expr(F.col("x"))).collect()]


def evaluate_constant(spark, expression):
    return spark.range(1).select(expression).first()[0]


def timestamp_literal(text):
    return F.lit(text).cast("timestamp_ntz")


def as_number(text):
    return try_cast_text(text, "double")


def test_parses_default_date_formats(spark):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "3/4/2024": datetime(2024, 3, 4),
        "03/04/2024": datetime(2024, 3, 4),
        "12/31/9999": datetime(9999, 12, 31),
        "0001-01-01": datetime(1, 1, 1),
    }
    parsed = evaluate(
        spark, lambda text: parse_timestamp(text).cast("string"), valid_dates
    )
    assert parsed == [expected.isoformat(" ") for expected in valid_dates.values()]


def test_invalid_dates_parse_to_null(spark):
    # Synthetic test values.
    non_dates = ["TBD", "", "45291", "2024", "today", None]
    out_of_range_dates = ["2024-02-30", "2023-02-29", "13/1/2024"]
    year_zero = ["0000-00-00", "0000-01-01", "1/1/0000"]
    out_of_range_times = ["2024-01-05 24:00:00", "2024-01-05 10:00:60"]
    malformed_dates = ["1/1/24", "2024-1-5", "２０２４-01-05"]
    malformed_times = [
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00Z",
    ]
    padded = [" 2024-01-05", "2024-01-05 ", "2024-01-05\n"]
    out_of_range = out_of_range_dates + year_zero + out_of_range_times
    invalid = non_dates + out_of_range + malformed_dates + malformed_times + padded
    assert set(evaluate(spark, parse_timestamp, invalid)) == {None}
    assert set(
        evaluate(spark, lambda t: parse_timestamp(t, DATE_FORMATS[::-1]), invalid)
    ) == {None}


def test_date_format_treats_non_pattern_characters_as_literals(spark):
    def parse(text):
        return parse_timestamp(
            text, ["d MMM 'yyyy", "yyyyMMddTHHmm", "[M]d+yyyy"]
        ).cast("string")

    inputs = ["1 Jan '0001", "15821010T2359", "[2]29+2024", "[2]29+2023"]
    expected = [
        "0001-01-01 00:00:00",
        "1582-10-10 23:59:00",
        "2024-02-29 00:00:00",
        None,
    ]
    assert evaluate(spark, parse, inputs) == expected


def test_custom_date_formats_are_tried_in_order_and_ignore_dst(spark):
    def parse(text):
        return parse_timestamp(text, [*DATE_FORMATS, "dd.MM.yyyy HH:mm"]).cast("string")

    inputs = ["10.03.2024 02:30", "2024-01-05", "30.02.2024 00:00"]
    assert evaluate(spark, parse, inputs) == [
        "2024-03-10 02:30:00",
        "2024-01-05 00:00:00",
        None,
    ]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 12:00:00", "2024-01-01 06:00:00", -1),
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00", 0),
        ("2024-03-10 00:00:00", "2024-03-11 00:00:00", 1),
        ("0001-01-01 00:00:00", "9999-12-31 00:00:00", 3_652_058),
    ],
)
def test_elapsed_days_are_floored(spark, start, end, days):
    assert (
        evaluate_constant(
            spark, elapsed_days(timestamp_literal(start), timestamp_literal(end))
        )
        == days
    )


def test_month_label_zero_pads_year(spark):
    assert (
        evaluate_constant(spark, month_label(timestamp_literal("0202-03-31 23:59:59")))
        == "0202-03"
    )


def test_double_cast_accepts_only_decimal_literals(spark):
    valid = {"3": 3.0, "3.0": 3.0, "-.5": -0.5, "+1e3": 1000.0, "007": 7.0}
    invalid = ["$1,250", "12d", " 3", "3\n", "Infinity", "0x10", "1e", "."]
    assert evaluate(spark, as_number, valid) == list(valid.values())
    assert set(evaluate(spark, as_number, invalid)) == {None}


def test_boolean_cast_accepts_only_true_and_false(spark):
    inputs = ["TRUE", "fAlse", "Y", "1", "true ", None]
    booleans = evaluate(spark, lambda text: try_cast_text(text, "boolean"), inputs)
    assert booleans == [True, False, None, None, None, None]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null, inputs) == [1.5, None, None, None, None]


def test_format_plain_decimal_preserves_precision(spark):
    numbers = [
        0.0,
        12_000_000.0,
        -1.2345678912345678e-7,
        1e22,
        5e-324,
        1.7976931348623157e308,
    ]
    formatted = evaluate(spark, format_plain_decimal, numbers)
    assert formatted[:2] == ["0.0", "12000000.0"]
    assert not any("E" in text for text in formatted)
    assert list(map(float, formatted)) == numbers


def test_haversine_handles_antipodes_and_antimeridian(spark):
    antipodal_m = evaluate_constant(spark, haversine_m(*map(F.lit, (0, 0, 0, 180))))
    one_degree_m = evaluate_constant(
        spark, haversine_m(*map(F.lit, (0, 179.5, 0, -179.5)))
    )
    assert antipodal_m == pytest.approx(math.pi * EARTH_RADIUS_M)
    assert one_degree_m == pytest.approx(111_195, abs=1)


@pytest.mark.parametrize("value", [0.1 + 0.2, 5e-324, -math.inf, 3, None])
def test_double_lit_preserves_precision(spark, value):
    assert evaluate_constant(spark, double_lit(value)) == value
    assert evaluate_constant(spark, F.typeof(double_lit(value))) == "double"


@pytest.mark.parametrize(
    "name", ["list_price.1", "a `b` c", "$ per {month}", "${env:HOME}", "*"]
)
def test_column_resolves_names_with_special_characters(spark, name):
    assert spark.sql("VALUES (1, 2)").toDF(name, "other").select(
        column(name)
    ).columns == [name]


def test_first_matching_name_uses_first_true_condition(spark):
    def size_label(number):
        return first_matching_name({"huge": number > 100, "large": number > 10})

    assert evaluate(spark, size_label, [500, 50, 5, None]) == [
        "huge",
        "large",
        None,
        None,
    ]


def test_explode_rows_unpivots_columns(spark):
    generator = explode_rows(
        [{"side": F.lit(name), "value": name} for name in ("low", "high")]
    )
    unpivoted_df = spark.sql("SELECT 1 AS low, 9 AS high").select(generator)
    assert [row.asDict() for row in unpivoted_df.collect()] == [
        {"side": "low", "value": 1},
        {"side": "high", "value": 9},
    ]
