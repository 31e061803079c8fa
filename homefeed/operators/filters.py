"""Filter predicates for records.

Predicates are column expressions, so the same definition can filter a table, count the rows it
would remove and label rejected rows. As in any ``where`` clause, a null result is treated as false.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from homefeed.functions.expressions import all_of, any_of, column, quote_identifier

RESIDENTIAL = "Residential"

# Western and eastern longitude bounds of California, in degrees.
CALIFORNIA_LONGITUDES = (-124.0, -114.0)


def has_property_type(property_type: str) -> Column:
    """Match the property type exactly (case-sensitive)."""
    return F.col("property_type") == property_type


def is_residential() -> Column:
    """Match homes for sale, excluding leases, land and other property types."""
    return has_property_type(RESIDENTIAL)


def all_not_null(*names: str) -> Column:
    """Match rows where all the named columns are non-null."""
    return all_of(F.isnotnull(quote_identifier(name)) for name in names)


def within_numeric_bounds(
    positive: Sequence[str] = (),
    non_negative: Sequence[str] = (),
    allow_null: bool = False,
) -> Column:
    """Require ``positive`` columns > 0 and ``non_negative`` >= 0. Nulls fail unless ``allow_null``."""
    positive_checks = [column(name) > 0 for name in positive]
    non_negative_checks = [column(name) >= 0 for name in non_negative]
    in_bounds = all_of(positive_checks + non_negative_checks)
    return F.coalesce(in_bounds, F.lit(True)) if allow_null else in_bounds


def within_longitude_band(
    bounds: tuple[float, float] = CALIFORNIA_LONGITUDES,
) -> Column:
    """Match rows with a null latitude or a longitude within ``bounds`` (inclusive)."""
    return F.isnull("latitude") | F.col("longitude").between(*bounds)


def no_flags_set(flags: Iterable[str]) -> Column:
    """Match rows where all the named flag columns are false."""
    return ~any_of(map(column, flags))
