"""Data quality flags: boolean columns that mark timeline and location errors in a record."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import null_as_false

COORDINATE_FLAGS = ("missing_coords", "sentinel_coords", "cal_coords")
NEGATIVE_TIMELINE_FLAG = "negative_timeline_flag"
# The only flag for which true means the record is valid.
REGION_FLAG = "is_california"


@dataclass(frozen=True)
class Region:
    """A region matched by one of ``states`` or, regardless of state, by ``postal_prefix``."""

    states: tuple[str, ...]
    postal_prefix: str

    def contains_home(self) -> Column:
        """Return whether the record's address is in the region."""
        matches_state = F.col("state_or_province").isin(*self.states)
        return matches_state | F.col("postal_code").cast("string").startswith(
            self.postal_prefix
        )


CALIFORNIA = Region(states=("CA", "California"), postal_prefix="9")


def timeline_flags(date_order: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Build flags for out-of-order dates and negative days on market.

    ``date_order`` maps each flag name to its expected (earlier, later) pair of date columns.
    """
    flags = {
        name: F.col(earlier) > F.col(later)
        for name, (earlier, later) in date_order.items()
    }
    return flags | {NEGATIVE_TIMELINE_FLAG: F.col("days_on_market") < 0}


def coordinate_flags() -> dict[str, Column]:
    """Build the coordinate error flags. ``cal_coords`` marks a longitude missing its minus sign."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return {
        "missing_coords": F.isnull(latitude) | F.isnull(longitude),
        "sentinel_coords": (latitude == 0) | (longitude == 0),
        "cal_coords": longitude > 0,
    }


def add_flags(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per flag. Conditions that evaluate to null become false."""
    return df.withColumns(
        {name: null_as_false(condition) for name, condition in flags.items()}
    )


def flag_counts(
    flagged_df: DataFrame,
    flags: Collection[str],
    valid_when_true: Collection[str] = (REGION_FLAG,),
) -> DataFrame:
    """Count the checked, true and failing rows for each flag."""
    totals = flagged_df.agg(
        F.count("*").alias("checked_count"),
        *(F.count_if(name).alias(name) for name in flags)
    )
    true_count = F.col("true_count")
    false_count = F.col("checked_count") - true_count
    failing_count = F.when(F.col("flag").isin(*valid_when_true), false_count).otherwise(
        true_count
    )
    per_flag = totals.unpivot("checked_count", list(flags), "flag", "true_count")
    return per_flag.select(
        "flag", "checked_count", "true_count", failing_count.alias("failing_count")
    )
