"""Cleaning and validation rules for sales and listings.

Records are intentionally deduplicated before they are filtered on validity: the latest record for
a listing is authoritative, so an invalid update supersedes an older valid record.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import DATE_FORMATS
from homefeed.functions.expressions import all_of
from homefeed.operators.columns import require_columns, select_existing
from homefeed.operators.dedup import keep_last
from homefeed.operators.filters import (
    CALIFORNIA_LONGITUDES,
    is_residential,
    within_longitude_band,
    no_flags_set,
    within_numeric_bounds,
    all_not_null,
)
from homefeed.operators.flags import (
    CALIFORNIA,
    COORDINATE_FLAGS,
    NEGATIVE_TIMELINE_FLAG,
    REGION_FLAG,
    Region,
    add_flags,
    coordinate_flags,
    flag_counts,
    timeline_flags,
)
from homefeed.operators.funnel import initial_stages, build_stage_funnel
from homefeed.operators.outliers import (
    OUTLIER_COLUMNS,
    compute_iqr_fences,
    is_within_fences,
)
from homefeed.operators.parsing import parse_dates
from homefeed.schema import (
    CLOSE_DATE,
    CONTRACT_DATE,
    LISTING_KEY,
    LISTING_DATE,
    LISTING,
    SOLD,
)
from homefeed.storage.scratch import stage_with_count


def filter_residential_with_key(records: DataFrame) -> DataFrame:
    """Return residential records with a non-null listing key, without deduplicating."""
    return records.where(is_residential() & all_not_null(LISTING_KEY))


def current_records(
    records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the latest residential record per key, with dates parsed. Null keys form one group."""
    require_columns(records, [LISTING_KEY, "property_type"])
    return parse_dates(keep_last(records.where(is_residential())), forms=date_formats)


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for a single feed.

    Attributes:
        feed: ``sold`` or ``listing``.
        essential: columns that must be non-null for a record to be usable. Imputation values are
            computed from these records.
        date_order: maps each timeline flag to its expected ``(earlier, later)`` date columns.
        also_required: additional columns that must be non-null in a clean record.
        positive: columns that must be non-null and greater than zero.
        non_negative: columns that must be non-null and at least zero.
        removes_flagged: whether records with timeline or location errors are dropped rather than
            only flagged.
        region: the region a property must be in; ``None`` disables the check.
        longitudes: if set, a final stage drops properties outside this longitude range, and those
            with a non-null but invalid living area or days on market.
    """

    feed: str
    essential: tuple[str, ...]
    date_order: Mapping[str, tuple[str, str]]
    also_required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    removes_flagged: bool = True
    region: Region | None = CALIFORNIA
    longitudes: tuple[float, float] | None = None

    @property
    def needed_columns(self) -> list[str]:
        """The input columns required by the rules."""
        base_cols = [
            LISTING_KEY,
            "property_type",
            "latitude",
            "longitude",
            "living_area",
            "days_on_market",
        ]
        value_cols = [
            *self.essential,
            *self.also_required,
            *self.positive,
            *self.non_negative,
        ]
        date_cols = [date_col for pair in self.date_order.values() for date_col in pair]
        address_cols = ["state_or_province", "postal_code"] if self.region else []
        return list(dict.fromkeys(base_cols + value_cols + date_cols + address_cols))

    @cached_property
    def flags(self) -> dict[str, Column]:
        """The flag expressions, keyed by output column name."""
        flags = timeline_flags(self.date_order) | coordinate_flags()
        if self.region:
            flags[REGION_FLAG] = self.region.contains_home()
        return flags

    @cached_property
    def stages(self) -> dict[str, Column]:
        """The filter predicates for flagged records, keyed by stage name in application order."""
        stages = {"required": all_not_null(*self.essential, *self.also_required)}
        if self.positive or self.non_negative:
            stages["numeric"] = within_numeric_bounds(self.positive, self.non_negative)
        if self.removes_flagged:
            in_region = F.col(REGION_FLAG) if self.region else F.lit(True)
            stages["timeline"] = no_flags_set(
                [*self.date_order, NEGATIVE_TIMELINE_FLAG]
            )
            stages["location"] = no_flags_set(COORDINATE_FLAGS) & in_region
        if self.longitudes:
            in_bounds = within_numeric_bounds(
                ["living_area"], ["days_on_market"], allow_null=True
            )
            stages["bounds"] = in_bounds & within_longitude_band(self.longitudes)
        return stages

    @cached_property
    def passes(self) -> Column:
        """A predicate that is true when a flagged record passes every stage."""
        return all_of(self.stages.values())

    def flag(
        self, records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
    ) -> DataFrame:
        """Return the latest residential records with flag columns, keeping invalid records."""
        require_columns(records, self.needed_columns)
        return add_flags(current_records(records, date_formats), self.flags)

    def clean(self, records: DataFrame) -> DataFrame:
        """Return the latest residential records that pass every stage.

        The rules are evaluated before the single deduplication shuffle, so only their boolean
        result needs to be shuffled rather than every column they read.
        """
        require_columns(records, self.needed_columns)
        flagged_df = add_flags(
            parse_dates(filter_residential_with_key(records)), self.flags
        )
        validated_df = flagged_df.withColumn("_passes", self.passes)
        return keep_last(validated_df).where("_passes").drop("_passes")

    def flag_counts(self, flagged_df: DataFrame) -> DataFrame:
        """Count how often each flag is set among records that pass the ``required`` stage."""
        return flag_counts(flagged_df.where(self.stages["required"]), self.flags)

    def funnel(
        self, records: DataFrame, flagged_df: DataFrame, **extra_stages: Column
    ) -> DataFrame:
        """Count the rows remaining after each stage, from raw ``records`` through ``extra_stages``."""
        post_dedup_stages = {"latest": F.lit(True), **self.stages, **extra_stages}
        return build_stage_funnel(
            initial_stages(records), (flagged_df, post_dedup_stages)
        )

    def funnel_without_outliers(self, records: DataFrame) -> DataFrame:
        """Build the full stage funnel for a feed, with outlier removal as the final stage."""
        filter_cols = [*self.needed_columns, *self.flags, *OUTLIER_COLUMNS]
        flagged_df, row_count = stage_with_count(
            select_existing(self.flag(records), filter_cols)
        )
        fences = compute_iqr_fences(flagged_df.where(self.passes), row_count=row_count)
        return self.funnel(records, flagged_df, no_outliers=is_within_fences(fences))


_COUNT_COLUMNS = ("days_on_market", "bedrooms_total", "bathrooms_total_integer")

SALES = CleaningRules(
    feed=SOLD,
    essential=(LISTING_KEY, "close_price", CLOSE_DATE, "city"),
    date_order={
        "listing_after_close_flag": (LISTING_DATE, CLOSE_DATE),
        "purchase_after_close_flag": (CONTRACT_DATE, CLOSE_DATE),
    },
    positive=("close_price", "living_area"),
    non_negative=_COUNT_COLUMNS,
)

# Validate the listing date against the contract date instead of the close date.
SALES_LISTED_BEFORE_CONTRACT = replace(
    SALES,
    date_order={
        **SALES.date_order,
        "listing_after_close_flag": (LISTING_DATE, CONTRACT_DATE),
    },
)

# Flag timeline and coordinate errors without dropping the records, and skip the region check.
SALES_WITH_ERRORS_KEPT = replace(
    SALES_LISTED_BEFORE_CONTRACT, removes_flagged=False, region=None
)

# An unpriced listing may have a list price of zero, and a new one may have null days on market.
LISTINGS = CleaningRules(
    feed=LISTING,
    essential=(LISTING_KEY, "list_price", "city"),
    date_order={"contract_before_listing_flag": (LISTING_DATE, CONTRACT_DATE)},
    also_required=("living_area",),
    longitudes=CALIFORNIA_LONGITUDES,
)

# Apply the same numeric bounds to listings as to sales.
LISTINGS_STRICT = replace(
    LISTINGS, positive=("list_price", "living_area"), non_negative=_COUNT_COLUMNS
)

LISTINGS_WITH_ERRORS_KEPT = replace(LISTINGS_STRICT, removes_flagged=False, region=None)
