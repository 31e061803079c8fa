"""Column names and types shared by the listing feed and the sales feed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOLD = "sold"
LISTING = "listing"

LISTING_KEY = "listing_key"
RATE = "rate_30yr_fixed"
SUBTYPE = "property_sub_type"
COUNTY = "county_or_parish"
AREA = "mls_area_major"

LISTING_DATE = "listing_contract_date"
CONTRACT_DATE = "purchase_contract_date"
CLOSE_DATE = "close_date"
DATE_COLUMNS = (CLOSE_DATE, LISTING_DATE, CONTRACT_DATE, "contract_status_change_date")

# Per feed: the date column that determines a record's month, and the primary price column.
FEED_DATE_COLUMNS = {SOLD: CLOSE_DATE, LISTING: LISTING_DATE}
FEED_PRICE_COLUMNS = {SOLD: "close_price", LISTING: "list_price"}

# The declared schema of a property record. Dates remain strings until a job parses them.
RECORD_TYPES = {
    "listing_key": "string",
    "property_type": "string",
    "property_sub_type": "string",
    "county_or_parish": "string",
    "mls_area_major": "string",
    "list_office_name": "string",
    "buyer_office_name": "string",
    "city": "string",
    "state_or_province": "string",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "list_price": "double",
    "original_list_price": "double",
    "close_price": "double",
    "living_area": "double",
    "days_on_market": "double",
    "bedrooms_total": "double",
    "bathrooms_total_integer": "double",
    "lot_size_acres": "double",
    "lot_size_area": "double",
    "year_built": "double",
    "garage_spaces": "double",
    "parking_total": "double",
    "fireplaces_total": "double",
    "pool_private_yn": "boolean",
    "view_yn": "boolean",
    "cooling_yn": "boolean",
    "heating_yn": "boolean",
    "architecture_style": "string",
    "heating": "string",
    "cooling": "string",
    "water_source": "string",
    "listing_contract_date": "string",
    "purchase_contract_date": "string",
    "close_date": "string",
    "contract_status_change_date": "string",
    "mls_status": "string",
    "unparsed_address": "string",
    "parcel_number": "string",
    "association_fee": "double",
    "builder_name": "string",
    "public_remarks": "string",
}

# Derived metric columns added by the jobs.
METRIC_COLUMNS = (
    "price_ratio",
    "close_to_original_list_ratio",
    "price_per_sq_ft",
    "list_price_per_sq_ft",
    "ppsf",
    "year",
    "month",
    "yr_mo",
    "listing_to_contract_days",
    "contract_to_close_days",
)

# Lineage columns for merged feed tables and for records read from raw export files.
FEED_LINEAGE_TYPES = {
    "feed_pos": "bigint",
    "source_file": "string",
    "export_month": "date",
}
EXPORT_LINEAGE_TYPES = {"feed": "string", "file_path": "string", "record_no": "bigint"}

FEED_TYPES = FEED_LINEAGE_TYPES | RECORD_TYPES

# Map column that holds the values of undeclared columns; see :mod:`homefeed.operators.extras`.
EXTRA_CELLS = "extra_cells"


def column_names(
    header_names: Iterable[str], beside: Iterable[str] = ()
) -> dict[str, str]:
    """Map each header name to a non-conflicting column name, normally the header name itself.

    Spark column names are case-insensitive, so underscores are appended to a name that is blank,
    collides with a lineage column or a name in ``beside``, or differs from another only in case.
    """
    used_names = {
        "",
        EXTRA_CELLS,
        *EXPORT_LINEAGE_TYPES,
        *FEED_TYPES,
        *map(str.lower, beside),
    }
    header_to_column = {}
    for name in header_names:
        column = name
        while column not in RECORD_TYPES and column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        header_to_column[name] = column
    return header_to_column


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def column_for_feed(columns: Mapping[str, str]) -> Column:
    """Select the column that ``columns`` maps to each row's feed, in a table of both feeds."""
    cases = [
        F.when(F.col("feed") == feed, F.col(name)) for feed, name in columns.items()
    ]
    return F.coalesce(*cases)


def record_columns(df: DataFrame) -> list[str]:
    """Return the property columns, excluding lineage columns and the extra cells map."""
    excluded_columns = {*FEED_LINEAGE_TYPES, *EXPORT_LINEAGE_TYPES, EXTRA_CELLS}
    return [name for name in df.columns if name not in excluded_columns]


def record_order(df: DataFrame) -> list[Column]:
    """Return the sort keys that order records from oldest to newest.

    In a table that holds both feeds, all sales sort after all listings.
    """
    position_columns = (
        ["feed_pos"] if "feed_pos" in df.columns else ["file_path", "record_no"]
    )
    sort_keys = [F.col(name) for name in position_columns]
    return [F.col("feed") == SOLD, *sort_keys] if "feed" in df.columns else sort_keys
