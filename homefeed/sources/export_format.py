"""File naming and CSV format conventions of a listing service's exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.dates import DATE_FORMATS
from homefeed.functions.expressions import first_matching_name
from homefeed.operators.columns import rename_columns
from homefeed.operators.extras import expand_extra_columns
from homefeed.schema import (
    EXPORT_LINEAGE_TYPES,
    FEED_LINEAGE_TYPES,
    LISTING,
    METRIC_COLUMNS,
    RECORD_TYPES,
    SOLD,
)

# Null markers commonly written by spreadsheets and data tools.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ACRONYMS = ("ppsf", "yn")
_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def _to_camel_case(name: str) -> str:
    words = name.split("_")
    return "".join(
        word.upper() if word in _ACRONYMS else word.capitalize() for word in words
    )


# For services that write ``ListPrice`` for ``list_price``. They capitalize MLS inconsistently.
CAMEL_CASE_HEADERS = {
    **{name: _to_camel_case(name) for name in (*RECORD_TYPES, *METRIC_COLUMNS)},
    "mls_area_major": "MLSAreaMajor",
    "mls_status": "MlsStatus",
}


@dataclass(frozen=True)
class ExportFormat:
    """The export conventions of one listing service.

    Attributes:
        patterns: case-sensitive file name glob per feed, with ``*`` and ``?`` as wildcards.
        encoding: any ASCII-compatible encoding.
        headers: mapping from canonical column name to the service's header, where they differ.
            Columns are renamed on read, and renamed back in the CSV exports that jobs write.
        missing_cells: cell values that are read as null.
        date_forms: date formats to try in order; the first one that matches is used.
    """

    patterns: Mapping[str, str] = field(
        default_factory=lambda: {SOLD: "Sold*.csv", LISTING: "Listing*.csv"}
    )
    encoding: str = "ISO-8859-1"
    headers: Mapping[str, str] = field(default_factory=dict)
    missing_cells: Sequence[str] = NULL_VALUES
    date_forms: Sequence[str] = DATE_FORMATS

    def feed_of(self, path: Column | str) -> Column:
        """Return the feed a file belongs to, or null if its name matches no pattern."""
        file_name = F.substring_index(path, "/", -1)
        like_patterns = {
            feed: pattern.translate(_GLOB_TO_LIKE)
            for feed, pattern in self.patterns.items()
        }
        return first_matching_name(
            {feed: file_name.like(pattern) for feed, pattern in like_patterns.items()}
        )

    def header_names(self, header: Sequence[str]) -> list[str]:
        """Map a header to canonical names, suffixing duplicates as ``name.1``, ``name.2``, etc."""
        canonical_names = {
            source: canonical for canonical, source in self.headers.items()
        }
        names: dict[str, None] = {}
        for cell in header:
            name = base_name = canonical_names.get(cell, cell)
            suffix = 0
            while name in names:
                suffix += 1
                name = f"{base_name}.{suffix}"
            names[name] = None
        return list(names)

    def as_export(self, records_df: DataFrame) -> DataFrame:
        """Expand extra columns, drop lineage columns, and restore the service's header names."""
        export_df = expand_extra_columns(records_df).drop(
            *FEED_LINEAGE_TYPES, *EXPORT_LINEAGE_TYPES
        )
        parts = (name.partition(".") for name in export_df.columns)
        return rename_columns(
            export_df,
            [
                self.headers.get(base, base) + dot + suffix
                for base, dot, suffix in parts
            ],
        )
