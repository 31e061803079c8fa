"""Jobs that repair invalid coordinates and inconsistent labels instead of dropping records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.expressions import explode_rows, first_matching_name
from homefeed.operators.columns import union_by_name, union_feeds
from homefeed.operators.dedup import keep_last
from homefeed.operators.filters import CALIFORNIA_LONGITUDES, is_residential
from homefeed.operators.skew import LookupTable
from homefeed.operators.summaries import median, summarize
from homefeed.plans.cleaning import filter_residential_with_key
from homefeed.schema import AREA, COUNTY, LISTING_KEY, SUBTYPE
from homefeed.storage.outputs import write_outputs, write_table
from homefeed.storage.scratch import stage

# Maps each segment column to its label kind. Listing and buyer offices share one set of labels.
LABEL_KINDS = {
    SUBTYPE: "subtype",
    COUNTY: "county",
    AREA: "area",
    "city": "city",
    "list_office_name": "office",
    "buyer_office_name": "office",
}

_POSTAL_DIGITS = 5


def _point_if_plausible(latitude: Column, longitude: Column) -> Column:
    """Return the point if it is north of the equator and within California's longitudes, else null."""
    is_plausible = (
        (latitude > 0) & (latitude <= 90) & longitude.between(*CALIFORNIA_LONGITUDES)
    )
    return F.when(
        is_plausible, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def run_coordinate_repair(feeds: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write the latest record per key to ``located``, with original and repaired coordinates.

    ``repair`` is null if the coordinates pass cleaning. Otherwise it names the first strategy that
    yields a plausible point: ``sign`` (negate the longitude), ``swapped`` (swap the coordinates),
    ``history`` (the key's latest plausible point) or ``postal_code`` (the postal code's median
    point). It is ``none`` if they all fail. Only original points are used to repair other records.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    keys = ["feed", LISTING_KEY]
    original_point = _point_if_plausible(latitude, longitude)
    zip_prefix = F.substring("postal_code", 1, _POSTAL_DIGITS)
    zip_code = F.when(F.length(zip_prefix) == _POSTAL_DIGITS, zip_prefix)
    records = filter_residential_with_key(union_feeds(feeds))
    latest = stage(keep_last(records, keys).withColumn("_zip", zip_code))

    valid_points = latest.where(original_point.isNotNull() & F.isnotnull("_zip"))
    medians = {
        "_zip_latitude": median("latitude"),
        "_zip_longitude": median("longitude"),
    }
    zip_centers = LookupTable(summarize(valid_points, ["_zip"], medians), ["_zip"])
    latest_plausible = keep_last(records.where(original_point.isNotNull()), keys)
    joined = zip_centers.join(latest, "left").join(
        latest_plausible.select(*keys, original_point.alias("_earlier")), keys, "left"
    )

    candidates = {
        "sign": _point_if_plausible(latitude, -longitude),
        "swapped": _point_if_plausible(longitude, latitude),
        "history": F.col("_earlier"),
        "postal_code": _point_if_plausible(*map(F.col, medians)),
    }
    needs_repair = (
        F.isnull(latitude) | (latitude == 0) | F.isnull(longitude) | (longitude >= 0)
    )
    strategy = F.coalesce(
        first_matching_name(
            {name: point.isNotNull() for name, point in candidates.items()}
        ),
        F.lit("none"),
    )
    repaired_columns = {
        f"repaired_{name}": F.when(
            needs_repair, F.coalesce(*candidates.values())[name]
        ).otherwise(original)
        for name, original in (("latitude", latitude), ("longitude", longitude))
    }
    located = joined.withColumns(
        {"repair": F.when(needs_repair, strategy), **repaired_columns}
    )
    return write_table(located.drop("_zip", "_earlier", *medians), f"{output}/located")


def normalize_label(label: Column) -> Column:
    """Trim the label and fix one level of mojibake in its accented characters.

    UTF-8 decoded as ISO-8859-1 yields ``Ã`` followed by a code point 64 below the intended one.
    ``Ã`` itself is restored last so that it cannot form a new pair with the next character.
    """

    def fix_mojibake(text: Column, code_point: Column) -> Column:
        return F.replace(
            text, F.concat(F.lit("Ã"), F.char(code_point - 64)), F.char(code_point)
        )

    code_points = F.array_append(
        F.array_remove(F.sequence(F.lit(0xC0), F.lit(0xFF)), ord("Ã")), ord("Ã")
    )
    return F.trim(F.aggregate(code_points, label, fix_mojibake))


def build_label_mapping(records: DataFrame) -> DataFrame:
    """Map each raw label to its most frequent normalized spelling, matching by kind and ignoring case."""
    label_rows = [
        {"label_kind": F.lit(kind), "raw_label": name}
        for name, kind in LABEL_KINDS.items()
    ]
    grouped_labels = (
        records.select(explode_rows(label_rows))
        .dropna()
        .groupBy("label_kind", "raw_label")
    )
    labels = stage(
        grouped_labels.agg(F.count("*").alias("use_count"))
        .withColumn("tidy", normalize_label(F.col("raw_label")))
        .withColumn("lowered", F.lower("tidy"))
    )
    match_keys = ["label_kind", "lowered"]
    spelling_counts = labels.groupBy(*match_keys, "tidy").agg(
        F.sum("use_count").alias("uses"), F.count("*").alias("variants")
    )
    standard_labels = spelling_counts.groupBy(*match_keys).agg(
        F.min_by("tidy", F.struct(-F.col("uses"), "tidy")).alias("standard_label"),
        F.sum("variants").alias("variant_count"),
    )
    output_columns = (
        "label_kind",
        "raw_label",
        "standard_label",
        "use_count",
        "variant_count",
    )
    return LookupTable(standard_labels, match_keys).join(labels).select(*output_columns)


def run_label_standardization(feeds: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write the label ``mapping`` and each feed's residential rows with standardized labels."""
    residential = {
        feed: records.where(is_residential()) for feed, records in feeds.items()
    }
    mapping = write_table(
        build_label_mapping(union_by_name(residential.values())), f"{output}/mapping"
    )
    changed_labels = mapping.where("standard_label != raw_label").drop(
        "use_count", "variant_count"
    )
    label_lookup = LookupTable(
        changed_labels.toDF("_kind", "_raw", "_standard"), ["_kind", "_raw"]
    )

    def standardize_labels(records: DataFrame) -> DataFrame:
        for name, kind in LABEL_KINDS.items():
            with_join_keys = records.withColumns(
                {"_kind": F.lit(kind), "_raw": F.col(name)}
            )
            records = label_lookup.join(with_join_keys, "left").withColumn(
                name, F.coalesce("_standard", name)
            )
            records = records.drop(*label_lookup.table.columns)
        return records

    tables = {
        feed: standardize_labels(records) for feed, records in residential.items()
    }
    write_outputs(mapping.sparkSession, output, tables)
    return mapping
