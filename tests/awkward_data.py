"""A small data folder, made up for the tests, in which odd values are common instead of rare."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from homefeed.schema import DATE_COLUMNS, RECORD_TYPES
from tests.support import VALID_RECORD, make_feed_table

_EDGE_CASE_NUMBERS = (None, math.nan, 0.0, -0.0, -1.0, 0.5, 1e9)
_EDGE_CASE_STRINGS = (None, "", " ", "NA", "é", 'a,"b"\r\nc\\', "😀", "￮")
_EDGE_CASE_DATES = (
    None,
    "",
    "TBD",
    "2024-02-30",
    "45291",
    "0001-01-01",
    "1582-10-10",
    "12/31/9999",
)


def _generate_record(rng: random.Random) -> dict:
    listing_date = datetime(2024, 6, 1) + timedelta(hours=rng.randrange(24 * 300))
    contract_date = listing_date + timedelta(hours=rng.randrange(-24, 24 * 40))
    close_date = contract_date + timedelta(hours=rng.randrange(-24, 24 * 40))
    date_format = rng.choice(
        ["{:%Y-%m-%d}", "{:%Y-%m-%d %H:%M:%S}", "{0.month}/{0.day}/{0.year}"]
    )
    price = 1000.0 * round(rng.lognormvariate(6, 0.7))
    record = VALID_RECORD | {
        "listing_key": rng.choice(
            ["hot", f"{rng.randrange(500)}", f"{rng.randrange(500)}"]
        ),
        "county_or_parish": rng.choice(["North", "North", "north", "South"]),
        "mls_area_major": f"area {rng.randrange(6)}",
        "list_office_name": f"office {rng.randrange(14)}",
        "buyer_office_name": f"office {rng.randrange(3)}",
        "mls_status": rng.choice(["Closed", "Active"]),
        "latitude": 34 + rng.randrange(12) / 100,
        "list_price": price + rng.choice([0, 5000]),
        "close_price": price,
        "living_area": float(rng.randrange(600, 3000)),
        "days_on_market": float(rng.randrange(90)),
        "year_built": float(rng.randrange(1950, 2020)),
        "parcel_number": f"{rng.randrange(300):04}",
        "unparsed_address": f"{rng.randrange(900)} {rng.choice(['Elm', 'ELM '])}",
        **dict(
            zip(
                DATE_COLUMNS,
                map(
                    date_format.format,
                    (close_date, listing_date, contract_date, close_date),
                ),
            )
        ),
    }
    for name, data_type in RECORD_TYPES.items():
        if rng.random() < 0.04:
            edge_cases = {
                "double": _EDGE_CASE_NUMBERS,
                "string": _EDGE_CASE_STRINGS,
                "boolean": (True, False),
            }[data_type]
            record[name] = rng.choice(
                _EDGE_CASE_DATES if name in DATE_COLUMNS else edge_cases
            )
    return record


def _generate_feed(rng: random.Random, num_rows: int, months: list[date]) -> pa.Table:
    records = []
    for feed_pos in rng.sample(range(-num_rows, 10 * num_rows), num_rows):
        month = rng.choice(months)
        source_metadata = {
            "feed_pos": feed_pos,
            "export_month": month,
            "source_file": f"{month}.csv",
        }
        records.append(_generate_record(rng) | source_metadata)
    return make_feed_table(records)


def _generate_export(rng: random.Random) -> bytes:
    header = [name for name in RECORD_TYPES if rng.random() > 0.02] + [
        "list_price",
        "tax_year",
    ]
    rng.shuffle(header)
    rows = [
        [record.get(name) for name in header]
        for record in (_generate_record(rng) for _ in range(40))
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([header, *rows, [], rows[0][:-5]])
    return buffer.getvalue().encode("ISO-8859-1", errors="replace")


def _generate_export_files(rng: random.Random) -> pa.Table:
    folders = ("", "_resent/", "a [1]/b c/", ".hidden/x=1/", "é/100%/", "at 10:30/")
    files = {
        f"{folder}{feed}1.csv": _generate_export(rng)
        for folder in folders
        for feed in ("Sold", "Listing")
    }
    files |= {
        "Sold {2} 10:30.csv": _generate_export(rng),
        "old/sold.csv": _generate_export(rng),
        "SoldEmpty.csv": b"",
        "SoldOpen.csv": _generate_export(rng) + b'"never closed',
        "ListingWide.csv": _generate_export(rng) + b"," * 99,
        "ListingBare.csv": b"listing_key,city,city,city",
    }
    arrival_times = [
        datetime(2025, 1, 1) + timedelta(days=rng.randrange(9)) for _ in files
    ]
    return pa.table(
        {
            "file_path": list(files),
            "arrived_at": arrival_times,
            "file_bytes": list(files.values()),
        }
    )


def write_edge_case_data(folder: Path, empty: bool = False) -> str:
    """Write the five input tables to ``folder``. If ``empty`` is set, write only their schemas."""
    rng = random.Random(7)
    months = [date(2024, month, 1) for month in (6, 7, 9, 12)]
    weeks = [date(2024, 7, 4) + timedelta(weeks=week) for week in range(30)]
    delta = _generate_feed(rng, 150, [date(2025, 1, 1)]).drop_columns("builder_name")
    rates = [
        None if week.month == 9 else rng.choice([6.5, 6.9, 7.25, math.nan])
        for week in weeks
    ]
    tables = {
        "listing_feed": _generate_feed(rng, 900, months),
        "sold_feed": _generate_feed(rng, 900, months),
        "sold_delta": delta.append_column(
            "concessions_amount", delta["days_on_market"]
        ),
        "export_files": _generate_export_files(rng),
        "weekly_rates": pa.table({"observation_date": weeks, "rate_30yr_fixed": rates}),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
