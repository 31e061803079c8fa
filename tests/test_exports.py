"""Finding, checking and reading raw export files. All the files are made up for the tests."""

import csv
import io
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from homefeed.operators.extras import expand_extra_columns
from homefeed.plans import export_audit
from homefeed.sources import raw_files
from homefeed.sources.archive import restore_drop_folder
from homefeed.sources.csv_pieces import ends_inside_quotes
from homefeed.sources.export_format import CAMEL_CASE_HEADERS, ExportFormat
from homefeed.sources.exports import Exports, discover_exports, with_file_order
from homefeed.sources.rates import read_rate_series, try_read_rate_series
from homefeed.sources.raw_files import list_files
from tests.support import collect_sorted_rows, override_settings, values, write_files


def parse_with_csv_module(text):
    """Parse rows with the csv module, treating a lone CR as data rather than a line ending."""
    reader = csv.reader(io.StringIO(re.sub("\r(?!\n)", "\t", text), newline=""))
    return [[cell.replace("\t", "\r") for cell in row] for row in reader if row]


@pytest.fixture(params=[16 * 2**20, 9], ids=["whole", "in pieces"])
def any_piece_size(spark, request):
    with override_settings(spark, maxPieceBytes=request.param):
        yield


def test_discovers_exports_recursively_by_file_name(spark, tmp_path):
    export_paths = [
        "Sold.csv",
        "_resent/Sold 1 [a].csv",
        "a/.b/x=1/Sold%20{2}:*.csv",
        "é/Listing.csv",
    ]
    ignored_paths = [
        "sold1.csv",
        "Final_Sold.csv",
        "Sold.csv.bak",
        "Sold.CSV",
        "Sold/notes.csv",
    ]
    root = write_files(
        tmp_path / "drop [1]", dict.fromkeys(export_paths + ignored_paths, b"")
    )
    assert collect_sorted_rows(
        with_file_order(discover_exports(spark, root)), "file_path", "feed", "file_ord"
    ) == [
        *((path, "sold", index) for index, path in enumerate(export_paths[:3])),
        (export_paths[3], "listing", 0),
    ]


def test_lists_wide_directory_tree_across_multiple_tasks(spark, tmp_path):
    paths = sorted(f"{a}/{b}/{c}/file" for a in "abc" for b in "de" for c in "fg")
    root = write_files(tmp_path, dict.fromkeys(paths, b"x"))
    assert values(list_files(spark, root, folders_per_task=1), "file_path") == paths


def test_lists_flat_folder_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "ENTRIES_PER_BATCH", 10)
    root = write_files(tmp_path, {f"Sold{i}.csv": b"" for i in range(25)})
    batches = raw_files._walk(f"file:{root}", 0, [pa.record_batch({"file_path": [""]})])
    assert list(map(len, batches)) == [10, 10, 5]


def test_missing_drop_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Exports.under(spark, str(tmp_path / "absent"))


def test_malformed_files_are_skipped_entirely_with_reason(
    spark, tmp_path, any_piece_size
):
    files = {
        "Sold-zero.csv": (b"", "empty", None),
        "Sold-blank.csv": (b"\r\n\n" * 5, "empty", None),
        "Sold-open.csv": (
            b'a,b\n1,2\n1,2,3\n3,"never\nends ""here""\nor here',
            "open_quote",
            None,
        ),
        "Sold-extra.csv": (b"a,b\n1,2\n3,4\n5,6,\n", "extra_cells", None),
        "Sold-header.csv": (b"\n" * 12 + b"a,b", "loaded", 0),
        "Sold-short.csv": (b'a,b\n\n1\n,\n""\n9" tiles,2', "loaded", 4),
    }
    exports = Exports.under(
        spark, write_files(tmp_path, {n: f[0] for n, f in files.items()})
    )
    assert collect_sorted_rows(
        exports.files(), "file_path", "status", "record_count"
    ) == sorted((name, status, count) for name, (_, status, count) in files.items())
    assert collect_sorted_rows(exports.text(), "record_no", "a", "b") == [
        (1, "1", None),
        (2, None, None),
        (3, None, None),
        (4, '9" tiles', "2"),
    ]


def test_columns_are_mapped_by_each_files_header(spark, tmp_path, any_piece_size):
    files = {
        "Listing1.csv": b"city,list_price,list_price\r\n"
        b'Ca\xf1on,1e3,2\r\n" a,""b""\r\nc\\",$5,"NA"',
        "x/Listing2.csv": b"list_price,postal_code,city,view_yn,extra\n3.0,00501,None,TRUE,007\n",
    }
    df = expand_extra_columns(
        Exports.under(spark, write_files(tmp_path, files)).records()
    )
    columns = (
        "record_no",
        "city",
        "list_price",
        "`list_price.1`",
        "postal_code",
        "view_yn",
        "extra",
    )
    assert [row[1:] for row in collect_sorted_rows(df, "file_path", *columns)] == [
        (1, "Cañon", 1000.0, 2.0, None, None, None),
        (2, ' a,"b"\r\nc\\', None, None, None, None, None),
        (1, None, 3.0, None, "00501", True, 7.0),
    ]


def test_lone_carriage_return_is_not_a_line_ending(spark, tmp_path, any_piece_size):
    root = write_files(tmp_path, {"Sold.csv": b'x,y\r\na\rb,1\r\n"c"\r"d,2\r\r\n3,\r'})
    actual = collect_sorted_rows(
        Exports.under(spark, root).text(), "record_no", "x", "y"
    )
    assert actual == [(1, "a\rb", "1"), (2, 'c\r"d', "2\r"), (3, "3", "\r")]


def test_large_file_is_split_on_record_boundaries(spark, tmp_path):
    rng = random.Random(4)
    records = [
        [
            f"r{number}" + "".join(rng.choices('ab,"\n', k=rng.choice([0, 5, 400]))),
            f"{number}",
        ]
        for number in range(1, 200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["remark", "number"], *records])
    root = write_files(tmp_path, {"Sold.csv": buffer.getvalue().encode()})
    with override_settings(spark, maxPieceBytes=150):
        actual = collect_sorted_rows(
            Exports.under(spark, root).text(), "record_no", "remark", "number"
        )
    assert actual == [(int(number), remark, number) for remark, number in records]


@hypothesis_settings(database=None, derandomize=True, max_examples=500)
@given(st.text('a,"\n\r', max_size=12))
def test_unclosed_quote_detection_matches_csv_module(text):
    *_, last_row = parse_with_csv_module(text + "\nend")
    assert ends_inside_quotes(text.encode()) == (last_row != ["end"])


def test_supports_custom_file_pattern_encoding_and_headers(spark, tmp_path):
    export_format = ExportFormat({"sold": "Board_S*.txt"}, "UTF-8", CAMEL_CASE_HEADERS)
    files = {
        "Board_S1.txt": "ListingKey,MLSAreaMajor,PoolPrivateYN\n1,Cañon,false".encode(),
        "Board_S2.txt": b"ListingKey\n\xff",
        "BoardxS3.txt": b"ListingKey\n3",
    }
    exports = Exports.under(spark, write_files(tmp_path, files), export_format)
    assert values(exports.files(), "status") == ["loaded", "unreadable"]
    records = collect_sorted_rows(
        exports.records(), "listing_key", "mls_area_major", "pool_private_yn"
    )
    assert records == [("1", "Cañon", False)]


def test_as_export_restores_source_headers(spark):
    column_names = [
        "list_price",
        "list_price.1",
        "view_yn",
        "yr_mo",
        "dom_outlier_flag",
        "ListAgentAOR",
    ]
    source_headers = [
        "ListPrice",
        "ListPrice.1",
        "ViewYN",
        "YrMo",
        "dom_outlier_flag",
        "ListAgentAOR",
    ]
    df = spark.sql("VALUES (1, 2, 3, 4, 5, 6)").toDF(*column_names)
    assert (
        ExportFormat(headers=CAMEL_CASE_HEADERS).as_export(df).columns == source_headers
    )
    assert ExportFormat().as_export(df).columns == column_names


def test_conflicting_and_special_headers_map_to_distinct_columns(spark, tmp_path):
    files = {"Sold.csv": b"city,City,feed,,a `b`,${env:HOME}\nx,1,true,Y,,2\n"}
    exports = Exports.under(spark, write_files(tmp_path / "drop", files))
    assert collect_sorted_rows(exports.text()) == [
        ("sold", "Sold.csv", 1, "x", "1", "true", "Y", None, "2")
    ]
    inferred_df = export_audit.run_type_inference(exports, str(tmp_path / "out"))
    assert dict(collect_sorted_rows(inferred_df, "column_name", "inferred_type")) == {
        "city": "string",
        "City": "double",
        "feed": "boolean",
        "": "string",
        "a `b`": "double",
        "${env:HOME}": "double",
    }


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.sql("SELECT '../Sold.csv' AS file_path, X'00' AS file_bytes")
    with pytest.raises(PythonException, match="not a plain relative path"):
        restore_drop_folder(archive_df, str(tmp_path / "drop"))
    assert not (tmp_path / "Sold.csv").exists()


def test_rate_is_read_from_second_column_regardless_of_header(spark, tmp_path):
    write_files(
        tmp_path, {"rates.csv": b"DATE,ANYTHING\n2024-01-04,6.62\n2024-01-11,.\n"}
    )
    rates_df = read_rate_series(spark, str(tmp_path / "rates.csv"))
    assert values(rates_df, "rate_30yr_fixed") == [None, 6.62]


@pytest.mark.parametrize(
    "content", [None, b"", b"<html>\n<body>Service unavailable</body>\n"]
)
def test_try_read_rate_series_returns_none_for_missing_or_invalid_file(
    spark, tmp_path, content
):
    write_files(tmp_path, {} if content is None else {"rates.csv": content})
    assert try_read_rate_series(spark, str(tmp_path / "rates.csv")) is None


def test_parsing_matches_csv_module_on_random_input(spark, tmp_path, any_piece_size):
    rng = random.Random(8)
    alphabet = 'aaaé ,,"\n\n\r\0\x85'
    bodies = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(1500)]
    files = {
        f"Sold{n}.csv": f"x,y,z\n{body}".encode("ISO-8859-1")
        for n, body in enumerate(bodies)
    }
    expected = []
    for name, body in zip(files, bodies):
        records, last_row = (
            parse_with_csv_module(body),
            parse_with_csv_module(body + "\nend")[-1],
        )
        if last_row == ["end"] and all(len(record) <= 3 for record in records):
            for record_no, record in enumerate(records, start=1):
                expected.append(
                    (
                        "sold",
                        name,
                        record_no,
                        *[c or None for c in record + ["", ""]][:3],
                    )
                )
    assert collect_sorted_rows(
        Exports.under(spark, write_files(tmp_path, files)).text()
    ) == sorted(expected)
