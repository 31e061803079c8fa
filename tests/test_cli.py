"""End-to-end CLI tests, from argument parsing to output files."""

import pytest

from homefeed import cli
from homefeed.queries import inputs
from homefeed.storage.store import TableStore
from tests.support import read_csv_records, make_export_file, values, write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)


@pytest.fixture(scope="module")
def raw_files(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    return inputs.prepare_drop_folder(spark, data_dir), inputs.prepare_rate_file(
        spark, data_dir
    )


@pytest.mark.parametrize(
    ("command", "needs_rates", "leaves"),
    [
        ("check", False, "load_report"),
        ("dates", False, "date_forms"),
        ("stage", False, "records"),
        ("ingest", False, "current_records"),
        ("profile", True, "sold/boxes"),
        ("sales --variant trimmed", True, "final"),
        ("listings", True, "by_county"),
        ("listings --variant strict --full-report", True, "duplicates"),
        ("market", False, "market"),
        ("refresh", True, "listing_final"),
    ],
)
def test_each_job_writes_output_from_drop_folder(
    raw_files, tmp_path, command, needs_rates, leaves
):
    drop_folder, rate_file = raw_files
    rate_args = ["--rates", rate_file] if needs_rates else []
    cli.main(
        [
            *command.split(),
            "--exports",
            drop_folder,
            "--output",
            str(tmp_path),
            *rate_args,
        ]
    )
    assert (tmp_path / leaves).is_dir()


def test_file_pattern_and_header_style_are_configurable(tmp_path):
    # Synthetic test file.
    files = {"BoardSold1.csv": b"ListingKey,PropertyType\n1,Residential\n2,Land"}
    path_args = [
        "--exports",
        write_files(tmp_path / "drop", files),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(
        [
            "consolidate",
            *path_args,
            "--sold-files",
            "BoardSold*.csv",
            "--camel-case-headers",
        ]
    )
    (record,) = read_csv_records(tmp_path / "out" / "sold" / "residential")
    assert record["ListingKey"] == "1"


def test_date_format_and_exact_duration_options_are_passed_to_jobs(
    spark, raw_files, tmp_path
):
    dates = {
        "listing_contract_date": "2024-02-01T06:00:01",
        "purchase_contract_date": "1/2/2024",
        "close_date": "2024-03-01T10:00:00",
    }
    files = dict.fromkeys(["Sold.csv", "Listing.csv"], make_export_file(dates))
    options = [
        "--exports",
        write_files(tmp_path / "drop", files),
        "--rates",
        raw_files[1],
    ]
    options += ["--date-forms", "yyyy-MM-ddTHH:mm:ss", "d/M/yyyy"]
    for command in ("sales --exact-durations --strict-dates", "market", "refresh"):
        cli.main(
            [*command.split(), *options, "--output", f"{tmp_path}/{command.split()[0]}"]
        )
    (sale,) = read_csv_records(tmp_path / "sales" / "final")
    durations = sale["listing_to_contract_days"], sale["contract_to_close_days"]
    assert durations == ("-0 06:00:01", "29 10:00:00")
    market_df = spark.read.parquet(f"{tmp_path}/market/market")
    for df in (market_df, TableStore(spark, f"{tmp_path}/refresh").read("sold_final")):
        assert values(df, "contract_to_close_days") == [29]


def test_missing_column_exits_with_clear_error(raw_files, tmp_path):
    drop_folder = write_files(tmp_path / "drop", {"Sold.csv": b"listing_key\n1"})
    with pytest.raises(SystemExit, match="lacks the needed column.*close_price"):
        cli.main(
            [
                "sales",
                "--exports",
                drop_folder,
                "--rates",
                raw_files[1],
                "--output",
                str(tmp_path),
            ]
        )


def test_query_command_prints_and_saves_result(data_dir, tmp_path, capsys):
    cli.main(
        ["query", "sold_by_subtype", "--data", data_dir, "--output", str(tmp_path)]
    )
    assert "median_close_price" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {
        "result",
        "summary",
        "first_groups",
    }


def test_list_command_prints_query_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(line.endswith(".") for line in lines)
