"""Test the landing file extract jobs against sequential reference parsers."""

import csv
import random
import re
from decimal import Decimal
from pathlib import Path

import pytest
from tallyhouse.plans.extract import csv_datasets, dump_tables, workbooks
from tallyhouse.schemas import COLUMN_ALIASES
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.landing import read_lines
from tallyhouse.sources.store import TableStore
from tests import brute_force
from tests.brute_force import amount, fiscal_year, parse_period, text
from tests.comparing import assert_same_rows
from tests.tables import EDGE_CASE_FILES, make_line_rows, write_files


@pytest.fixture(params=["sample_dir", "awkward_dir", "scrambled_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def parse_statement_sheet_rows(folder: str):
    """Yield (path, line number, headers, values by header), keeping the leftmost duplicate column."""
    for path, line_no, _, names, cells in brute_force.parse_sheet_rows(folder):
        if re.search("/(profitandloss|balancesheet|cashflow)[.]", path):
            headers = [name.replace(".", "") for name in names]
            yield path, line_no, headers, {h: cells[headers.index(h)] for h in headers}


def resolve_source_column(name: str, headers: list[str]) -> str | None:
    return next((h for h in [name, *COLUMN_ALIASES[name]] if h in headers), None)


def safe_ratio(numerator: Decimal | None, *parts: Decimal | None) -> float | None:
    if None in (numerator, *parts) or not sum(parts):
        return None
    return float(numerator) / float(sum(parts))


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 600)
    files = {path: content.rstrip("\n") for path, content in EDGE_CASE_FILES.items()}
    files["deep/er+%/long.txt"] = "\n".join("é" * (n % 7) for n in range(1000))
    lines_df = read_lines(session, write_files(tmp_path / "landed files", files))
    assert_same_rows(lines_df.collect(), make_line_rows(files))


def test_dump_extract_writes_csv_partitioned_by_table_name(spark, tmp_path, caplog):
    dump_path = f"{write_files(tmp_path / 'in', EDGE_CASE_FILES)}/a/dump.sql"
    counts = dump_tables.run_listed_table_extract(
        spark, dump_path, tmp_path, ["companies", "cashflow"]
    )
    assert counts == {"companies": 3}
    assert "no rows for cashflow" in caplog.text
    (partition_dir,) = tmp_path.glob("dump_tables/*/table_name=companies")
    companies_df = spark.read.csv(f"{partition_dir}/*.csv", header=True)
    assert companies_df.columns[:5] == [
        "file_path",
        "line_no",
        "tuple_no",
        "cell_count",
        "cell_1",
    ]
    assert (
        "dump.sql",
        "6",
        "1",
        "4",
        "A",
        "it's (x), y",
        None,
        None,
    ) in companies_df.collect()


@pytest.mark.parametrize("sizes", ["spark", "tiny_tasks"])
def test_extracts_deeply_nested_value_and_adjacent_tuples(
    spark, request, tmp_path, sizes
):
    request.getfixturevalue(sizes)
    nested_value = "f(1, " * 100 + "')'" + ")" * 100
    dump = f"INSERT INTO `it's(1)` (a, b) VALUES (1, 'x'),\n(2, {nested_value}), (3, 'y');\n"
    landing_dir = write_files(
        tmp_path / "in", {"dump.sql": f"{dump}INSERT INTO t VALUES (4);"}
    )
    assert dump_tables.run_dump_extract(spark, landing_dir, tmp_path) == {
        "it's(1)": 3,
        "t": 1,
    }
    tuples_df = dump_tables.read_dump_tables(spark, tmp_path).select(
        "tuple_no", "cells"
    )
    expected = [(1, ["1", "x"]), (2, ["2", nested_value]), (3, ["3", "y"]), (1, ["4"])]
    assert_same_rows(tuples_df.collect(), expected)


@pytest.mark.parametrize(
    "files", [{"a.txt": "INSERT INTO t VALUES (1);"}, {"dump.sql": "-- x"}]
)
def test_missing_or_empty_dump_fails_job(spark, tmp_path, files):
    with pytest.raises(dump_tables.EmptyDumpError):
        dump_tables.run_dump_extract(
            spark, write_files(tmp_path / "in", files), tmp_path / "out"
        )
    assert not TableStore(spark, tmp_path / "out").has(dump_tables.DUMP_TABLES)


def test_workbook_extract_skips_unreadable_sheet(spark, tmp_path):
    # A deliberately invalid checksum file makes reading the sheet fail.
    files = {"good.sheet.csv": "a,b\n1,2", "bad.sheet.csv": "a,b\n3,4"}
    files[".bad.sheet.csv.crc"] = "crc\0\0\0\2\0oops"
    result = workbooks.run_workbook_extract(
        spark, write_files(tmp_path / "in", files), tmp_path
    )
    assert [(row.file_path, row.cells) for row in result.rows.collect()] == [
        ("good.sheet.csv", ["1", "2"])
    ]


def test_sheet_failing_mid_read_is_discarded_and_reported(spark, tmp_path, caplog):
    landing_dir = write_files(
        tmp_path / "in", {"good.sheet.csv": "\ufeffa,b\r\n1,2\r3,4\n"}
    )
    (SharedPath(spark, landing_dir) / "bad.sheet.csv").create_text(
        "a,b" + "\n1,2" * 50_000
    )
    # Simulate corruption by changing one byte so the file no longer matches its checksum.
    with open(f"{landing_dir}/bad.sheet.csv", "r+b") as file:
        file.seek(150_000)
        file.write(b"9")
    result = workbooks.run_workbook_extract(spark, landing_dir, tmp_path)
    assert sorted(result.report.collect()) == [
        ("bad.sheet.csv", None, 0),
        ("good.sheet.csv", 1, 2),
    ]
    assert (result.unusable_count, result.row_count) == (
        1,
        2,
    ) and "bad.sheet.csv" in caplog.text


def test_csv_scan_quarantines_malformed_lines(spark, tmp_path: Path, caplog):
    csv_datasets.run_csv_scan(
        spark, write_files(tmp_path / "in", EDGE_CASE_FILES), tmp_path
    )
    store = TableStore(spark, tmp_path)
    quarantined_lines = {
        row.line_text for row in store.read(csv_datasets.MALFORMED_LINES).collect()
    }
    assert quarantined_lines == {"3,S2,short", "4,S2,a,b,c,d,long"}
    assert store.read("documents").isEmpty()
    assert "annual_report" in store.read("documents").columns
    assert "no documents.csv" in caplog.text
