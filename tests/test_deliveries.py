"""Test deliveries built from SQL dumps and workbooks against sequential parsers and the load SQL."""

import pytest

from tallyhouse.plans.extract.deliveries import run_delivery_from_dumps
from tallyhouse.plans.extract.dump_tables import EmptyDumpError
from tallyhouse.schemas import RAW_COMPANIES, RAW_PROFIT_LOSS, RawTable
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.store import TableStore
from tests import brute_force
from tests.tables import write_files


def expected_dump_rows(folder: str, raw_table: RawTable):
    for *_, table_name, cells, _ in brute_force.parse_dump_tuples(folder):
        values = cells if raw_table is RAW_COMPANIES else cells[1:]
        if table_name == raw_table.file_stem:
            yield (
                dict(zip(raw_table.cells, values, strict=True))
                if len(values) == len(raw_table.cells)
                else {}
            )


def expected_sheet_rows(folder: str, raw_table: RawTable):
    records = [
        {
            name.replace(".", ""): cell
            for name, cell in zip(names[::-1], cells[::-1], strict=True)
        }
        for path, _, _, names, cells in brute_force.parse_sheet_rows(folder)
        if path.endswith(f"/{raw_table.file_stem}.sheet.csv")
    ]
    source_columns = set().union(*records)
    defaults = {
        name: "0"
        for name in raw_table.required
        if source_columns.isdisjoint(raw_table.headings(name))
    }
    for record in records:
        row = {
            name: next(
                (record[h] for h in raw_table.headings(name) if h in record), None
            )
            for name in raw_table.cells
        }
        if "year" in row and {"period_name", "year"} & set(record):
            row["year"] = brute_force.parse_period(
                record.get("period_name", record.get("year"))
            )
        elif "year" in row:
            row["year"] = record.get("fiscal_year") and f"Mar {record['fiscal_year']}"
        yield row | defaults


def test_dump_values_are_mapped_by_insert_column_list(spark, tmp_path, caplog):
    dump = "INSERT INTO profitandloss (`PAT`, id, year,ticker) VALUES (5, 1, 'TTM', 'A'), (6, 2);"
    run_delivery_from_dumps(
        spark, write_files(tmp_path / "in", {"dump.sql": dump}), tmp_path
    )
    row, malformed_row = sorted(
        Delivery(spark, tmp_path).read(RAW_PROFIT_LOSS).collect()
    )
    assert (row.company_id, row.year, row.sales, row.net_profit) == (
        "A",
        "TTM",
        None,
        "5",
    )
    assert "1 tuples for raw_profit_loss" in caplog.text and not any(malformed_row[1:])
    assert TableStore(spark, tmp_path).read("misfit_tuples").first().cells == ["6", "2"]


def test_dump_without_companies_or_statements_fails_without_output(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"dump.sql": "INSERT INTO notes VALUES (1);"}
    )
    with pytest.raises(EmptyDumpError):
        run_delivery_from_dumps(spark, landing_dir, tmp_path / "delivery")
    assert not (tmp_path / "delivery").exists()
