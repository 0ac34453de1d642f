import json

import pytest

from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.plans.clean.statements import (
    get_latest_statements,
    run_statement_cleaning,
)
from tallyhouse.plans.load import facts
from tallyhouse.schemas import (
    RAW_CASH_FLOW,
)
from tallyhouse.sources.delivery import Delivery
from tests.tables import write_files


def test_csv_directory_rows_are_numbered_in_file_name_order(
    spark, tmp_path, tiny_tasks
):
    files = {
        f"cashflow.csv/{part}.csv": "symbol"
        + "".join(f"\n{part}{n:02}" for n in range(row_count))
        for part, row_count in {"a": 5, "b": 30, "c": 10}.items()
    }
    rows = sorted(
        Delivery(spark, write_files(tmp_path, files)).read(RAW_CASH_FLOW).collect()
    )
    assert [row.row_no for row in rows] == list(range(1, 46))
    assert [row.company_id for row in rows] == sorted(row.company_id for row in rows)


@pytest.mark.parametrize("content", ["", "company_id,year\n"])
def test_csv_without_rows_returns_empty_dataframe(spark, tmp_path, content):
    df = Delivery(spark, write_files(tmp_path, {"cashflow.csv": content})).read(
        RAW_CASH_FLOW
    )
    assert df.isEmpty() and df.columns == ["row_no", *RAW_CASH_FLOW.cells]


def test_deduplication_keeps_latest_statement_despite_invalid_values_or_null_keys(
    spark,
):
    # The malformed values are synthetic.
    raw_rows = [
        (1, "a", "Mar-24", "5", "5", "5", "5"),
        (2, " A", "Mar 2024", "1x", None, "", "(1,200)"),
        (3, None, None, "7", None, None, None),
        (4, "null", "", "8", None, None, None),
    ]
    latest_df = get_latest_statements(
        dataframe_from_rows(spark, raw_rows, RAW_CASH_FLOW.ddl), RAW_CASH_FLOW
    )
    assert sorted(latest_df.collect()) == [
        (2, 2, "A", "Mar 2024", 2024, None, None, None, -1200),
        (4, 2, None, None, None, 8, None, None, None),
    ]


def test_cleaning_skips_missing_files(spark, tmp_path):
    raw_dir = write_files(tmp_path, {"cashflow.csv": "company_id,year\nA,FY25"})
    assert run_statement_cleaning(spark, raw_dir, tmp_path / "clean") == {
        "fact_cash_flow": 1
    }
