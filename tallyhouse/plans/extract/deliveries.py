"""Build a delivery from the company and statement data in SQL dumps or workbooks.

Every check and load accepts a delivery, so a warehouse can be built from these files alone. Rows
are numbered by file name and then by position, so deduplication keeps the row from the last file.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    size,
    try_element_at,
    when,
)

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import first_position, named
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.plans.clean.sheets import PERIOD_HEADINGS, sheet_period
from tallyhouse.plans.extract.dump_tables import (
    DUMP_NAME,
    TUPLE_ORDER_COLUMNS,
    EmptyDumpError,
    get_default_dump_columns,
)
from tallyhouse.schemas import RAW_TABLES, RawTable
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dumps import parse_insert_tuples, parse_column_list
from tallyhouse.sources.landing import read_named_files
from tallyhouse.sources.sheets import (
    Sheets,
    cell_of,
    has_column,
    read_sheets,
    sheet_kind,
)
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)

LINE_ORDER_COLUMNS = ["file_path", "line_no"]
MALFORMED_TUPLES = "misfit_tuples"


def run_delivery_from_dumps(
    spark: SparkSession, dump_path: str, delivery_dir: str, dump_name: str = DUMP_NAME
) -> dict[str, int]:
    """Write the dumped companies and statements as a delivery and return the row count per table.

    Values are mapped using the INSERT column list, falling back to the declared column order. A
    tuple with the wrong number of values is misaligned, so it is quarantined in ``misfit_tuples``
    and written to the delivery as an all-null row, which a load counts as read and dropped.
    """
    tuples_df = parse_insert_tuples(read_named_files(spark, dump_path, dump_name))
    table_filters = {raw: col("table_name") == raw.file_stem for raw in RAW_TABLES}
    default_names = coalesce(
        *(
            when(table_filters[raw], lit(get_default_dump_columns(raw)))
            for raw in RAW_TABLES
        )
    )
    column_names = coalesce(parse_column_list(), default_names)
    malformed_counts = {
        raw.name: count_if(table_filters[raw] & ~_has_expected_width())
        for raw in RAW_TABLES
    }
    tuples_checkpoint = checkpoint(
        tuples_df.filter(default_names.isNotNull()).withColumn("names", column_names),
        **malformed_counts,
    )
    if not tuples_checkpoint.count:
        raise EmptyDumpError(
            f"No {dump_name} with a company or a statement in {dump_path}"
        )
    for name, count in tuples_checkpoint.observed.items():
        if count:
            log.warning("%d tuples for %s have the wrong number of cells", count, name)

    store = TableStore(spark, delivery_dir)
    malformed_df = tuples_checkpoint.rows.filter(~_has_expected_width()).select(
        *TUPLE_ORDER_COLUMNS, "table_name", "cells"
    )
    table_dfs = {
        raw: _tuples_to_rows(tuples_checkpoint.rows.filter(table_filters[raw]), raw)
        for raw in RAW_TABLES
    }
    return _write_delivery(
        store,
        table_dfs,
        TUPLE_ORDER_COLUMNS,
        store.stage(MALFORMED_TUPLES, malformed_df),
    )


def run_delivery_from_workbooks(
    spark: SparkSession, landing_path: str, delivery_dir: str
) -> dict[str, int]:
    """Write the company and statement sheets as a delivery and return the row count per table.

    A column missing from every sheet is omitted. A column missing from only some sheets is null
    for their rows.
    """
    sheets = read_sheets(spark, landing_path, [raw.file_stem for raw in RAW_TABLES])
    table_dfs = run_concurrently(
        spark, [partial(_sheets_to_rows, sheets, raw) for raw in RAW_TABLES]
    )
    store = TableStore(spark, delivery_dir)
    return _write_delivery(
        store, dict(zip(RAW_TABLES, table_dfs, strict=True)), LINE_ORDER_COLUMNS
    )


def _has_expected_width() -> Column:
    return size("names") == size("cells")


def _tuples_to_rows(tuples_df: DataFrame, raw: RawTable) -> DataFrame:
    positions = {
        name: first_position("names", raw.headings(name)) for name in raw.cells
    }
    cell_exprs = {
        name: when(_has_expected_width(), try_element_at("cells", pos))
        for name, pos in positions.items()
    }
    return tuples_df.select(*TUPLE_ORDER_COLUMNS, *named(cell_exprs))


def _sheets_to_rows(sheets: Sheets, raw: RawTable) -> DataFrame:
    resolved_sheets = sheets.resolved(
        {name: raw.headings(name) for name in raw.cells} | PERIOD_HEADINGS
    )
    table_filter = sheet_kind() == raw.file_stem
    presence_aggs = {name: bool_or(has_column(name)) for name in raw.cells}
    is_present = (
        resolved_sheets.layouts.rows.filter(table_filter)
        .agg(*named(presence_aggs))
        .first()
    )

    cell_exprs = {name: cell_of(name) for name in raw.cells if is_present[name]}
    if "year" in raw.cells:
        cell_exprs["year"] = sheet_period()
    return (
        resolved_sheets.rows()
        .filter(table_filter)
        .select(*LINE_ORDER_COLUMNS, *named(cell_exprs))
    )


def _write_delivery(
    store: TableStore,
    table_dfs: Mapping[RawTable, DataFrame],
    order_cols: Sequence[str],
    *extra_versions: TableVersion,
) -> dict[str, int]:
    """Write all tables in one atomic commit, so a load never sees a partial delivery."""

    def stage_table(raw: RawTable) -> TableVersion:
        return store.stage(
            raw.name,
            with_row_numbers(table_dfs[raw], order_cols, "row_no").drop(*order_cols),
        )

    staged_versions = run_concurrently(
        store.spark, [partial(stage_table, raw) for raw in table_dfs]
    )
    store.commit(*staged_versions, *extra_versions)
    return {version.name: version.rows_written for version in staged_versions}
