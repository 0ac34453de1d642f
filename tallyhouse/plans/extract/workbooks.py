"""Extract tables from workbook sheets, dropping title rows, blank rows and non-data columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.csv_text import join_csv
from tallyhouse.operators.sizing import small_group_rows
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import (
    create_scratch_dir,
    run_concurrently,
    get_shuffle_partitions,
)
from tallyhouse.sources.landing import get_landing_archive_path
from tallyhouse.sources.sheets import read_sheets, sheet_kind
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

# Partitioned by sheet and part number. Each part starts with the header row.
CLEAN_SHEETS = "sheets"
SHEET_REPORT = "sheet_report"


@dataclass(frozen=True)
class WorkbookExtract:
    """The cleaned ``rows`` of all sheets, and a ``report`` of their header lines and row counts."""

    rows: DataFrame
    report: DataFrame
    sheet_count: int
    unusable_count: int
    row_count: int


def run_workbook_extract(
    spark: SparkSession, landing_path: str, raw_dir: str
) -> WorkbookExtract:
    """Detect each sheet's header, drop non-data rows and columns, and write the sheet as CSV.

    Sheets are independent: if one is missing, unreadable or has no usable column, a warning is
    logged and the others are still written. Unreadable sheets are reported with a null
    ``header_line_no``.
    """
    store = TableStore(spark, raw_dir)
    sheets = read_sheets(spark, landing_path)
    rows_df = sheets.rows().select(
        "file_path", "line_no", "header_line_no", "column_names", "cells"
    )
    report_df = _build_sheet_report(sheets.layouts.rows, rows_df)
    metrics = {table: count_if(sheet_kind() == table) for table in SOURCE_TABLES}
    metrics["unusable"] = expr("count_if(data_rows = 0)")
    sheets_version, report_version = run_concurrently(
        spark,
        [
            lambda: store.stage(
                CLEAN_SHEETS, _build_csv_parts(rows_df), "text", ["file_path", "part"]
            ),
            lambda: store.stage(SHEET_REPORT, report_df, "csv", **metrics),
        ],
    )
    store.commit(sheets_version, report_version)

    for table in SOURCE_TABLES:
        if not report_version.observed[table]:
            log.warning("There is no %s sheet in %s", table, landing_path)
    if unusable_count := report_version.observed["unusable"]:
        log.warning(
            "%d sheets hold no usable rows; see %s",
            unusable_count,
            report_version.paths[0],
        )
    return WorkbookExtract(
        rows_df,
        store.read(SHEET_REPORT),
        report_version.rows_written,
        unusable_count,
        sheets_version.rows_written,
    )


def preview_workbook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_workbook_extract`` in a scratch directory and return each row with its header."""
    return run_workbook_extract(
        spark, get_landing_archive_path(data_dir), create_scratch_dir(spark)
    ).rows


def _build_csv_parts(rows_df: DataFrame) -> DataFrame:
    """Format rows as CSV lines in parts of bounded size, so large sheets are written in parallel."""
    spark = rows_df.sparkSession
    partition_cols = ["file_path", "part"]
    is_first_row = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    header = when(is_first_row, join_csv("column_names"))
    return (
        rows_df.withColumn("part", expr(f"line_no DIV {small_group_rows(spark)}"))
        .repartition(get_shuffle_partitions(spark), *partition_cols)
        .withColumn("value", concat_ws("\n", header, join_csv("cells")))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select("value", *partition_cols)
    )


def _build_sheet_report(layouts_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    row_counts_df = rows_df.groupBy("file_path").agg(count("*").alias("data_rows"))
    headers_df = layouts_df.select(
        "file_path", "header_line_no", lit(0).alias("data_rows")
    )
    return (
        headers_df.unionByName(row_counts_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.max("header_line_no").alias("header_line_no"),
            F.sum("data_rows").alias("data_rows"),
        )
    )
