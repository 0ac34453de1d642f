"""Clean raw statement rows: normalize symbols and periods, parse amounts and compute ratios."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.cells import amount, coalesce_zero, symbol
from tallyhouse.functions.periods import (
    fiscal_year,
    period_label,
    period_name,
    trailing_year,
)
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.frames import dataframe_from_rows, named, union_all
from tallyhouse.operators.merge import last_per_key
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.schemas import (
    DIM_YEAR,
    PERIOD_KEY,
    RAW_BALANCE_SHEET,
    RAW_PROFIT_LOSS,
    RAW_STATEMENTS,
    RawTable,
)
from tallyhouse.session import create_scratch_dir, run_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)

CLEAN_RATIOS_DDL = (
    "source_table string, row_no bigint, symbol string, period_name string, fiscal_year int,"
    " net_profit_margin_pct double, expense_ratio_pct double, interest_coverage double,"
    " debt_to_equity double, free_cash_flow decimal(19,2)"
)


def parse_amount_columns(raw: RawTable) -> dict[str, Column]:
    """Return expressions that parse raw amounts as decimals, keyed by warehouse column name."""
    return {
        target_col: amount(source_col) for source_col, target_col in raw.amounts.items()
    }


def normalize_statement_keys(df: DataFrame) -> DataFrame:
    """Replace the raw ``company_id`` and ``year`` columns with ``symbol`` and ``period_name``."""
    key_cols = {"symbol": symbol("company_id"), "period_name": period_name("year")}
    return df.withColumns(key_cols).drop("company_id", "year")


def get_latest_statements(
    df: DataFrame, raw: RawTable, amount_names: Collection[str] = ()
) -> DataFrame:
    """Deduplicate to the latest row per symbol and period, with the input row count in ``copies``.

    Deduplicating before any join reduces a skewed company to one row per period. The amounts in
    ``amount_names`` (all by default) are parsed first, as decimals shuffle less data than strings.
    """
    key_cols = ["symbol", "period_name"]
    amount_cols = parse_amount_columns(raw)
    selected_cols = {name: amount_cols[name] for name in amount_names or amount_cols}
    latest_df = last_per_key(
        normalize_statement_keys(df).select("row_no", *key_cols, *named(selected_cols)),
        key_cols,
        "row_no",
    )
    year_col = fiscal_year("period_name").alias("fiscal_year")
    return latest_df.select("row_no", "copies", *key_cols, year_col, *selected_cols)


def clean_statement_rows(df: DataFrame, raw: RawTable) -> DataFrame:
    """Parse amounts and compute ratios for every row, keeping the source period label."""
    key_cols = {"symbol": symbol("company_id"), "period_name": period_label("year")}
    typed_df = df.select("row_no", *named(key_cols | parse_amount_columns(raw)))
    return typed_df.withColumns(
        {"fiscal_year": trailing_year(col("period_name")), **_build_ratio_columns(raw)}
    )


def run_statement_cleaning(
    spark: SparkSession, raw_dir: str, clean_dir: str
) -> dict[str, int]:
    """Clean each raw statement file into a typed CSV table and return the row count per table.

    No row is dropped, so the clean files can be reconciled with the delivery by ``row_no``.
    """
    delivery = Delivery(spark, raw_dir)
    store = TableStore(spark, clean_dir)

    def stage_table(raw: RawTable) -> TableVersion:
        return store.stage(
            raw.fact.name, clean_statement_rows(delivery.read(raw), raw), "csv"
        )

    tasks = []
    for raw in RAW_STATEMENTS:
        if delivery.has(raw):
            tasks.append(partial(stage_table, raw))
        else:
            log.warning("Skipping %s, which is not in %s", raw.file_stem, raw_dir)
    staged_versions = run_concurrently(spark, tasks)
    store.commit(*staged_versions)
    return {version.name: version.rows_written for version in staged_versions}


def read_clean_periods(store: TableStore) -> DataFrame:
    """Union the period key columns of all clean fact tables that have them, keeping duplicates."""
    fact_dfs = (
        store.read(name)
        for name in store.committed_names()
        if not name.startswith("dim_")
    )
    period_dfs = (
        df.select(*PERIOD_KEY) for df in fact_dfs if set(PERIOD_KEY) <= set(df.columns)
    )
    return union_all(
        [
            dataframe_from_rows(store.spark, [], DIM_YEAR.ddl).select(*PERIOD_KEY),
            *period_dfs,
        ]
    )


def run_period_dimension_build(spark: SparkSession, clean_dir: str) -> int:
    """Write the period dimension from all clean fact tables and return the row count.

    IDs start at 1 and are ordered by fiscal year, then period name.
    """
    store = TableStore(spark, clean_dir)
    numbered_df = with_row_numbers(
        read_clean_periods(store).dropna().distinct(), PERIOD_KEY, "year_id"
    )
    dimension_df = numbered_df.withColumn("sort_order", col("year_id").cast("int"))
    return store.write(DIM_YEAR.name, dimension_df, "csv").rows_written


def preview_statement_cleaning(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run ``run_statement_cleaning`` in a scratch directory and return the keys and ratios."""
    clean_dir = create_scratch_dir(spark)
    row_counts = run_statement_cleaning(spark, raw_dir, clean_dir)
    store = TableStore(spark, clean_dir)
    empty_df = dataframe_from_rows(spark, [], CLEAN_RATIOS_DDL)
    table_dfs = (
        store.read(raw.fact.name).withColumn("source_table", lit(raw.name))
        for raw in RAW_STATEMENTS
        if raw.fact.name in row_counts
    )
    return union_all([empty_df, *table_dfs]).select(*empty_df.columns)


def preview_period_dimension_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the statements in a scratch directory, then build and return the period dimension."""
    clean_dir = create_scratch_dir(spark)
    run_statement_cleaning(spark, raw_dir, clean_dir)
    run_period_dimension_build(spark, clean_dir)
    return TableStore(spark, clean_dir).read(DIM_YEAR.name)


def _build_ratio_columns(raw: RawTable) -> dict[str, Column]:
    """Build the ratio expressions for a clean statement table, treating unparseable amounts as 0."""
    if raw is RAW_PROFIT_LOSS:
        return {
            "net_profit_margin_pct": ratio(
                coalesce_zero("net_profit") * 100, "revenue"
            ),
            "expense_ratio_pct": ratio(coalesce_zero("expenses") * 100, "revenue"),
            "interest_coverage": ratio(coalesce_zero("operating_profit"), "interest"),
        }
    if raw is RAW_BALANCE_SHEET:
        equity = coalesce_zero("equity_capital") + coalesce_zero("reserves")
        return {"debt_to_equity": ratio(coalesce_zero("borrowings"), equity)}
    return {
        "free_cash_flow": coalesce_zero("operating_cash_flow")
        + coalesce_zero("investing_cash_flow")
    }
