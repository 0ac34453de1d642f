"""Fully reload the statement fact tables when their existing history cannot be trusted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import INSERTED, first_per_key, with_new_ids
from tallyhouse.plans.clean.statements import read_clean_periods, run_statement_cleaning
from tallyhouse.plans.load.dimensions import (
    read_companies_with_defaults,
    stage_company_refresh,
    stage_periods,
    stage_sectors,
)
from tallyhouse.plans.load.keys import with_exact_surrogate_keys, with_natural_keys
from tallyhouse.plans.load.staging import (
    LoadReport,
    StagedLoad,
    load_atomically,
    stage_upsert_result,
)
from tallyhouse.schemas import BALANCE_SHEET, CASH_FLOW, PERIOD_KEY, PROFIT_LOSS, Table
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

# The fact tables that a reload overwrites, each mapped to its statement's primary metric.
PRIMARY_METRIC_BY_FACT = {
    PROFIT_LOSS: "revenue",
    BALANCE_SHEET: "total_assets",
    CASH_FLOW: "net_cash_flow",
}


def run_full_reload(
    spark: SparkSession, delivery_dir: str, clean_dir: str, warehouse_dir: str
) -> list[LoadReport]:
    """Overwrite the three statement facts from the clean tables, keeping the first row per key.

    Companies come from the delivery and periods from the clean tables. Existing dimension ids are
    preserved, so the other fact tables stay valid. All three clean tables must exist, and the fact
    tables are committed atomically.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    clean_store = TableStore(spark, clean_dir)
    statements = {fact: clean_store.read(fact.name) for fact in PRIMARY_METRIC_BY_FACT}
    companies = read_companies_with_defaults(Delivery(spark, delivery_dir))
    periods = read_clean_periods(clean_store).withColumn("copies", lit(1))
    reports = load_atomically(
        warehouse,
        lambda: stage_sectors(warehouse, companies),
        lambda: stage_company_refresh(warehouse, companies),
        lambda: stage_periods(warehouse, periods, read=periods),
    )
    steps = (
        partial(_stage_overwrite, warehouse, fact, df)
        for fact, df in statements.items()
    )
    return reports + load_atomically(warehouse, *steps)


def preview_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the three facts after cleaning and reloading, with source row numbers."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    clean_dir = create_scratch_dir(spark)
    run_statement_cleaning(spark, data_dir, clean_dir)
    run_full_reload(spark, data_dir, clean_dir, scratch_warehouse.folder)
    loaded_warehouse = scratch_warehouse.reopened()
    facts = union_all(
        loaded_warehouse.audited(fact).select(
            lit(fact.name).alias("table_name"),
            *fact.key,
            "row_no",
            col(primary_metric).alias("headline_amount"),
        )
        for fact, primary_metric in PRIMARY_METRIC_BY_FACT.items()
    )
    joined_df = with_natural_keys(facts, loaded_warehouse)
    return joined_df.select(
        "table_name", "symbol", *PERIOD_KEY, "row_no", "headline_amount"
    )


def _stage_overwrite(warehouse: Warehouse, fact: Table, rows: DataFrame) -> StagedLoad:
    deduplicated_df = first_per_key(rows, ["symbol", *PERIOD_KEY], "row_no")
    numbered_df = with_new_ids(
        with_exact_surrogate_keys(deduplicated_df, warehouse), fact.key, "id", above=0
    )
    fact_columns = [name for name in fact.columns if name in numbered_df.columns]
    result_df = numbered_df.select(
        *fact_columns, "row_no", "copies", lit(INSERTED).alias("load_action")
    )
    return stage_upsert_result(warehouse, fact, result_df, rows)
