"""Upsert incoming statements into the four fact tables as full rows."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import derived_metrics, stored_interest_coverage
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.dealing import TASK, dealt_by_part
from tallyhouse.operators.frames import named, union_all
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.merge import KEPT, upsert, with_new_ids
from tallyhouse.plans.clean.companies import get_static_metrics
from tallyhouse.plans.clean.statements import get_latest_statements
from tallyhouse.plans.load.dimensions import load_dimensions
from tallyhouse.plans.load.keys import with_surrogate_keys, with_natural_keys
from tallyhouse.plans.load.staging import (
    LoadReport,
    StagedLoad,
    load_atomically,
    stage_upsert_result,
)
from tallyhouse.schemas import (
    ANALYSIS,
    BALANCE_SHEET,
    CASH_FLOW,
    FACT_KEY,
    FACTS,
    PERIOD_KEY,
    PROFIT_LOSS,
    RAW_COMPANIES,
    RAW_PROFIT_LOSS,
    RAW_STATEMENTS,
    RawTable,
    Table,
)
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse

# The raw statement table that each fact table is loaded from.
RAW_TABLE_BY_FACT = {raw_table.fact: raw_table for raw_table in RAW_STATEMENTS} | {
    ANALYSIS: RAW_PROFIT_LOSS
}
INTEREST_COVERAGE_INPUTS = ["operating_profit", "interest"]
ANALYSIS_METRIC_COLUMNS = [
    "interest_coverage",
    *RAW_COMPANIES.amounts.values(),
    *["market_cap", "current_price", "high_low", "stock_pe", "dividend_yield"],
]


def build_zero_filled_amounts(raw_table: RawTable) -> list[Column]:
    """Return the amount columns of a statement's fact table, with 0 for unparseable values."""
    return named({name: coalesce_zero(name) for name in raw_table.stored_amounts})


def stage_fact(
    warehouse: Warehouse,
    fact: Table,
    incoming_df: DataFrame,
    update: Collection[str],
    read: DataFrame,
    on_zero: float | None = None,
) -> StagedLoad:
    """Stage an upsert of keyed rows, reading and rewriting only the affected period partitions.

    Derived metrics are computed only for incoming rows, so other rows keep their values from
    earlier loads. An externally created table is fully rewritten once to backfill missing metrics.
    """
    max_id = warehouse.highest_id("id", [fact])
    numbered_df = checkpoint(with_new_ids(incoming_df, fact.key, "id", max_id)).rows
    needs_backfill = warehouse.has(fact.name) and warehouse.version(fact.name).adopted
    existing_df = warehouse.table_or_empty(fact)
    passthrough_dfs = []
    affected_partitions = None
    if warehouse.is_in_parts(fact) and not needs_backfill:
        incoming_keys = Lookup.of(numbered_df.select(*fact.key))
        affected_partitions = warehouse.portion(fact, incoming_keys.rows)
        existing_df = affected_partitions.rows
        if incoming_keys.is_small:
            # Rows in the affected partitions that match no incoming key bypass the outer join.
            unmatched_df = existing_df.join(incoming_keys.hinted, fact.key, "left_anti")
            passthrough_dfs = [unmatched_df.withColumn("load_action", lit(KEPT))]
            existing_df = existing_df.join(incoming_keys.hinted, fact.key, "left_semi")
    if passthrough_dfs:
        merged_df = union_all(
            [upsert(existing_df, numbered_df, fact.key, update), *passthrough_dfs]
        )
    else:
        # Co-partition both sides by write task, so the join and the write share one shuffle.
        existing_df, numbered_df = dealt_by_part(
            [existing_df, numbered_df], fact.key, fact.part_by
        )
        merged_df = upsert(existing_df, numbered_df, [*fact.key, TASK], update).drop(
            TASK
        )

    is_incoming = col("load_action") != KEPT
    derived_columns = {
        name: when(is_incoming | isnull(name) & needs_backfill, metric).otherwise(
            col(name)
        )
        for name, metric in derived_metrics(fact, on_zero).items()
    }
    result_df = merged_df.withColumns(derived_columns)
    return stage_upsert_result(
        warehouse,
        fact,
        result_df,
        read,
        affected_partitions,
        is_dealt=not passthrough_dfs,
    )


def load_facts(
    warehouse: Warehouse, delivery: Delivery, facts: Sequence[Table] = FACTS
) -> list[LoadReport]:
    """Load the dimensions and then the given fact tables, so that new dimension keys resolve."""
    statements = list(dict.fromkeys(RAW_TABLE_BY_FACT[fact] for fact in facts))
    delivery.open_all([RAW_COMPANIES, *statements])
    reports = load_dimensions(warehouse, delivery, statements)
    steps = (
        partial(_stage_full_row_upsert, warehouse, delivery, fact) for fact in facts
    )
    return reports + load_atomically(warehouse, *steps)


def run_fact_load(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str, fact: str
) -> list[LoadReport]:
    """Load one fact table, such as ``fact_cash_flow``, after the dimension rows it references.

    The latest incoming row for each company and period replaces the entire existing row.
    """
    facts_by_name = {table.name: table for table in FACTS}
    if fact not in facts_by_name:
        raise ValueError(f"Unknown fact {fact!r}; choose from {sorted(facts_by_name)}")
    return load_facts(
        Warehouse(spark, warehouse_dir),
        Delivery(spark, delivery_dir),
        [facts_by_name[fact]],
    )


def preview_profit_loss_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit-and-loss fact table after its load, with margin and expense ratio."""
    return _preview_fact_load(spark, data_dir, PROFIT_LOSS)


def preview_balance_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance-sheet fact table after its load, with the debt-to-equity ratio."""
    return _preview_fact_load(spark, data_dir, BALANCE_SHEET)


def preview_cash_flow_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash-flow fact table after its load, with free cash flow."""
    return _preview_fact_load(spark, data_dir, CASH_FLOW)


def preview_analysis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis fact table after its load.

    Updated rows lose their market metrics, because no source table provides them.
    """
    return _preview_fact_load(spark, data_dir, ANALYSIS)


def _get_update_columns(fact: Table) -> list[str]:
    return (
        ANALYSIS_METRIC_COLUMNS
        if fact is ANALYSIS
        else RAW_TABLE_BY_FACT[fact].stored_amounts
    )


def _stage_full_row_upsert(
    warehouse: Warehouse, delivery: Delivery, fact: Table
) -> StagedLoad:
    raw_table = RAW_TABLE_BY_FACT[fact]
    source_df = delivery.read(raw_table)
    amount_columns = (
        INTEREST_COVERAGE_INPUTS if fact is ANALYSIS else raw_table.stored_amounts
    )
    mapped_df = with_surrogate_keys(
        get_latest_statements(source_df, raw_table, amount_columns), warehouse
    ).filter("is_mapped")
    if fact is ANALYSIS:
        mapped_df = mapped_df.join(get_static_metrics(delivery), "symbol", "left")
        coverage = stored_interest_coverage().alias("interest_coverage")
        metric_columns = [coverage, *RAW_COMPANIES.stored_amounts]
    else:
        metric_columns = build_zero_filled_amounts(raw_table)
    incoming_df = mapped_df.select(*FACT_KEY, "row_no", "copies", *metric_columns)
    return stage_fact(
        warehouse, fact, incoming_df, _get_update_columns(fact), source_df, on_zero=0.0
    )


def _preview_fact_load(spark: SparkSession, data_dir: str, fact: Table) -> DataFrame:
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    run_fact_load(spark, data_dir, scratch_warehouse.folder, fact.name)
    loaded_warehouse = scratch_warehouse.reopened()
    derived_columns = named(derived_metrics(fact, on_zero=0.0))
    return with_natural_keys(loaded_warehouse.audited(fact), loaded_warehouse).select(
        "symbol",
        *PERIOD_KEY,
        *_get_update_columns(fact),
        *derived_columns,
        "load_action",
    )
