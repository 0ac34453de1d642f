"""Validate financial statements against accounting identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.load.facts import load_facts
from tallyhouse.plans.load.keys import with_natural_keys
from tallyhouse.schemas import (
    AMOUNT_SUM_TYPE,
    BALANCE_SHEET,
    CASH_FLOW,
    FACT_KEY,
    PERIOD_KEY,
    PROFIT_LOSS,
    Table,
)
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse

# Identities each fact table must satisfy, as name -> (reported column, implied value expression).
ACCOUNTING_IDENTITIES = {
    PROFIT_LOSS: {"operating_profit": ("operating_profit", "revenue - expenses")},
    BALANCE_SHEET: {
        "balance": ("total_assets", "total_liabilities"),
        "assets": ("total_assets", "fixed_assets + cwip + investments + other_assets"),
        "liabilities": (
            "total_liabilities",
            "equity_capital + reserves + borrowings + other_liabilities",
        ),
    },
    CASH_FLOW: {
        "net_cash": (
            "net_cash_flow",
            "operating_cash_flow + investing_cash_flow + financing_cash_flow",
        )
    },
}
# Maximum rounding error when a total and its four components are each rounded to an integer.
ROUNDING_TOLERANCE = 2.5


def find_identity_violations(
    spark: SparkSession, warehouse_dir: str, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Find stored statements whose reported and implied totals differ by more than ``tolerance``.

    Identities with a null component cannot be evaluated and are not reported.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def evaluate_identities(fact: Table) -> DataFrame:
        stack_rows = [
            f"'{name}', {reported}, CAST({implied} AS {AMOUNT_SUM_TYPE})"
            for name, (reported, implied) in ACCOUNTING_IDENTITIES[fact].items()
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (identity, reported, implied)"
        return warehouse.table(fact).selectExpr(
            f"'{fact.name}' AS table_name", *FACT_KEY, stack_expr
        )

    return union_all(map(evaluate_identities, ACCOUNTING_IDENTITIES)).filter(
        expr("abs(reported - implied)") > tolerance
    )


def preview_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load on a scratch copy of the warehouse and return its identity violations.

    The nightly load coerces unparseable amounts to 0; this shows where that breaks an identity.
    """
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    load_facts(
        scratch_warehouse, Delivery(spark, data_dir), list(ACCOUNTING_IDENTITIES)
    )
    return with_natural_keys(
        find_identity_violations(spark, scratch_warehouse.folder), scratch_warehouse
    ).select("table_name", "symbol", *PERIOD_KEY, "identity", "reported", "implied")
