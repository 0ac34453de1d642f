"""Data quality checks that run on a delivery before it is loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.cells import amount, text
from tallyhouse.functions.periods import fiscal_year, period_name
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import dataframe_from_rows, union_all
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.clean.cells import unpivot_raw_cells
from tallyhouse.plans.clean.companies import read_companies
from tallyhouse.plans.clean.statements import normalize_statement_keys
from tallyhouse.schemas import RAW_COMPANIES, RAW_TABLES, TTM
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse

# Maximum string lengths, in characters, accepted by downstream consumers of the warehouse.
MAX_LENGTHS = {
    "symbol": 20,
    "period_name": 20,
    "sector_name": 100,
    "company_name": 255,
    "industry": 255,
}


def build_quality_report(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Count the null, missing and unparseable values in each column of a delivery.

    The load jobs silently coerce these values to null or zero, so this report is where upstream
    format changes become visible.
    """
    delivery = Delivery(spark, delivery_dir)
    cells = union_all(
        unpivot_raw_cells(delivery, table, table.cells) for table in RAW_TABLES
    )
    column_name = col("column_name")
    period = period_name("cell")
    amount_columns = [name for table in RAW_TABLES for name in table.amounts]
    cell_state = (
        when(col("cell").isNull(), "null")
        .when(text("cell").isNull(), "missing")
        .when(column_name.isin(amount_columns) & amount("cell").isNull(), "unreadable")
        .when(
            (column_name == "year") & (period != TTM) & fiscal_year(period).isNull(),
            "unreadable",
        )
    )
    counts = (
        cells.withColumn("state", cell_state)
        .groupBy("source_table", "column_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(state = 'null') AS null_count"),
            expr("count_if(state IN ('null', 'missing')) AS missing_count"),
            expr("count_if(state = 'unreadable') AS unreadable_count"),
        )
    )
    schema_columns = [
        (table.name, name) for table in RAW_TABLES for name in table.cells
    ]
    columns_df = dataframe_from_rows(
        spark, schema_columns, "source_table string, column_name string"
    )
    return columns_df.join(counts, columns_df.columns, "left").fillna(0)


def find_constraint_violations(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per source row and violated constraint: required, length, unique or reference.

    ``warehouse_dir`` defaults to ``delivery_dir``.
    """
    row_checks = checkpoint(_build_row_level_checks(Delivery(spark, delivery_dir))).rows
    key_columns = ["source_table", "symbol", "period_name"]
    duplicate_keys = (
        row_checks.groupBy(*key_columns).count().filter("count > 1").dropna()
    )

    is_company = col("source_table") == RAW_COMPANIES.name
    existing_symbols = (
        Warehouse(spark, warehouse_dir or delivery_dir)
        .companies("symbol")
        .select("symbol")
    )
    symbols = existing_symbols.unionByName(
        row_checks.filter(is_company).select("symbol")
    ).distinct()
    duplicate_lookup, symbol_lookup = run_concurrently(
        spark, [partial(Lookup.of, df) for df in (duplicate_keys, symbols)]
    )
    referencing_rows = row_checks.filter(~is_company).filter("symbol IS NOT NULL")

    violations_by_rule = {
        "required": row_checks.filter("incomplete"),
        "length": row_checks.filter("overlong"),
        "unique": duplicate_lookup.joined_to(row_checks, key_columns, "left_semi"),
        "reference": symbol_lookup.joined_to(referencing_rows, ["symbol"], "left_anti"),
    }
    return union_all(
        violations.select("source_table", "row_no", lit(rule).alias("rule_name"))
        for rule, violations in violations_by_rule.items()
    )


def _build_row_level_checks(delivery: Delivery) -> DataFrame:
    """Return each source row's key with flags for the required-field and maximum-length checks."""
    companies = read_companies(delivery).withColumns(
        {
            "source_table": lit(RAW_COMPANIES.name),
            "period_name": lit(""),
            "incomplete": expr("symbol IS NULL OR company_name IS NULL"),
        }
    )
    statements = normalize_statement_keys(delivery.statements()).withColumn(
        "incomplete", expr("symbol IS NULL OR period_name IS NULL")
    )
    exceeds_max_length = " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
    )
    return union_all([companies, statements]).selectExpr(
        "source_table",
        "row_no",
        "symbol",
        "period_name",
        "incomplete",
        f"{exceeds_max_length} AS overlong",
    )
