"""Map symbols and period names to the warehouse's surrogate keys."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.periods import fiscal_year
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.clean.statements import normalize_statement_keys
from tallyhouse.schemas import FACT_KEY, PERIOD_KEY, RAW_STATEMENTS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyMappingResult:
    rows: DataFrame
    unmapped_per_table: dict[str, int]


def with_surrogate_keys(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``company_id``, ``year_id``, ``period_match`` and ``is_mapped`` to every row.

    Periods are matched on fiscal year and name, falling back to name only so that labels without
    a year, such as TTM, still resolve. If several periods match, the lowest ``year_id`` is used.
    """
    return _with_year_id(
        df.join(warehouse.companies("symbol"), "symbol", "left"), warehouse
    )


def with_exact_surrogate_keys(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add both surrogate keys, keeping only rows matched on symbol, fiscal year and period name."""
    with_period_df = df.join(warehouse.periods("period_name"), PERIOD_KEY)
    return with_period_df.join(warehouse.companies("symbol"), "symbol")


def with_natural_keys(
    facts: DataFrame, warehouse: Warehouse, *company_columns: str
) -> DataFrame:
    """Add symbol, fiscal year and period name, dropping facts with an unknown company or period."""
    with_period_df = facts.join(warehouse.periods("period_name"), "year_id")
    return with_period_df.join(
        warehouse.companies("symbol", *company_columns), "company_id"
    )


def run_key_mapping(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str
) -> KeyMappingResult:
    """Look up every statement row in the current dimensions and count the unmapped rows.

    Nothing is written. The result shows what a load would drop if it added no dimension rows.
    """
    statements = normalize_statement_keys(Delivery(spark, delivery_dir).statements())
    with_year_df = statements.withColumn("fiscal_year", fiscal_year("period_name"))
    warehouse = Warehouse(spark, warehouse_dir)
    # Unlike in the loads, rows are not deduplicated here, so the join on symbol may be skewed.
    company_lookup = Lookup.of(warehouse.companies("symbol"))
    mapped_df = _with_year_id(
        company_lookup.joined_to(with_year_df, ["symbol"], "left"), warehouse
    )
    unmapped_counts = {
        raw_table.name: count_if(
            (col("source_table") == raw_table.name) & ~col("is_mapped")
        )
        for raw_table in RAW_STATEMENTS
    }
    checkpoint_result = checkpoint(
        mapped_df.select(
            "source_table", "row_no", *FACT_KEY, "period_match", "is_mapped"
        ),
        **unmapped_counts,
    )
    log.info("Unmapped rows per table: %s", checkpoint_result.observed)
    return KeyMappingResult(checkpoint_result.rows, dict(checkpoint_result.observed))


def preview_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that ``run_key_mapping`` resolves for each statement row."""
    return run_key_mapping(spark, data_dir, data_dir).rows


def _with_year_id(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    periods = warehouse.periods("period_name")
    exact_lookup = periods.withColumnRenamed("year_id", "_by_pair")
    name_lookup = periods.groupBy("period_name").agg(F.min("year_id").alias("_by_name"))
    joined_df = df.join(exact_lookup, PERIOD_KEY, "left").join(
        name_lookup, "period_name", "left"
    )
    return joined_df.selectExpr(
        *df.columns,
        "coalesce(_by_pair, _by_name) AS year_id",
        "CASE WHEN _by_pair IS NOT NULL THEN 'pair' WHEN _by_name IS NOT NULL THEN 'name'"
        " ELSE 'none' END AS period_match",
        "company_id IS NOT NULL AND _by_name IS NOT NULL AS is_mapped",
    )
