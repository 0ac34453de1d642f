"""Exploratory warehouse analysis: a denormalised view, its distributions and top companies."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc_nulls_last,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.operators.quantiles import Distribution, estimated_quantiles
from tallyhouse.operators.ranking import top_rows, with_row_numbers
from tallyhouse.plans.analysis.views import (
    build_company_period_view,
    build_latest_year_view,
)
from tallyhouse.schemas import FACT_KEY
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

NUMERIC_COLUMNS = [
    "fiscal_year",
    "revenue",
    "net_profit",
    "net_profit_margin_pct",
    "total_assets",
    "debt_to_equity",
    "market_cap",
    "stock_pe",
]
CORRELATION_COLUMNS = [
    "revenue",
    "net_profit",
    "total_assets",
    "market_cap",
    "debt_to_equity",
]
ESTIMATED_PERCENTILES = [1, 25, 50, 75, 99]
SECTOR_EXPORT = "sector_summary"


def master_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return earnings, balance sheet and market data per period for each company with a sector."""
    warehouse = Warehouse(spark, warehouse_dir)
    joined_df = build_company_period_view(warehouse).join(
        warehouse.periods(), "year_id"
    )
    return joined_df.select(
        *FACT_KEY, "symbol", "company_name", "sector_name", *NUMERIC_COLUMNS
    )


def column_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return counts, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    moments = {
        f"{name}_moments": expr(
            f"array(avg({name}), stddev({name}), min({name}), max({name}))"
        )
        for name in NUMERIC_COLUMNS
    }
    distribution = Distribution(
        _select_numeric_columns(spark, warehouse_dir), NUMERIC_COLUMNS, **moments
    )
    profiles = []
    for name, quartiles in distribution.quantiles([0.25, 0.5, 0.75]).items():
        non_null_count = distribution.value_counts[name]
        mean, stddev, min_value, max_value = distribution.observed[f"{name}_moments"]
        counts = non_null_count, distribution.row_count - non_null_count
        profiles.append((name, *counts, mean, stddev, min_value, *quartiles, max_value))
    return dataframe_from_rows(
        spark,
        profiles,
        "column_name string, value_count bigint, null_count bigint, mean_value double,"
        " std_value double, min_value double, q1 double, median_value double, q3 double,"
        " max_value double",
    )


def estimated_column_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate numeric columns' clipping bounds and quartiles in one pass, to 0.1% rank error."""
    probabilities = [pct / 100 for pct in ESTIMATED_PERCENTILES]
    sketches = (
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            estimated_quantiles(name, probabilities).alias("estimates"),
        )
        for name in NUMERIC_COLUMNS
    )
    return (
        _select_numeric_columns(spark, warehouse_dir)
        .agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(ESTIMATED_PERCENTILES)).alias("place", "pct"))
        .selectExpr("column_name", "pct", "value_count", "estimates[place] AS estimate")
    )


def correlations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of five key metrics, dropping nulls pairwise."""
    pairs = list(enumerate(combinations_with_replacement(CORRELATION_COLUMNS, 2)))
    stack_args = ", ".join(f"{pair_id}, {a}, {b}" for pair_id, (a, b) in pairs)
    # Detect constant columns by comparing min and max, as variance is subject to rounding error.
    correlation = """
        IF(min(x) < max(x) AND min(y) < max(y),
           greatest(-1, least(1, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))), NULL)
    """
    upper_triangle = (
        _select_numeric_columns(spark, warehouse_dir)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("pair_count"), expr(correlation).alias("correlation"))
    )
    all_pairs = sorted({(n, *pair[::step]) for n, pair in pairs for step in (1, -1)})
    matrix_df = dataframe_from_rows(
        spark, all_pairs, "pair int, metric_a string, metric_b string"
    )
    return (
        matrix_df.join(upper_triangle, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def top_revenue_companies(
    spark: SparkSession, warehouse_dir: str, count: int = 10
) -> DataFrame:
    """Return the top companies by revenue in the master view's latest fiscal year."""
    order = [desc_nulls_last("revenue"), "symbol", "year_id"]
    top_df = top_rows(_latest_year_view(spark, warehouse_dir), order, count)
    return top_df.select(
        "list_position", "symbol", "company_name", "fiscal_year", "year_id", "revenue"
    )


def market_cap_bubbles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return latest fiscal year market cap and net profit where both are positive, for log axes."""
    latest_df = _latest_year_view(spark, warehouse_dir)
    label_columns = ["fiscal_year", "company_name", "sector_name"]
    return latest_df.filter("market_cap > 0 AND net_profit > 0").select(
        *FACT_KEY, *label_columns, "market_cap", "net_profit", "total_assets"
    )


def run_sector_export(spark: SparkSession, warehouse_dir: str, export_dir: str) -> str:
    """Export each sector's totals and mean margin as CSV, overwriting any previous export.

    Sectors are numbered by ascending mean margin. Returns the directory containing the new files.
    """
    sum_columns = ["revenue", "net_profit", "market_cap"]
    sector_stats = (
        master_view(spark, warehouse_dir)
        .groupBy("sector_name")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(f"total_{name}")
                for name in sum_columns
            ),
            avg("net_profit_margin_pct").alias("avg_margin_pct"),
        )
    )
    order = [isnull("avg_margin_pct"), "avg_margin_pct", "sector_name"]
    ranked_df = with_row_numbers(sector_stats, order, "margin_position")
    export_df = ranked_df.withColumn(
        "margin_position", col("margin_position").cast("int")
    )
    return TableStore(spark, export_dir).write(SECTOR_EXPORT, export_df, "csv").paths[0]


def preview_sector_export(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run ``run_sector_export`` in a scratch directory and return the exported summary."""
    export_dir = create_scratch_dir(spark)
    run_sector_export(spark, warehouse_dir, export_dir)
    return TableStore(spark, export_dir).read(SECTOR_EXPORT)


def _latest_year_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return build_latest_year_view(
        Warehouse(spark, warehouse_dir), master_view(spark, warehouse_dir)
    )


def _select_numeric_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    cast_exprs = (f"double({name}) AS {name}" for name in NUMERIC_COLUMNS)
    return master_view(spark, warehouse_dir).selectExpr(*cast_exprs)
