"""Predefined dashboard queries and an entry point for ad hoc measure queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.measures.evaluation import evaluate
from tallyhouse.plans.measures.library import LOW_CONFIDENCE, UNRATED
from tallyhouse.plans.measures.model import LEVEL_ATTRIBUTES, Context
from tallyhouse.sources.warehouse import Warehouse

SIZE_MEASURES = [
    "total_revenue",
    "total_net_profit",
    "total_assets",
    "market_cap",
    "avg_price",
]
PROFITABILITY_MEASURES = ["roe", "roce", "net_margin", "operating_margin"]
GROWTH_MEASURES = ["revenue_growth", "profit_growth"]
DEBT_MEASURES = [
    "avg_debt_to_equity",
    "avg_interest_coverage",
    "total_borrowings",
    "debt_to_assets",
]
CASH_FLOW_MEASURES = ["total_free_cash_flow", "ocf_to_net_profit", "fcf_yield"]
DIVIDEND_MEASURES = ["dividend_yield", "dividend_payout"]
CAPTION_MEASURES = ["title", "colour", "tooltip"]
OVERVIEW_MEASURES = (
    *SIZE_MEASURES,
    *PROFITABILITY_MEASURES,
    "roe_vs_sector",
    *GROWTH_MEASURES,
    *DEBT_MEASURES,
    *CASH_FLOW_MEASURES,
    *DIVIDEND_MEASURES,
    *CAPTION_MEASURES,
)

LEVEL_YEAR_CONTEXT = Context([*LEVEL_ATTRIBUTES, "fiscal_year"])


def compute_measures_in_context(
    spark: SparkSession,
    warehouse_dir: str,
    measures: Sequence[str] = OVERVIEW_MEASURES,
    by: Sequence[str] = ("sector_name", "industry", "fiscal_year"),
    filters: Mapping[str, Sequence] | None = None,
    all_periods: bool = False,
) -> DataFrame:
    """Compute measures for the given grouping and filters, defaulting to an industry overview.

    Growth requires each cell to cover a single fiscal year, the sector average a single sector,
    and the rank a single company. Otherwise the measure is null.
    """
    context = Context(by, filters or {}, all_periods)
    return evaluate(Warehouse(spark, warehouse_dir), measures, context)


def compute_core_measures_by_level(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Compute size and profitability per fiscal year at market, sector and company level."""
    return evaluate(
        Warehouse(spark, warehouse_dir),
        [*SIZE_MEASURES, *PROFITABILITY_MEASURES],
        LEVEL_YEAR_CONTEXT,
    )


def compute_leverage_cash_dividend_measures(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Compute debt, cash flow and dividend measures per sector and fiscal year."""
    context = Context(["sector", "fiscal_year"])
    measures_df = evaluate(
        Warehouse(spark, warehouse_dir),
        [*DEBT_MEASURES, *CASH_FLOW_MEASURES, *DIVIDEND_MEASURES],
        context,
    )
    return measures_df.withColumnRenamed("sector", "sector_name")


def compute_year_over_year_growth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute revenue and profit growth at every level; null if the prior year is missing."""
    measure_names = ["total_revenue", "total_net_profit", *GROWTH_MEASURES]
    return evaluate(Warehouse(spark, warehouse_dir), measure_names, LEVEL_YEAR_CONTEXT)


def compute_current_and_previous_revenue(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Compute revenue at every level for the market's latest fiscal year and the prior year."""
    measure_names = ["current_year", "current_revenue", "previous_revenue"]
    return evaluate(
        Warehouse(spark, warehouse_dir), measure_names, Context(LEVEL_ATTRIBUTES)
    )


def compare_roe_to_sector(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compare each company's mean return on equity over all periods with its sector average."""
    context = Context(["company_id", "sector_name"], all_periods=True)
    measure_names = ["roe", "sector_avg_roe", "roe_vs_sector"]
    return evaluate(Warehouse(spark, warehouse_dir), measure_names, context)


def rank_by_market_cap(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Dense-rank companies across all sectors by market cap per fiscal year, excluding nulls."""
    context = Context(["company_id", "fiscal_year"])
    ranked_df = evaluate(
        Warehouse(spark, warehouse_dir), ["market_cap", "cap_rank"], context
    )
    return ranked_df.filter("market_cap IS NOT NULL")


def compute_score_measures(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each company's mean score in the latest stored run, status and confidence label.

    The status is the company's health label if all its scores share one, and "Unrated" otherwise.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    measure_names = ["latest_score", "health_status", "confidence_label"]
    scores_df = evaluate(
        warehouse, measure_names, Context(["company_id"], all_periods=True)
    )
    all_companies_df = warehouse.companies().join(scores_df, "company_id", "left")
    return all_companies_df.fillna(
        {"health_status": UNRATED, "confidence_label": LOW_CONFIDENCE}
    )


def build_dashboard_captions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build the title, margin colour and tooltip for each company and fiscal year."""
    return evaluate(
        Warehouse(spark, warehouse_dir),
        CAPTION_MEASURES,
        Context(["symbol", "fiscal_year"]),
    )
