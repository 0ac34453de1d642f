"""Reports with one nested row per company.

Arrays are aggregated before joining to avoid join fan-out. Each array's size is bounded by the
number of periods or insight rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import debt_to_equity
from tallyhouse.operators.frames import collect_ordered_list
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.merge import last_per_key
from tallyhouse.operators.ranking import top_rows_per_group
from tallyhouse.plans.reports.lookup import for_symbol
from tallyhouse.plans.scoring.health import current_assessment
from tallyhouse.schemas import ANALYSIS, BALANCE_SHEET, PROFIT_LOSS, TTM_YEAR
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.quote_board import quote_board

ANALYSIS_HISTORY_COLUMNS = [
    "roe_pct",
    "roce_pct",
    "stock_pe",
    "market_cap",
    "dividend_yield",
]


def build_company_detail_page(
    spark: SparkSession,
    warehouse_dir: str,
    symbol: str | None = None,
    peer_count: int = 5,
) -> DataFrame:
    """Build each company's page: latest score, balance sheet and returns, pros, cons and peers."""
    warehouse = Warehouse(spark, warehouse_dir)
    assessment = current_assessment(warehouse)
    balance_sheets = warehouse.table(BALANCE_SHEET).withColumn(
        "debt_to_equity", debt_to_equity()
    )
    periods = warehouse.periods()
    latest_metrics = [
        _get_latest_metrics(assessment.scores, "probability_score", "health_label"),
        _get_latest_metrics(
            balance_sheets.join(periods, "year_id"), "total_assets", "debt_to_equity"
        ),
        _get_latest_metrics(
            warehouse.table(ANALYSIS).join(periods, "year_id"),
            "roe_pct",
            "interest_coverage",
        ),
    ]

    def collect_insights(point_type: str) -> Column:
        matching_point = when(col("point_type") == point_type, col("point"))
        return sort_array(collect_set(matching_point)).alias(point_type.lower())

    pros_cons = assessment.insights.groupBy("company_id").agg(
        collect_insights("PROS"), collect_insights("CONS")
    )
    companies = for_symbol(_with_peers(warehouse, peer_count), symbol)
    pages = _join_company_sections(companies, *latest_metrics, pros_cons)
    return pages.select(*(name for name in pages.columns if name != "peers"), "peers")


def build_company_market_page(
    spark: SparkSession,
    warehouse_dir: str,
    symbol: str | None = None,
    quotes_dir: str | None = None,
) -> DataFrame:
    """Join each company's quote board row to its chronological return and valuation history."""
    warehouse = Warehouse(spark, warehouse_dir)
    entry = struct("fiscal_year", "period_name", *ANALYSIS_HISTORY_COLUMNS)
    history = (
        warehouse.table(ANALYSIS)
        .join(warehouse.periods("period_name"), "year_id")
        .groupBy("company_id")
        .agg(collect_ordered_list(entry, "fiscal_year", "year_id").alias("analysis"))
    )
    companies = for_symbol(warehouse.companies("symbol", "company_name"), symbol)
    company_quotes = companies.join(
        quote_board(spark, warehouse_dir, quotes_dir), "symbol"
    )
    return _join_company_sections(company_quotes, history)


def build_chart_series(
    spark: SparkSession, warehouse_dir: str, symbol: str | None = None
) -> DataFrame:
    """Build parallel period name, revenue and profit arrays, oldest first; null amounts are 0."""
    warehouse = Warehouse(spark, warehouse_dir)
    data_point = struct(
        "period_name",
        *(coalesce_zero(c).cast("double").alias(c) for c in ["revenue", "net_profit"])
    )
    series = (
        warehouse.table(PROFIT_LOSS)
        .join(warehouse.periods("period_name"), "year_id")
        .groupBy("company_id")
        .agg(collect_ordered_list(data_point, "fiscal_year", "year_id").alias("points"))
        .selectExpr(
            "company_id",
            "points.period_name AS period_names",
            "points.revenue AS revenues",
            "points.net_profit AS profits",
        )
    )
    return _join_company_sections(
        for_symbol(warehouse.companies("symbol"), symbol), series
    )


def build_company_documents(
    spark: SparkSession, warehouse_dir: str, symbol: str | None = None
) -> DataFrame:
    """Build one document per company with its scores and earnings (newest first) and insights."""
    warehouse = Warehouse(spark, warehouse_dir)
    assessment = current_assessment(warehouse)

    def collect_history(
        df: DataFrame, output_column: str, *metric_columns: str
    ) -> DataFrame:
        entry = struct("fiscal_year", "year_id", *metric_columns)
        sorted_entries = collect_ordered_list(entry, -col("fiscal_year"), "year_id")
        return df.groupBy("company_id").agg(sorted_entries.alias(output_column))

    profit_loss = warehouse.table(PROFIT_LOSS).join(warehouse.periods(), "year_id")
    pros_cons = sort_array(collect_set(struct("point_type", "point"))).alias(
        "pros_cons"
    )
    companies = warehouse.companies("symbol", "company_name", "sector_name", "industry")
    return _join_company_sections(
        for_symbol(companies, symbol),
        collect_history(
            assessment.scores, "scores", "probability_score", "health_label"
        ),
        collect_history(profit_loss, "financials", "revenue", "net_profit"),
        assessment.insights.groupBy("company_id").agg(pros_cons),
    )


def _get_latest_metrics(df: DataFrame, *metric_columns: str) -> DataFrame:
    """Return each company's metrics for its latest fiscal year, excluding TTM.

    Ties within a fiscal year are broken by the lowest ``year_id``.
    """
    non_ttm = df.filter(col("fiscal_year") != TTM_YEAR)
    metrics = non_ttm.select("company_id", "fiscal_year", "year_id", *metric_columns)
    sort_key = struct("fiscal_year", bitwise_not("year_id"))
    return last_per_key(metrics, ["company_id"], sort_key).select(
        "company_id", *metric_columns
    )


def _with_peers(warehouse: Warehouse, peer_count: int) -> DataFrame:
    """Return each company with up to ``peer_count`` other symbols from its sector.

    One extra symbol is collected per sector so that enough remain after excluding the company.
    """
    companies = warehouse.companies("symbol", "sector_name")
    candidates = top_rows_per_group(
        companies, ["sector_name"], ["symbol"], peer_count + 1
    )
    sector_peers = candidates.groupBy("sector_name").agg(
        collect_ordered_list("symbol").alias("peers")
    )
    peers_excluding_self = F.slice(array_remove("peers", col("symbol")), 1, peer_count)
    joined = Lookup.of(sector_peers).joined_to(companies, ["sector_name"])
    return joined.withColumn("peers", peers_excluding_self)


def _join_company_sections(companies: DataFrame, *parts: DataFrame) -> DataFrame:
    """Left-join ``parts``, each with one row per company; replace null arrays with empty ones."""
    for part in parts:
        companies = companies.join(part, "company_id", "left")
    array_columns = [
        name for name, dtype in companies.dtypes if dtype.startswith("array")
    ]
    return companies.withColumns(
        {name: coalesce(name, array()) for name in array_columns}
    )
