"""Denormalized views of the star schema, used as input to the analyses and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc

from tallyhouse.functions.ratios import debt_to_equity, margin_pct
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import ANALYSIS, BALANCE_SHEET, PROFIT_LOSS, TTM_YEAR
from tallyhouse.sources.warehouse import Warehouse

_VIEW_METRIC_COLUMNS = {
    PROFIT_LOSS: ["revenue", "net_profit"],
    BALANCE_SHEET: ["borrowings", "equity_capital", "reserves", "total_assets"],
    ANALYSIS: ["market_cap", "stock_pe", "roce_pct", "dividend_yield"],
}


def build_company_period_view(warehouse: Warehouse) -> DataFrame:
    """Join earnings, balance sheet and market metrics for companies that have a sector.

    Only periods present in all three fact tables are included. Spark prunes any columns the
    caller does not use.
    """
    metrics_df = warehouse.facts(_VIEW_METRIC_COLUMNS)
    joined_df = metrics_df.join(
        warehouse.companies_with_sector("symbol", "company_name"), "company_id"
    )
    return joined_df.withColumns(
        {"net_profit_margin_pct": margin_pct(), "debt_to_equity": debt_to_equity()}
    )


def get_latest_profiles(warehouse: Warehouse, period: str | None = None) -> DataFrame:
    """Return the company-period view for the latest dated period with earnings, one row per company.

    If ``period`` is given (e.g. ``Mar 2024``), use the latest period with that name and raise
    ``LookupError`` if none has earnings. The period ID is collected first so that it can be
    pushed down to all three fact scans as a literal filter.
    """
    periods_df = warehouse.dated_periods()
    if period is not None:
        periods_df = warehouse.periods("period_name").filter(
            col("period_name") == period
        )
    earnings_df = warehouse.table(PROFIT_LOSS).join(periods_df, "year_id", "left_semi")
    (latest_year_id,) = earnings_df.agg(F.max("year_id")).first()
    if latest_year_id is None and period is not None:
        raise LookupError(f"No earnings are stored for the period {period!r}")
    return build_company_period_view(warehouse).filter(col("year_id") == latest_year_id)


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Filter ``df`` to its latest fiscal year, excluding trailing twelve months (TTM).

    The year's few period IDs are collected first so that they can be pushed down to the scans
    as a literal filter.
    """
    return df.filter(col("year_id").isin(_get_latest_period_ids(df)))


def build_latest_year_view(warehouse: Warehouse, view_df: DataFrame) -> DataFrame:
    """Filter a company-period view to its latest fiscal year without shuffling older years.

    First try the latest year common to all its fact tables, found from their period IDs alone.
    If the view has no rows for that year, fall back to ``filter_latest_year`` on the full view.
    """
    period_id_dfs = (
        warehouse.table(fact).select("year_id").distinct()
        for fact in _VIEW_METRIC_COLUMNS
    )
    common_ids_df = (
        union_all(period_id_dfs)
        .groupBy("year_id")
        .count()
        .filter(f"count = {len(_VIEW_METRIC_COLUMNS)}")
    )
    latest_ids = _get_latest_period_ids(
        common_ids_df.join(warehouse.periods(), "year_id")
    )
    latest_df = view_df.filter(col("year_id").isin(latest_ids))
    return filter_latest_year(view_df) if latest_df.isEmpty() else latest_df


def _get_latest_period_ids(df: DataFrame) -> list[int]:
    by_year = df.filter(col("fiscal_year") != TTM_YEAR).groupBy("fiscal_year")
    latest_row = (
        by_year.agg(collect_set("year_id").alias("ids"))
        .orderBy(desc("fiscal_year"))
        .first()
    )
    return sorted(latest_row.ids) if latest_row else []
