"""Measure definitions. Any measure registered here is available to every dashboard.

Sums and means ignore nulls and use all rows of their own fact table. Margins and yields are ratios
of sums, not means of ratios, so they are correct at every aggregation level.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lag,
    lit,
    when,
)

from tallyhouse.functions.display import (
    first_matching_label,
    format_fixed_point,
    format_percentage,
)
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.ranking import with_global_ranks
from tallyhouse.plans.measures.model import (
    COMPANY_ATTRIBUTES,
    Aggregate,
    Comparison,
    Formula,
    Measure,
)
from tallyhouse.schemas import (
    AMOUNT_SUM_TYPE,
    ANALYSIS,
    BALANCE_SHEET,
    CASH_FLOW,
    PROFIT_LOSS,
    SCORES,
    UNKNOWN,
    Table,
)

# Dashboard colours by net margin threshold (exclusive lower bound), and the fallback colour.
MARGIN_COLOURS = {"0.2": "#228B22", "0.1": "#9ACD32", "0": "#FFD700"}
LOSS_COLOUR = "#FF4500"
# Labels by mean score threshold (inclusive lower bound), and the fallback label.
CONFIDENCE_LABELS = {"0.8": "High Confidence", "0.6": "Medium Confidence"}
LOW_CONFIDENCE = "Low Confidence"
UNRATED = "Unrated"

_SECTOR_ATTRIBUTES = ("sector_name", "sector")
_NON_SECTOR_ATTRIBUTES = tuple(
    name for name in COMPANY_ATTRIBUTES if name not in _SECTOR_ATTRIBUTES
)
_LATEST_SCORE = "IF(prediction_date = latest_prediction_date, probability_score, NULL)"


def _build_sum_measure(
    fact: Table, column: str, latest: str | None = None
) -> Aggregate:
    return Aggregate(fact, f"CAST(sum({column}) AS {AMOUNT_SUM_TYPE})", latest)


def _build_mean_measure(fact: Table, column: str, per: int = 1) -> Aggregate:
    """Build a mean from the exact sum, because Spark rounds decimal averages to six places."""
    return Aggregate(
        fact, f"try_divide(double(sum({column})), count({column})) / {per}"
    )


def _build_lagged_revenue_measure(lag_years: int) -> Aggregate:
    revenue_sql = f"IF(fiscal_year = latest_fiscal_year - {lag_years}, revenue, NULL)"
    return _build_sum_measure(PROFIT_LOSS, revenue_sql, latest="fiscal_year")


def _ignore_year_filter(measure: str) -> Comparison:
    """Wrap a measure so that it is evaluated without the fiscal year filter."""

    def add_measure(cells: DataFrame, grouping: Sequence[str], name: str) -> DataFrame:
        return cells.withColumn(name, col(measure))

    return Comparison([measure], add_measure, [], ["fiscal_year"], AMOUNT_SUM_TYPE)


def _build_prior_year_measure(measure: str) -> Comparison:
    """Lag a measure by exactly one fiscal year. Each window partition has one row per year."""

    def add_measure(cells: DataFrame, grouping: Sequence[str], name: str) -> DataFrame:
        partition_cols = [
            attribute for attribute in grouping if attribute != "fiscal_year"
        ]
        year_window = Window.partitionBy(*partition_cols).orderBy("fiscal_year")
        is_consecutive = lag("fiscal_year").over(year_window) == col("fiscal_year") - 1
        return cells.withColumn(
            name, when(is_consecutive, lag(measure).over(year_window))
        )

    return Comparison(
        [measure], add_measure, ["fiscal_year"], ["fiscal_year"], AMOUNT_SUM_TYPE
    )


def _add_sector_roe(cells: DataFrame, grouping: Sequence[str], name: str) -> DataFrame:
    """Add the sector's mean ROE, averaged over its fact rows rather than over company means."""
    cells = checkpoint(cells).rows
    sector_keys = [
        a for a in grouping if a not in (*_NON_SECTOR_ATTRIBUTES, "group_name")
    ]
    mean_roe = ratio(F.sum("roe_pct_sum"), F.sum("roe_pct_count")) / 100
    return Lookup.of(cells.groupBy(*sector_keys).agg(mean_roe.alias(name))).joined_to(
        cells, sector_keys
    )


def _add_cap_rank(cells: DataFrame, grouping: Sequence[str], name: str) -> DataFrame:
    """Add each company's dense rank by descending market cap, across all sectors."""
    partition_cols = [
        a for a in grouping if a not in (*COMPANY_ATTRIBUTES, "group_name")
    ]
    sort_keys = {"_unvalued": isnull("market_cap"), "_descending": -col("market_cap")}
    ranked_df = with_global_ranks(
        checkpoint(cells.withColumns(sort_keys)),
        list(sort_keys),
        partition_cols,
        dense=True,
    )
    return ranked_df.selectExpr(
        *cells.columns, f"IF(_unvalued, NULL, values_before + 1) AS {name}"
    )


def _get_margin_colour(profit: Column, revenue: Column) -> Column:
    """Map net margin to a colour, comparing exact decimals so that 20% does not exceed 0.2."""
    signed_profit = when(revenue > 0, profit).when(revenue < 0, -profit)
    conditions = (
        signed_profit > F.abs(revenue) * Decimal(threshold)
        for threshold in MARGIN_COLOURS
    )
    return first_matching_label(
        zip(conditions, MARGIN_COLOURS.values(), strict=True), LOSS_COLOUR
    )


def _get_confidence_label(total: Column, count: Column) -> Column:
    conditions = (
        total >= count * Decimal(threshold) for threshold in CONFIDENCE_LABELS
    )
    return first_matching_label(
        zip(conditions, CONFIDENCE_LABELS.values(), strict=True), LOW_CONFIDENCE
    )


def _format_title(company_name: Column, sector_name: Column, sector: Column) -> Column:
    sector_label = coalesce(
        sector_name, when(sector != UNKNOWN, sector), lit("All Sectors")
    )
    company_label = coalesce(company_name, lit("All Companies"))
    return concat(company_label, lit(" | Sector: "), sector_label)


def _format_tooltip(growth: Column, roe: Column, debt_to_equity: Column) -> Column:
    lines = [
        concat_ws("", lit("Rev Growth: "), format_percentage(growth)),
        concat_ws("", lit("ROE: "), format_percentage(roe)),
        concat_ws("", lit("D/E: "), format_fixed_point(debt_to_equity, 2)),
    ]
    return concat_ws("\n", *lines)


MEASURES: dict[str, Measure] = {
    # Size
    "total_revenue": _build_sum_measure(PROFIT_LOSS, "revenue"),
    "total_operating_profit": _build_sum_measure(PROFIT_LOSS, "operating_profit"),
    "total_net_profit": _build_sum_measure(PROFIT_LOSS, "net_profit"),
    "total_assets": _build_sum_measure(BALANCE_SHEET, "total_assets"),
    "market_cap": _build_sum_measure(ANALYSIS, "market_cap"),
    "avg_price": _build_mean_measure(ANALYSIS, "current_price"),
    # Profitability
    "net_margin": Formula(["total_net_profit", "total_revenue"], ratio),
    "operating_margin": Formula(["total_operating_profit", "total_revenue"], ratio),
    "roe": _build_mean_measure(ANALYSIS, "roe_pct", per=100),
    "roce": _build_mean_measure(ANALYSIS, "roce_pct", per=100),
    # Growth. Profit growth divides by the absolute prior value, so a smaller loss counts as growth.
    "year_before_revenue": _build_prior_year_measure("total_revenue"),
    "year_before_net_profit": _build_prior_year_measure("total_net_profit"),
    "revenue_growth": Formula(
        ["total_revenue", "year_before_revenue"],
        lambda current, prior: ratio(current - prior, prior),
    ),
    "profit_growth": Formula(
        ["total_net_profit", "year_before_net_profit"],
        lambda current, prior: ratio(current - prior, F.abs(prior)),
    ),
    "current_year": Aggregate(PROFIT_LOSS, "max(latest_fiscal_year)", "fiscal_year"),
    "current_revenue": _build_lagged_revenue_measure(0),
    "shown_previous_revenue": _build_lagged_revenue_measure(1),
    "spanned_previous_revenue": _ignore_year_filter("shown_previous_revenue"),
    # A multi-year cell includes its prior year; a single-year cell reads it from another cell.
    "previous_revenue": Formula(
        ["spanned_previous_revenue", "year_before_revenue"], coalesce
    ),
    # Debt
    "avg_debt_to_equity": _build_mean_measure(BALANCE_SHEET, "debt_to_equity"),
    "avg_interest_coverage": _build_mean_measure(ANALYSIS, "interest_coverage"),
    "total_borrowings": _build_sum_measure(BALANCE_SHEET, "borrowings"),
    "debt_to_assets": Formula(["total_borrowings", "total_assets"], ratio),
    # Cash flow
    "total_operating_cash_flow": _build_sum_measure(CASH_FLOW, "operating_cash_flow"),
    "total_free_cash_flow": _build_sum_measure(CASH_FLOW, "free_cash_flow"),
    "ocf_to_net_profit": Formula(
        ["total_operating_cash_flow", "total_net_profit"], ratio
    ),
    "fcf_yield": Formula(["total_free_cash_flow", "market_cap"], ratio),
    # Dividends
    "dividend_yield": _build_mean_measure(ANALYSIS, "dividend_yield", per=100),
    "dividend_payout": _build_mean_measure(PROFIT_LOSS, "dividend_payout_pct", per=100),
    # Peer comparisons
    "roe_pct_sum": _build_sum_measure(ANALYSIS, "roe_pct"),
    "roe_pct_count": Aggregate(ANALYSIS, "count(roe_pct)"),
    "sector_avg_roe": Comparison(
        ["roe_pct_sum", "roe_pct_count"],
        _add_sector_roe,
        _SECTOR_ATTRIBUTES,
        _NON_SECTOR_ATTRIBUTES,
        "double",
    ),
    "roe_vs_sector": Formula(
        ["roe", "sector_avg_roe"], lambda roe, sector: roe - sector
    ),
    "cap_rank": Comparison(
        ["market_cap"], _add_cap_rank, ["company_id"], COMPANY_ATTRIBUTES, "bigint"
    ),
    # Stored health scores
    "latest_score_sum": Aggregate(SCORES, f"sum({_LATEST_SCORE})", "prediction_date"),
    "latest_score_count": Aggregate(
        SCORES, f"count({_LATEST_SCORE})", "prediction_date"
    ),
    "latest_score": Formula(["latest_score_sum", "latest_score_count"], ratio),
    "confidence_label": Formula(
        ["latest_score_sum", "latest_score_count"], _get_confidence_label
    ),
    "health_status": Aggregate(
        SCORES,
        f"IF(min(health_label) = max(health_label), min(health_label), '{UNRATED}')",
    ),
    # Captions
    "title": Formula(
        [], _format_title, attributes=["company_name", *_SECTOR_ATTRIBUTES]
    ),
    "colour": Formula(["total_net_profit", "total_revenue"], _get_margin_colour),
    "tooltip": Formula(
        ["revenue_growth", "roe", "avg_debt_to_equity"], _format_tooltip
    ),
}
