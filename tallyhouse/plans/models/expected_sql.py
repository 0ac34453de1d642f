"""DuckDB reference queries for testing model inputs. Fitted models are tested via invariants."""

from tallyhouse.plans.analysis.expected_sql import LATEST_PROFILES


def _z_score_sql(column: str) -> str:
    return f"""CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0
        ELSE ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER () END"""


STANDARDISED_PROFILES = f"""
SELECT company_id, {_z_score_sql("net_profit_margin_pct")} AS z_margin,
       {_z_score_sql("debt_to_equity")} AS z_debt_to_equity, {_z_score_sql("stock_pe")} AS z_stock_pe,
       {_z_score_sql("roce_pct")} AS z_roce, {_z_score_sql("dividend_yield")} AS z_dividend_yield
FROM ({LATEST_PROFILES})
WHERE net_profit_margin_pct + debt_to_equity + stock_pe + roce_pct + dividend_yield IS NOT NULL
"""

MARKET_TREND = """
SELECT fiscal_year, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(sum(net_profit), 0)::DECIMAL(28, 2) AS total_net_profit
FROM fact_profit_loss JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)
WHERE fiscal_year <> 9999 GROUP BY fiscal_year
"""
