"""DuckDB reference queries that produce the expected dashboard results for tests."""

from tallyhouse.functions.expected_sql import DEBT_TO_EQUITY

_LEVEL_YEAR_KEY = "group_level, group_name, fiscal_year"
_INDUSTRY_YEAR_KEY = "sector_name, industry, fiscal_year"
_AGGREGATES = {
    "fact_profit_loss": """
        sum(revenue)::DECIMAL(28, 2) AS total_revenue,
        sum(net_profit)::DECIMAL(28, 2) AS total_net_profit, sum(operating_profit) AS operating,
        avg(dividend_payout_pct) / 100 AS dividend_payout""",
    "fact_balance_sheet": f"""
        sum(total_assets)::DECIMAL(28, 2) AS total_assets,
        sum(borrowings)::DECIMAL(28, 2) AS total_borrowings,
        avg({DEBT_TO_EQUITY}) AS avg_debt_to_equity""",
    "fact_cash_flow": """
        sum(operating_cash_flow) AS operating_cash,
        sum(operating_cash_flow::DECIMAL(19, 2) + investing_cash_flow)::DECIMAL(28, 2)
            AS total_free_cash_flow""",
    "fact_analysis": """
        sum(market_cap)::DECIMAL(28, 2) AS market_cap, avg(current_price) AS avg_price,
        avg(roe_pct) / 100 AS roe, avg(roce_pct) / 100 AS roce, count(roe_pct) AS roe_count,
        avg(interest_coverage) AS avg_interest_coverage,
        avg(dividend_yield) / 100 AS dividend_yield""",
}


def _aggregate_by_level_sql(fact: str) -> str:
    return f"""(
    SELECT {_LEVEL_YEAR_KEY}, {_AGGREGATES[fact]}
    FROM (SELECT *, unnest(['market', 'sector', 'company']) AS group_level,
                 unnest(['All', coalesce(sector_name, 'Unknown'), symbol]) AS group_name
          FROM {fact} JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)
          WHERE fiscal_year <> 9999)
    GROUP BY {_LEVEL_YEAR_KEY}
    )"""


def _format_number_sql(value: str, decimals: int, unit: str = "") -> str:
    return f"coalesce(round(({value})::DECIMAL(38, 9), {decimals})::VARCHAR || '{unit}', '')"


_EARNINGS, _BALANCES, _CASH, _MARKET = map(_aggregate_by_level_sql, _AGGREGATES)
_JOINED_FACTS = f"""
{_EARNINGS} FULL JOIN {_BALANCES} USING ({_LEVEL_YEAR_KEY}) FULL JOIN {_MARKET} USING ({_LEVEL_YEAR_KEY})
"""
_CORE_COLUMNS = """
    total_revenue, total_net_profit, total_assets, market_cap, avg_price, roe, roce,
    total_net_profit / nullif(total_revenue, 0) AS net_margin,
    operating / nullif(total_revenue, 0) AS operating_margin
"""
_GROWTH_COLUMNS = """
    (total_revenue - last_revenue) / nullif(last_revenue, 0) AS revenue_growth,
    (total_net_profit - last_profit) / nullif(abs(last_profit), 0) AS profit_growth
"""
_LEVERAGE_COLUMNS = """
    avg_debt_to_equity, avg_interest_coverage, total_borrowings,
    total_borrowings / nullif(total_assets, 0) AS debt_to_assets, total_free_cash_flow,
    operating_cash / nullif(total_net_profit, 0) AS ocf_to_net_profit,
    total_free_cash_flow / nullif(market_cap, 0) AS fcf_yield, dividend_yield, dividend_payout
"""
_COLOUR_AND_TOOLTIP = f"""
    CASE WHEN sign(total_revenue) * (5 * total_net_profit - total_revenue) > 0 THEN '#228B22'
         WHEN sign(total_revenue) * (10 * total_net_profit - total_revenue) > 0 THEN '#9ACD32'
         WHEN sign(total_revenue) * total_net_profit > 0 THEN '#FFD700'
         ELSE '#FF4500' END AS colour,
    'Rev Growth: ' || {_format_number_sql("100 * revenue_growth", 1, "%")} || chr(10)
    || 'ROE: ' || {_format_number_sql("100 * roe", 1, "%")} || chr(10)
    || 'D/E: ' || {_format_number_sql("avg_debt_to_equity", 2)} AS tooltip
"""

CORE_MEASURES = f"SELECT {_LEVEL_YEAR_KEY}, {_CORE_COLUMNS} FROM {_JOINED_FACTS}"

LEVERAGE_CASH_DIVIDENDS = f"""
SELECT group_name AS sector_name, fiscal_year, {_LEVERAGE_COLUMNS}
FROM {_JOINED_FACTS} FULL JOIN {_CASH} USING ({_LEVEL_YEAR_KEY})
WHERE group_level = 'sector'
"""

YEAR_OVER_YEAR_GROWTH = f"""
WITH earnings AS {_EARNINGS}
SELECT {_LEVEL_YEAR_KEY}, total_revenue, total_net_profit, {_GROWTH_COLUMNS}
FROM earnings
LEFT JOIN (SELECT group_level, group_name, fiscal_year + 1 AS fiscal_year,
                  total_revenue AS last_revenue, total_net_profit AS last_profit
           FROM earnings) USING ({_LEVEL_YEAR_KEY})
"""

CURRENT_AND_PREVIOUS_REVENUE = f"""
SELECT group_level, group_name, current_year,
       max(total_revenue) FILTER (fiscal_year = current_year) AS current_revenue,
       max(total_revenue) FILTER (fiscal_year = current_year - 1) AS previous_revenue
FROM (SELECT *, max(fiscal_year) OVER () AS current_year FROM {_EARNINGS})
GROUP BY group_level, group_name, current_year
"""

ROE_AGAINST_SECTOR = """
SELECT company_id, sector_name, avg(roe_pct) / 100 AS roe, max(in_sector) / 100 AS sector_avg_roe,
       roe - sector_avg_roe AS roe_vs_sector
FROM (SELECT *, avg(roe_pct) OVER (PARTITION BY sector_name) AS in_sector
      FROM fact_analysis JOIN dim_company USING (company_id))
GROUP BY company_id, sector_name
"""

MARKET_CAP_RANK = """
SELECT *, dense_rank() OVER (PARTITION BY fiscal_year ORDER BY market_cap DESC) AS cap_rank
FROM (SELECT company_id, fiscal_year, sum(market_cap)::DECIMAL(28, 2) AS market_cap
      FROM fact_analysis JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)
      WHERE fiscal_year <> 9999 AND market_cap IS NOT NULL GROUP BY company_id, fiscal_year)
"""

CAPTIONS = f"""
SELECT symbol, fiscal_year,
       company_name || ' | Sector: ' || coalesce(sector_name, 'All Sectors') AS title,
       {_COLOUR_AND_TOOLTIP}
FROM {_JOINED_FACTS}
LEFT JOIN (SELECT {_LEVEL_YEAR_KEY}, revenue_growth FROM ({YEAR_OVER_YEAR_GROWTH}))
    USING ({_LEVEL_YEAR_KEY})
JOIN dim_company ON symbol = group_name
WHERE group_level = 'company'
"""

OVERVIEW = f"""
WITH cells AS (
    SELECT {_INDUSTRY_YEAR_KEY}, {", ".join(_AGGREGATES.values())}
    FROM fact_profit_loss
    FULL JOIN fact_balance_sheet USING (company_id, year_id)
    FULL JOIN fact_cash_flow USING (company_id, year_id)
    FULL JOIN fact_analysis USING (company_id, year_id)
    JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)
    WHERE fiscal_year <> 9999 GROUP BY {_INDUSTRY_YEAR_KEY}
), compared AS (
    SELECT *, max(total_revenue) OVER year_before AS last_revenue,
           max(total_net_profit) OVER year_before AS last_profit,
           sum(roe * roe_count) OVER sector / nullif(sum(roe_count) OVER sector, 0) AS sector_roe
    FROM cells
    WINDOW sector AS (PARTITION BY sector_name, fiscal_year),
           year_before AS (PARTITION BY sector_name, industry ORDER BY fiscal_year
                           RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
)
SELECT {_INDUSTRY_YEAR_KEY}, {_CORE_COLUMNS}, roe - sector_roe AS roe_vs_sector, {_GROWTH_COLUMNS}, {_LEVERAGE_COLUMNS},
       'All Companies | Sector: ' || coalesce(sector_name, 'All Sectors') AS title,
       {_COLOUR_AND_TOOLTIP}
FROM compared
"""
